"""General-purpose column expression helpers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, when


def first_matching_reason(reasons: Mapping[str, Column | str]) -> Column:
    """Return the name of the first reason whose condition (a Column or SQL) is true, or null if none match."""
    conditions = {
        name: F.expr(cond) if isinstance(cond, str) else cond
        for name, cond in reasons.items()
    }
    return coalesce(*(when(cond, name) for name, cond in conditions.items()))


def expand_struct_once(struct_col: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it only once.

    The optimiser inlines a plain expression into every downstream filter that references it, but does
    not inline a generator.
    """
    return inline(array(struct_col))


def ranking_keys(highest: Sequence[str], lowest: Sequence[str]) -> list[Column]:
    """Build struct fields so that a ``min`` aggregate selects the top-ranked row without a window.

    Rows are ordered by the integer SQL expressions in ``highest`` descending, then by the SQL expressions
    in ``lowest`` ascending. Nulls sort last for every key.
    """
    sort_exprs = [*(f"~({expr})" for expr in highest), *lowest]
    return [
        F.expr(f"struct(({expr}) IS NULL, {expr}) AS rank_{index}")
        for index, expr in enumerate(sort_exprs)
    ]
