"""Distinct counts per key, and a full outer join for comparing two sets of counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct

from citymart.functions.text import coalesce_key


def count_distinct_by(
    df: DataFrame, keys: Sequence[Column | str], id_column: str, alias: str
) -> DataFrame:
    """Return the exact number of distinct ids per key. Null keys form their own group.

    Hot keys need no salting: the first shuffle is on key and id together, and the second moves only
    partial counts.
    """
    return df.groupBy(*keys).agg(count_distinct(id_column).alias(alias))


def full_join_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two aggregates on ``keys``.

    If a key is missing from one side, that side's columns are null. Null keys never match, so each
    side's null-key rows stay separate.
    """
    joined = left.alias("l").join(
        right.alias("r"), [col(f"l.{key}") == col(f"r.{key}") for key in keys], "full"
    )
    return joined.select(
        *(coalesce_key(col(f"l.{key}"), col(f"r.{key}")).alias(key) for key in keys),
        *(name for name in left.columns + right.columns if name not in keys),
    )
