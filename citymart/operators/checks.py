"""Data quality checks for loads. Each ``check_*`` returns the violating rows with their ``rule`` and ``value``.

Checks run on the raw string fields, because casting would hide the invalid values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct, when
from pyspark.sql.types import DataType, LongType, StringType, StructType

from citymart.functions.casts import safe_cast
from citymart.functions.dates import format_date
from citymart.operators.conform import null_if_missing
from citymart.operators.skew import with_group_aggregates
from citymart.schemas import required_columns


def is_missing(text: Column) -> Column:
    return null_if_missing(text).isNull()


def is_unparsable(text: Column, data_type: DataType) -> Column:
    return ~is_missing(text) & safe_cast(text, data_type).isNull()


def is_date_mismatch(text: Column, ds: Column) -> Column:
    """Compare with ``ds`` as strings, so null, padding, a time component and ``2024-1-2`` are all mismatches."""
    return ~text.eqNullSafe(format_date(ds))


def check_required(df: DataFrame, schema: StructType) -> DataFrame:
    """Report ``missing_<column>`` where a required field is empty or a missing-value marker."""
    return _find_violations(
        df,
        {
            f"missing_{name}": (name, is_missing(col(name)))
            for name in required_columns(schema)
        },
    )


def check_parsable(df: DataFrame, schema: StructType) -> DataFrame:
    """Report ``invalid_<column>`` where a field is present but cannot be parsed as its declared type."""
    rules = {
        f"invalid_{field.name}": (
            field.name,
            is_unparsable(col(field.name), field.dataType),
        )
        for field in schema
        if field.dataType != StringType()
    }
    return _find_violations(df, rules)


def check_batch_date(df: DataFrame, column: str, ds: Column) -> DataFrame:
    """Report ``wrong_date`` where ``column`` does not exactly match the row's batch date."""
    return _find_violations(
        df, {"wrong_date": (column, is_date_mismatch(col(column), ds))}
    )


def check_unique(
    df: DataFrame, key: str, within: Sequence[str], row_id: str
) -> DataFrame:
    """Report ``duplicate_<key>`` for every row whose integer key is duplicated in its batch, even identical rows."""
    duplicates = flag_duplicates(df, key, within, row_id).filter("is_repeated")
    return duplicates.select(
        *df.columns, lit(f"duplicate_{key}").alias("rule"), col(key).alias("value")
    )


def flag_duplicates(
    df: DataFrame, key: str, within: Sequence[str], row_id: str
) -> DataFrame:
    """Add an ``is_repeated`` flag. Keys are compared as integers, so ``' 7'`` and ``'007'`` are duplicates."""
    keyed = df.withColumn("_key", safe_cast(col(key), LongType()))
    counted = with_group_aggregates(
        keyed,
        [*within, "_key"],
        [row_id],
        {"_copies": count("_key")},
        "_copies > 1",
        "left",
    )
    return counted.select(*df.columns, col("_copies").isNotNull().alias("is_repeated"))


def _find_violations(
    df: DataFrame, rules: Mapping[str, tuple[str, Column]]
) -> DataFrame:
    """Return one row per input row and violated rule. ``rules`` maps each name to ``(column, failure condition)``."""
    violations = [
        when(is_violated, struct(lit(rule).alias("rule"), col(column).alias("value")))
        for rule, (column, is_violated) in rules.items()
    ]
    return df.select("*", inline(array(*violations))).filter(col("rule").isNotNull())
