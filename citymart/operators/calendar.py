"""Operations on a table's distinct dates.

The number of distinct dates is bounded by the calendar regardless of table size, so they are safe to
collect, sort in a single task or broadcast.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lag, lead, lit, row_number

from citymart.functions.dates import date_range


def collect_distinct_days(df: DataFrame, column: str = "ds") -> list[date]:
    return sorted(row[0] for row in df.select(column).distinct().collect())


def find_differing_days(left: DataFrame, right: DataFrame) -> list[date]:
    """Return the days on which two tables with the same columns have different rows."""
    combined = left.withColumn("_side", lit(1)).unionByName(
        right.withColumn("_side", lit(-1))
    )
    return collect_distinct_days(
        combined.groupBy(*left.columns)
        .agg(F.sum("_side").alias("_side"))
        .filter("_side != 0")
    )


def collect_date_range(df: DataFrame, column: str = "ds") -> list[date]:
    """Return every calendar day from the earliest to the latest in ``column``, or an empty list if there are no rows."""
    start, end = df.agg(F.min(column), F.max(column)).first()
    return date_range(start, end) if start else []


def build_day_calendar(df: DataFrame) -> DataFrame:
    """Return each distinct ``ds`` in ``df`` with its ``position``, ``previous_ds`` and ``next_ds`` in date order."""
    window = Window.orderBy("ds")
    calendar = df.select("ds").distinct()
    return broadcast(
        calendar.select(
            "ds",
            row_number().over(window).alias("position"),
            lag("ds").over(window).alias("previous_ds"),
            lead("ds").over(window).alias("next_ds"),
        )
    )


def compare_with_previous_day(snapshots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each ``ds`` except the first, return the ``keys`` present on that day or on the table's ``previous_ds``.

    ``is_present`` and ``was_present`` indicate which. Each row is emitted for its own day and for the
    next, so a single aggregation replaces a self-join and duplicates are combined before the shuffle.
    """
    as_current = "struct(ds, previous_ds, true AS is_current)"
    as_previous = "struct(next_ds AS ds, ds AS previous_ds, false AS is_current)"
    return (
        snapshots.join(build_day_calendar(snapshots), "ds")
        .selectExpr(*keys, f"inline(array({as_current}, {as_previous}))")
        .dropna(subset=["ds", "previous_ds"])
        .groupBy("ds", "previous_ds", *keys)
        .agg(
            expr("bool_or(is_current) AS is_present"),
            expr("bool_or(NOT is_current) AS was_present"),
        )
    )
