"""Completeness and timeliness of the daily company files."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    expr,
    lead,
    lit,
    sequence,
)

from citymart.functions.columns import first_matching_reason
from citymart.functions.dates import date_keys, parse_file_date
from citymart.operators.calendar import collect_distinct_days
from citymart.sources.archive import read_table

# The run for a given day starts at noon on the following day.
RUN_START_DELAY = "INTERVAL 36 HOURS"


def build_arrival_calendar(files: DataFrame) -> DataFrame:
    """Return one row per day from the first to the last daily file in a directory listing.

    ``status`` is ``no_file``, ``zero_byte``, ``late`` (arrived after its run started) or ``on_time``.
    File names that are not exactly a date followed by ``.csv`` are ignored.
    """
    daily = files.select(
        parse_file_date(col("file_name")).alias("file_ds"), "arrived_at", "header"
    ).dropna()
    # At most one file per calendar day remains. Each is forward-filled up to the day before the next file.
    last_covered = coalesce(
        date_sub(lead("file_ds").over(Window.orderBy("file_ds")), 1), "file_ds"
    )
    date_ranges = daily.withColumn("last_covered", last_covered)
    days = date_ranges.withColumn("ds", explode(sequence("file_ds", "last_covered")))
    has_batch = col("ds") == col("file_ds")
    status = first_matching_reason(
        {
            "no_file": ~has_batch,
            "zero_byte": col("header") == "",
            "late": _is_late(),
            "on_time": lit(True),
        }
    )
    return days.select(
        "ds",
        *date_keys(col("ds")),
        has_batch.alias("has_batch"),
        status.alias("status"),
        datediff("ds", "file_ds").alias("days_since_file"),
    )


def get_on_time_days(files: DataFrame) -> list[date]:
    """Return the days whose file had arrived by the time their run started."""
    return collect_distinct_days(
        files.withColumn("ds", parse_file_date(col("file_name"))).filter(~_is_late())
    )


def company_file_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the arrival calendar from the archived directory listing. Fails if the listing is missing."""
    return build_arrival_calendar(read_table(spark, data_dir, "company_files"))


def _is_late() -> Column:
    return col("arrived_at") > col("ds").cast("timestamp_ntz") + expr(RUN_START_DELAY)
