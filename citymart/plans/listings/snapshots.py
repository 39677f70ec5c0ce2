"""Changes between listing snapshots, which the daily overwrite of the listings table does not preserve."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    lag,
    max_by,
    row_number,
    when,
)

from citymart.functions.text import city_key
from citymart.operators.calendar import compare_with_previous_day, build_day_calendar
from citymart.scratch import materialize
from citymart.sources.archive import read_table

# Host-editable columns. Review counts and availability are excluded because they change without host edits.
TRACKED_COLUMNS = ("host_id", "name", "city", "room_type", "minimum_nights")

# Alert when the change in a city's listing count reaches both the absolute and the relative threshold.
ALERT_LISTINGS_THRESHOLD = 5
ALERT_SHARE_THRESHOLD = 0.25


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the listings ``added``, ``removed`` or ``changed`` since the previous snapshot.

    Ids are not unique, so the comparison uses each id's set of distinct tracked values.
    """
    compared = compare_with_previous_day(snapshots, ["id", *TRACKED_COLUMNS])
    per_listing = compared.groupBy("ds", "id", "previous_ds").agg(
        bool_or("is_present").alias("is_present"),
        bool_or("was_present").alias("was_present"),
        bool_or(col("is_present") != col("was_present")).alias("differs"),
    )
    change_type = (
        when(~col("was_present"), "added")
        .when(~col("is_present"), "removed")
        .otherwise("changed")
    )
    return per_listing.filter("differs").select(
        "ds", "id", "previous_ds", change_type.alias("change")
    )


def detect_volume_anomalies(snapshots: DataFrame) -> DataFrame:
    """Compute each city's turnover since the previous snapshot, setting ``alert`` on large count changes."""
    is_present = col("is_present")
    was_present = col("was_present")
    turnover = (
        compare_with_previous_day(
            snapshots.select("ds", "id", city_key()), ["city", "id"]
        )
        .groupBy("ds", "city")
        .agg(
            count_if(is_present).alias("nb_listings"),
            count_if(was_present).alias("nb_previous"),
            count_if(~was_present).alias("n_added"),
            count_if(~is_present).alias("n_removed"),
        )
    )
    abs_change = F.abs(col("nb_listings") - col("nb_previous"))
    return turnover.withColumn(
        "alert",
        (abs_change >= ALERT_LISTINGS_THRESHOLD)
        & (abs_change >= ALERT_SHARE_THRESHOLD * col("nb_previous")),
    )


def compute_presence_intervals(snapshots: DataFrame) -> DataFrame:
    """Return each listing's intervals of consecutive snapshots and the gaps between them (gaps and islands)."""
    # After deduplication, a listing has at most one row per snapshot. Both windows share one shuffle.
    presence = (
        snapshots.select("id", "ds")
        .distinct()
        .join(build_day_calendar(snapshots), "ds")
    )
    run_id = col("position") - row_number().over(Window.partitionBy("id").orderBy("ds"))
    intervals = (
        presence.withColumn("run", run_id)
        .groupBy("id", "run")
        .agg(
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            count("*").alias("n_extracts"),
            max_by("next_ds", "ds").alias("gone_ds"),
        )
    )
    listing_window = Window.partitionBy("id").orderBy("run")
    return intervals.select(
        "id",
        row_number().over(listing_window).alias("spell"),
        "first_ds",
        "last_ds",
        "n_extracts",
        "gone_ds",
        datediff("first_ds", lag("gone_ds").over(listing_window)).alias("days_away"),
    )


def compute_cohort_retention(snapshots: DataFrame) -> DataFrame:
    """Count how many listings first seen on ``cohort_ds`` are online in that snapshot and each later one."""
    presence = snapshots.select("id", "ds").distinct()
    cohorts = presence.withColumn(
        "cohort_ds", F.min("ds").over(Window.partitionBy("id"))
    )
    online_counts = materialize(
        cohorts.groupBy("cohort_ds", "ds").agg(count("*").alias("n_online"))
    )
    # Build a date spine so that a cohort still gets a row for snapshots in which it has no listings.
    all_days = online_counts.agg(collect_set("ds")).scalar()
    cohort_sizes = online_counts.filter("ds = cohort_ds").select(
        "cohort_ds", col("n_online").alias("cohort_size")
    )
    date_spine = (
        cohort_sizes.withColumn("days", all_days)
        .withColumn("ds", explode("days"))
        .filter("ds >= cohort_ds")
    )
    return (
        date_spine.join(online_counts, ["cohort_ds", "ds"], "left")
        .fillna(0)
        .selectExpr(
            "cohort_ds",
            "ds",
            "cohort_size",
            "n_online",
            "n_online / cohort_size AS retention",
        )
    )


def listing_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the listings added, removed or edited between consecutive archived snapshots."""
    return diff_snapshots(read_table(spark, data_dir, "listing_snapshots"))


def snapshot_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing turnover per city and snapshot, flagging volume anomalies such as incomplete exports."""
    return detect_volume_anomalies(read_table(spark, data_dir, "listing_snapshots"))


def listing_presence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the intervals during which each listing was online."""
    return compute_presence_intervals(read_table(spark, data_dir, "listing_snapshots"))


def listing_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing retention, with cohorts defined by the snapshot in which a listing first appeared."""
    return compute_cohort_retention(read_table(spark, data_dir, "listing_snapshots"))
