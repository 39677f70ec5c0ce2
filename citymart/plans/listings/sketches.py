"""Approximate aggregations using sketches, whose size is bounded regardless of the number of listings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_get_quantile_bigint,
    lit,
    unix_date,
)

from citymart.functions.dates import date_array
from citymart.functions.text import city_key
from citymart.operators.calendar import collect_distinct_days
from citymart.sinks.warehouse import Warehouse
from citymart.sources.archive import read_table

# HyperLogLog with 2^12 registers: 4 KB at most, and a standard error of 1.6%.
HLL_BITS = 12
RECENT_DAYS = 60

MEASURES = ("minimum_nights", "number_of_reviews", "availability_365")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size has a rank error of about 0.15% and stores 64-bit values without precision loss.
KLL_SIZE = 2000

# Minimum share of rows for a key to be reported. The count error is at most 3.5 / 2^14 of the total rows.
HEAVY_HITTER_MIN_SHARE = 0.0015
MAX_TRACKED_KEYS = 10_000
# Pre-merge the per-partition frequency sketches into this many groups to avoid merging them all in one task.
SKETCH_GROUPS = 256


def id_sketch(column: Column | str) -> Column:
    return hll_sketch_agg(column, HLL_BITS)


def build_daily_sketches(snapshots: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of listing ids per day and city. Unlike distinct counts, sketches are mergeable."""
    return snapshots.groupBy("ds", city_key()).agg(id_sketch("id").alias("sketch"))


def estimate_distinct_listings(
    sketches: DataFrame, days: Sequence[date], recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Estimate distinct listings per city as of each of ``days``, over the trailing ``recent_days`` and all time."""
    report_days = F.filter(date_array(days), lambda day: day >= col("ds"))
    first_days = sketches.groupBy("city").agg(F.min("ds").alias("ds"))
    date_spine = first_days.select(explode(report_days).alias("ds"), "city")
    # Each city partition has at most two rows per day: the sketch and a placeholder that receives the estimates.
    combined = sketches.unionByName(date_spine, allowMissingColumns=True)
    city_window = Window.partitionBy("city").orderBy(unix_date("ds"))

    def estimate_over_range(start_offset: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("sketch").over(city_window.rangeBetween(start_offset, 0))
        )

    estimates = combined.withColumns(
        {
            "recent_listings": estimate_over_range(1 - recent_days),
            "ever_listings": estimate_over_range(Window.unboundedPreceding),
        }
    )
    return estimates.filter(col("sketch").isNull()).drop("sketch")


def estimate_quantiles(listings: DataFrame) -> DataFrame:
    """Compute the exact non-null count and approximate quantiles per city and measure."""
    summary_sql = "struct(count({0}) AS n_values, kll_sketch_agg_bigint({0}, {1}) AS sketch) AS {0}"
    sketches = listings.groupBy(city_key()).agg(
        *(expr(summary_sql.format(name, KLL_SIZE)) for name in MEASURES)
    )
    measures = sketches.unpivot("city", list(MEASURES), "measure", "summary").select(
        "city", "measure", "summary.*"
    )
    return measures.filter("n_values > 0").select(
        "city",
        "measure",
        "n_values",
        *(
            kll_sketch_get_quantile_bigint("sketch", lit(rank)).alias(name)
            for name, rank in QUANTILES.items()
        ),
    )


def find_heavy_hitters(
    listings: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find hosts and cities estimated to cover at least ``min_share`` of rows, in one pass without shuffling by key."""
    key_exprs = {"host": "string(host_id)", "city": "upper(city)"}
    partial_sketches = listings.groupBy(
        expr(f"spark_partition_id() % {SKETCH_GROUPS}")
    ).agg(
        count("*").alias("total"),
        *(
            expr(f"approx_top_k_accumulate({key}, {MAX_TRACKED_KEYS}) AS {kind}")
            for kind, key in key_exprs.items()
        ),
    )
    # At most 1 / min_share keys can reach the threshold; double that to allow for estimation error and the null key.
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_KEYS}), {int(2 / min_share)})"
    by_kind = partial_sketches.unpivot(
        "total", list(key_exprs), "kind", "sketch"
    ).groupBy("kind")
    top_keys = by_kind.agg(
        F.sum("total").alias("total"), expr(f"{top_k_sql} AS top")
    ).select("kind", "total", inline("top"))
    heavy_hitters = top_keys.filter(
        col("item").isNotNull() & (col("count") >= min_share * col("total"))
    )
    return heavy_hitters.selectExpr("kind", "item AS value", "count AS n_rows")


def city_listing_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per snapshot and city, and use them to estimate each city's recent and all-time listings."""
    snapshots = read_table(spark, data_dir, "listing_snapshots")
    days = collect_distinct_days(snapshots)
    stored_sketches = Warehouse.scratch(spark).publish_days(
        "listing_sketches", build_daily_sketches(snapshots), days
    )
    return estimate_distinct_listings(stored_sketches, days)


def city_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate quantiles of minimum stay, review count and availability per city."""
    return estimate_quantiles(read_table(spark, data_dir, "listings"))


def heavy_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent hosts and cities in the listings table."""
    return find_heavy_hitters(read_table(spark, data_dir, "listings"))
