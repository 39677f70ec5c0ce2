"""Rental supply metrics by city and by host."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    when,
)

from citymart.functions.text import city_key
from citymart.operators.counts import count_distinct_by
from citymart.operators.median import exact_median
from citymart.sources.archive import read_table

# A listing is active if its last review is on or after this date.
ACTIVE_SINCE = date(2023, 1, 1)


def build_supply_profile(
    listings: DataFrame, active_since: date = ACTIVE_SINCE
) -> DataFrame:
    """Aggregate listings, hosts, active listings, median minimum stay and mean availability by city and room type."""
    keyed_listings = listings.withColumn("place", struct(city_key(), "room_type"))
    is_active = f"last_review >= DATE '{active_since}'"
    metrics = keyed_listings.groupBy("place").agg(
        count_distinct("id").alias("nb_listings"),
        count_distinct("host_id").alias("nb_hosts"),
        expr(f"count(DISTINCT id) FILTER (WHERE {is_active})").alias("nb_active"),
        avg(
            when(col("availability_365").between(0, 365), col("availability_365"))
        ).alias("mean_availability"),
    )
    medians = exact_median(keyed_listings, "place", "minimum_nights").withColumnRenamed(
        "median", "median_nights"
    )
    return metrics.join(medians, "place", "left").select(
        "place.*",
        "nb_listings",
        "nb_hosts",
        "nb_active",
        "median_nights",
        "mean_availability",
    )


def build_host_portfolios(listings: DataFrame) -> DataFrame:
    """Return each host's listing count, city count and main city, alongside the source's declared listing count."""
    host_counts = listings.groupBy("host_id").agg(
        count_distinct("id").alias("nb_listings"),
        F.max("calculated_host_listings_count").alias("declared_count"),
    )
    host_city_counts = count_distinct_by(
        listings.filter("city IS NOT NULL"), ["host_id", city_key()], "id", "n"
    )
    host_cities = host_city_counts.groupBy("host_id").agg(
        count("*").alias("n_cities"),
        F.min(struct(-col("n"), "city"))["city"].alias("main_city"),
    )
    return host_counts.join(host_cities, "host_id", "left").select(
        "host_id",
        "nb_listings",
        coalesce("n_cities", lit(0)).alias("n_cities"),
        "main_city",
        "declared_count",
        (col("declared_count") == col("nb_listings")).alias("count_agrees"),
    )


def city_supply_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rental supply metrics by city and room type."""
    return build_supply_profile(read_table(spark, data_dir, "listings"))


def host_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and geographic spread of each host's portfolio."""
    return build_host_portfolios(read_table(spark, data_dir, "listings"))
