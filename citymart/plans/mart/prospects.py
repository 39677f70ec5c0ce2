"""Sales prospecting reports: underserved cities, top hosts and customer growth."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lead,
    lit,
    row_number,
    sequence,
    trunc,
    try_divide,
    when,
)

from citymart.functions.text import city_key
from citymart.operators.counts import count_distinct_by
from citymart.plans.mart.counts import count_customers_per_city, count_listings_per_city
from citymart.sources.archive import read_table, read_tables


def get_cities_with_listings(listings: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each non-null city that has listings, with ``nb_listings`` and ``nb_customers`` (0 if none)."""
    listing_counts = count_listings_per_city(listings.filter(col("city").isNotNull()))
    return listing_counts.join(
        count_customers_per_city(companies), "city", "left"
    ).fillna(0, ["nb_customers"])


def rank_market_gaps(
    listings: DataFrame, companies: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` cities by listings per customer, treating a city without customers as having one."""
    ratio = col("nb_listings") / greatest("nb_customers", lit(1))
    sort_order = [desc("listings_per_customer"), desc("nb_listings"), "city"]
    top_cities = (
        get_cities_with_listings(listings, companies)
        .withColumn("listings_per_customer", ratio)
        .orderBy(sort_order)
        .limit(top_n)
    )
    return top_cities.select(
        row_number().over(Window.orderBy(sort_order)).alias("rank"), "*"
    )


def rank_top_hosts(
    listings: DataFrame, companies: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each city's ``top_n`` hosts by listings, with their listing share and the city's customer count.

    Spark also applies the rank filter before the shuffle, which limits skew from large cities.
    """
    host_counts = count_distinct_by(
        listings.filter(col("city").isNotNull()),
        [city_key(), "host_id"],
        "id",
        "nb_listings",
    )
    rank = row_number().over(
        Window.partitionBy("city").orderBy(desc("nb_listings"), "host_id")
    )
    top_hosts = host_counts.withColumn("rank", rank).filter(col("rank") <= top_n)
    cities = get_cities_with_listings(listings, companies).withColumnRenamed(
        "nb_listings", "city_listings"
    )
    return top_hosts.join(cities, "city").selectExpr(
        "city",
        "rank",
        "host_id",
        "nb_listings",
        "nb_listings / city_listings AS share",
        "nb_customers",
    )


def compute_monthly_growth(companies: DataFrame) -> DataFrame:
    """Compute new and cumulative customers per month, from each city's first month to the table's latest."""
    month = trunc("created_at", "month")
    city_window = Window.partitionBy("city").orderBy("joined")
    monthly_signups = companies.groupBy(city_key(), month.alias("joined")).agg(
        count("*").alias("n_joined")
    )
    last_month = companies.agg(F.max(month)).scalar()
    # Forward-fill each running total across the following months that have no new customers.
    periods = monthly_signups.withColumns(
        {
            "n_total": F.sum("n_joined").over(city_window),
            "until": coalesce(
                add_months(lead("joined").over(city_window), -1), last_month
            ),
        }
    )
    months = periods.withColumn(
        "month", explode(sequence("joined", "until", expr("INTERVAL 1 MONTH")))
    )
    n_new = when(col("month") == col("joined"), col("n_joined")).otherwise(0)
    growth = try_divide(n_new, col("n_total") - n_new)
    return months.select(
        "city", "month", n_new.alias("n_new"), "n_total", growth.alias("growth")
    )


def city_market_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 100 most underserved cities, ranked by listings per customer."""
    return rank_market_gaps(*read_tables(spark, data_dir, "listings", "companies"))


def city_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three largest hosts in each city, who are the most likely prospects."""
    return rank_top_hosts(*read_tables(spark, data_dir, "listings", "companies"))


def city_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month customer growth per city."""
    return compute_monthly_growth(read_table(spark, data_dir, "companies"))
