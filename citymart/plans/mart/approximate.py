"""An approximate city mart built from HLL sketches, for tables too large to count exactly on every refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hll_sketch_estimate, lit, nullif

from citymart.functions.text import city_key
from citymart.plans.listings.sketches import id_sketch
from citymart.sources.archive import read_tables


def build_approximate_mart(listings: DataFrame, companies: DataFrame) -> DataFrame:
    """Estimate distinct listings, hosts and customers per city; a count is null if its source has no rows.

    Only sketches are shuffled, never raw ids. Both sources share a single null-city row.
    """
    ids = listings.select(
        city_key(), col("id").alias("nb_listings"), col("host_id").alias("nb_hosts")
    ).unionByName(
        companies.select(city_key(), col("id").alias("nb_customers")),
        allowMissingColumns=True,
    )
    return ids.groupBy("city").agg(
        *(
            nullif(hll_sketch_estimate(id_sketch(name)), lit(0)).alias(name)
            for name in ids.columns[1:]
        )
    )


def city_monitoring_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city mart with approximate counts and an additional host count."""
    return build_approximate_mart(
        *read_tables(spark, data_dir, "listings", "companies")
    )
