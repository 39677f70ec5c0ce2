"""The city mart: rental listing and customer company counts per city."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from citymart.functions.text import city_key
from citymart.operators.counts import count_distinct_by, full_join_counts


def count_listings_per_city(listings: DataFrame) -> DataFrame:
    return count_distinct_by(listings, [city_key()], "id", "nb_listings")


def count_customers_per_city(companies: DataFrame) -> DataFrame:
    return count_distinct_by(companies, [city_key()], "id", "nb_customers")


def build_city_mart(listings: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one row per upper-cased city in either table, with distinct listing and customer counts.

    A count is null, never 0, if its source has no rows for the city. Null cities may refer to different
    places, so they do not match in the join and each source gets its own null-city row.
    """
    return full_join_counts(
        count_listings_per_city(listings), count_customers_per_city(companies), ["city"]
    )


def members(listings: DataFrame, companies: DataFrame) -> DataFrame:
    """Union both tables into ``side`` (``listings`` or ``companies``), ``id`` and upper-cased ``city``."""
    return listings.select(lit("listings").alias("side"), "id", city_key()).union(
        companies.select(lit("companies"), "id", city_key())
    )
