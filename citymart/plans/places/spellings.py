"""City name normalization and fuzzy matching to handle accents, hyphens, whitespace and typos."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, trim, upper

from citymart.functions.text import fold, trimmed_city_key
from citymart.operators.similarity import closest_spelling
from citymart.operators.skew import lookup_join, with_group_aggregates
from citymart.plans.mart.counts import members
from citymart.scratch import materialize
from citymart.sources.archive import read_tables

MAX_EDIT_DISTANCE = 2


def find_spelling_variants(listings: DataFrame, companies: DataFrame) -> DataFrame:
    """Find spellings that normalize to the same name, with each group's most frequent one as ``preferred``."""
    ids = members(listings, companies).filter(col("city").isNotNull()).distinct()
    counts = ids.groupBy(col("city").alias("spelling")).agg(*_counts_by_source())
    spellings = materialize(counts.withColumn("folded", fold("spelling")))
    frequency = col("nb_listings") + col("nb_customers")
    aggregates = {
        "preferred": F.min(struct(-frequency, "spelling"))["spelling"],
        "n_spellings": count("*"),
    }
    variants = with_group_aggregates(
        spellings, ["folded"], ["spelling"], aggregates, "n_spellings > 1"
    )
    return variants.select(
        "spelling", "folded", "preferred", "nb_listings", "nb_customers"
    )


def build_normalized_mart(listings: DataFrame, companies: DataFrame) -> DataFrame:
    """Build the city mart by normalized name, with the number of spellings merged into each row.

    Records without a city name share a single null-city row across both sources.
    """
    combined = members(listings, companies).withColumnRenamed("city", "spelling")
    spellings = materialize(
        combined.select("spelling").distinct().withColumn("city", fold("spelling"))
    )
    ids = (
        lookup_join(combined, spellings, ["spelling"])
        .select("city", "side", "id")
        .distinct()
    )
    return (
        ids.unionByName(spellings, allowMissingColumns=True)
        .groupBy("city")
        .agg(*_counts_by_source(), count("spelling").alias("n_spellings"))
        .replace(0, None, ["nb_listings", "nb_customers"])
    )


def suggest_towns(
    listings: DataFrame, companies: DataFrame, directory: DataFrame
) -> DataFrame:
    """Return each city missing from the directory, with its row count and closest fuzzy match, if any."""
    towns = directory.select(trim(upper("city")).alias("entry")).distinct()
    city_counts = (
        members(listings, companies)
        .groupBy(trimmed_city_key().alias("name"))
        .agg(count("*").alias("n_rows"))
    )
    unmatched = materialize(
        city_counts.filter("name IS NOT NULL").join(
            towns, col("name") == col("entry"), "anti"
        )
    )
    suggestions = closest_spelling(
        unmatched, towns.filter(col("entry") != ""), MAX_EDIT_DISTANCE
    )
    return unmatched.join(suggestions, "name", "left").withColumnRenamed("name", "city")


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spelling variants that split one town across several rows of the mart."""
    return find_spelling_variants(
        *read_tables(spark, data_dir, "listings", "companies")
    )


def city_monitoring_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city mart with listings and customers matched on normalized city name."""
    return build_normalized_mart(*read_tables(spark, data_dir, "listings", "companies"))


def city_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely directory town for each misspelt city."""
    return suggest_towns(
        *read_tables(spark, data_dir, "listings", "companies", "postal_codes")
    )


def _counts_by_source() -> tuple[Column, Column]:
    return (
        count_if(col("side") == "listings").alias("nb_listings"),
        count_if(col("side") == "companies").alias("nb_customers"),
    )
