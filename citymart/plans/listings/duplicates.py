"""Deduplication of listings by id, and detection of near-duplicates reposted under a different id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, inline, least, struct

from citymart.functions.columns import ranking_keys
from citymart.functions.geo import distance_km
from citymart.functions.text import city_key, word_set
from citymart.operators.similarity import (
    block_candidates,
    commonest_words,
    jaccard,
    overlap_signatures,
    rarest_first,
)
from citymart.operators.spatial import Grid, filter_valid_coordinates
from citymart.scratch import materialize
from citymart.sinks.warehouse import Warehouse
from citymart.sources.archive import read_repartitioned

DUPLICATE_MAX_DISTANCE_KM = 0.05
DUPLICATE_MIN_SIMILARITY = 0.8


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Keep the latest row per id, adding the id's row count (``n_rows``) and distinct city count (``n_cities``).

    Rows are ranked by latest update, then most reviews, lowest host id and lowest city. The remaining
    columns break any further ties, so the result never depends on input row order.
    """
    sort_keys = ranking_keys(
        highest=["unix_date(updated_date)", "number_of_reviews"],
        lowest=["host_id", "city"],
    )
    ranked = struct(*sort_keys, struct(*listings.columns).alias("row"))
    latest = listings.groupBy("id").agg(
        F.min(ranked)["row"].alias("row"), count("*").alias("n_rows")
    )
    city_counts = (
        listings.select("id", city_key())
        .distinct()
        .groupBy("id")
        .agg(count("*").alias("n_cities"))
    )
    return latest.join(city_counts, "id").select("row.*", "n_rows", "n_cities")


def find_near_duplicate_listings(
    listings: DataFrame,
    within_km: float = DUPLICATE_MAX_DISTANCE_KM,
    min_similarity: float = DUPLICATE_MIN_SIMILARITY,
) -> DataFrame:
    """Return all id pairs at most ``within_km`` apart whose names reach a Jaccard similarity of ``min_similarity``.

    Candidates are blocked by grid cell and by a signature of their rarest words. This blocking misses
    no matching pair and avoids an all-pairs comparison in dense areas.
    """
    tokenized = filter_valid_coordinates(listings).select(
        "id", "lon", "lat", word_set("name").alias("words")
    )
    frequent_words = commonest_words(tokenized, "words")
    distinct_listings = tokenized.distinct().withColumn(
        "words", rarest_first("words", frequent_words)
    )
    grid = Grid(10 * within_km)
    signatures = overlap_signatures("words", min_similarity)
    with_signatures = materialize(
        distinct_listings.withColumns({"signatures": signatures, "home": grid.cell()})
    )
    # A listing is an anchor only in its own cell, where it is compared with listings whose radius overlaps that cell.
    block_entries = (
        grid.cover(with_signatures, within_km)
        .select("*", inline("signatures"))
        .selectExpr(
            *distinct_listings.columns,
            "xxhash64(cell, signature) AS block",
            "is_leading AND cell = home AS is_anchor"
        )
    )
    return (
        block_candidates(block_entries)
        .filter(
            "size(a.words) < size(b.words) OR size(a.words) = size(b.words) AND a.id < b.id"
        )
        .filter(distance_km("a.lon", "a.lat", "b.lon", "b.lat") <= within_km)
        .withColumn("similarity", jaccard("a.words", "b.words"))
        .filter(col("similarity") >= min_similarity)
        .groupBy(
            least("a.id", "b.id").alias("id_a"), greatest("a.id", "b.id").alias("id_b")
        )
        .agg(F.max("similarity").alias("similarity"))
    )


def listings_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the listings with one full row per id, and report which ids had duplicate or conflicting rows."""
    deduplicated = deduplicate_listings(read_repartitioned(spark, data_dir, "listings"))
    published = Warehouse.scratch(spark).publish("unique_listings", deduplicated)
    return published.select(
        "id",
        "host_id",
        "city",
        "updated_date",
        "number_of_reviews",
        "n_rows",
        "n_cities",
    )


def listing_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listings reposted under a different id, which the mart double-counts."""
    return find_near_duplicate_listings(read_repartitioned(spark, data_dir, "listings"))
