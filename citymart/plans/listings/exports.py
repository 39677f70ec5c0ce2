"""Data quality reports on listing exports: invalid lines, country filter counts and schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from citymart import schemas
from citymart.settings import COUNTRY
from citymart.sources.archive import read_repartitioned
from citymart.sources.ndjson import parse_lines, explode_top_level_fields


def find_line_violations(exports: DataFrame, country: str = COUNTRY) -> DataFrame:
    """Return each invalid line with its ``reason``. An invalid line for ``country`` blocks that day's load."""
    invalid = parse_lines(exports, schemas.LISTINGS).filter(col("reason").isNotNull())
    return invalid.select(
        "line_id",
        "ds",
        "country",
        "reason",
        col("country").eqNullSafe(country).alias("blocks_load"),
    )


def count_by_facet(exports: DataFrame, country: str = COUNTRY) -> DataFrame:
    """Count lines, valid lines and distinct listings per day and country, flagging those the country filter keeps."""
    valid_id = when(col("reason").isNull(), col("id"))
    lines = parse_lines(exports, schemas.LISTINGS).select(
        "ds", "country", valid_id.alias("id")
    )
    return lines.groupBy(
        "ds", "country", col("country").eqNullSafe(country).alias("kept")
    ).agg(
        count("*").alias("n_lines"),
        count("id").alias("n_usable"),
        count_distinct("id").alias("n_listings"),
    )


def profile_export_fields(exports: DataFrame) -> DataFrame:
    """Profile each top-level field: whether the schema declares it, its line and null counts, and its date range."""
    daily_counts = (
        explode_top_level_fields(exports.select("ds", "line"))
        .groupBy("field", "ds")
        .agg(
            count("*").alias("n_lines"), count_if(col("value").isNull()).alias("n_null")
        )
    )
    return daily_counts.groupBy(
        "field", col("field").isin(schemas.LISTINGS.names).alias("declared")
    ).agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_null").alias("n_null"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        count("*").alias("n_days"),
    )


def listing_export_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every archived export line that would fail the typed load, with the reason."""
    return find_line_violations(read_repartitioned(spark, data_dir, "listing_exports"))


def export_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily export counts per country and whether the country filter keeps them."""
    return count_by_facet(read_repartitioned(spark, data_dir, "listing_exports"))


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields seen in the export over time, including undeclared ones that the load drops."""
    return profile_export_fields(read_repartitioned(spark, data_dir, "listing_exports"))
