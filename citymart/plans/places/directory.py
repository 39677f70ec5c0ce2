"""Enrich companies and listings from the postal directory. Most companies have a zip code but no city."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    struct,
    upper,
    when,
)

from citymart.frames import create_local_df
from citymart.functions.addresses import clean_zip
from citymart.functions.columns import first_matching_reason
from citymart.functions.text import city_key, is_blank, trimmed_city_key
from citymart.operators.counts import full_join_counts
from citymart.operators.skew import lookup_join
from citymart.plans.mart.counts import count_listings_per_city
from citymart.sinks.warehouse import Warehouse
from citymart.sources.archive import read_tables

UNKNOWN = "unknown"


def audit_zips(companies: DataFrame, directory: DataFrame) -> DataFrame:
    """Return each company's cleaned zip code and its first failed validation check, or ``ok``."""
    cleaned = companies.select(
        "id", nullif(clean_zip(), lit("")).alias("zip"), trimmed_city_key()
    )
    known_zips = directory.select("zip", lit(True).alias("is_listed")).distinct()
    zip_city_pairs = directory.select(
        "zip", trimmed_city_key(), lit(True).alias("agrees")
    ).distinct()
    status = first_matching_reason(
        {
            "missing": col("zip").isNull(),
            "malformed": ~col("zip").rlike(r"^[0-9]{5}\z"),
            "unknown": col("is_listed").isNull(),
            "no_city": col("city").isNull(),
            "mismatch": col("agrees").isNull(),
            "ok": lit(True),
        }
    )
    joined = lookup_join(
        lookup_join(cleaned, known_zips, ["zip"]), zip_city_pairs, ["zip", "city"]
    )
    return joined.select("id", col("zip").alias("zip_clean"), status.alias("status"))


def fill_cities(companies: DataFrame, directory: DataFrame) -> DataFrame:
    """Upper-case company cities and fill blank ones from the zip code when it maps to exactly one town.

    ``source`` is ``given``, ``zip``, ``ambiguous`` or ``none``; ``n_candidates`` counts the zip code's towns.
    """
    towns_by_zip = directory.groupBy(col("zip").alias("zip_clean")).agg(
        count_distinct(upper("city")).alias("n_candidates"),
        F.min(upper("city")).alias("town"),
    )
    joined = lookup_join(
        companies.withColumn("zip_clean", clean_zip()), towns_by_zip, ["zip_clean"]
    ).fillna(0, ["n_candidates"])
    has_city = ~is_blank(col("city"))
    n_candidates = col("n_candidates")
    source = first_matching_reason(
        {
            "given": has_city,
            "zip": n_candidates == 1,
            "ambiguous": n_candidates > 1,
            "none": lit(True),
        }
    )
    city = when(has_city, upper("city")).when(n_candidates == 1, col("town"))
    return joined.withColumns({"source": source, "city": city}).select(
        *companies.columns, "source", "n_candidates"
    )


def build_enriched_mart(
    listings: DataFrame, companies: DataFrame, directory: DataFrame
) -> DataFrame:
    """Build the city mart after :func:`fill_cities`; ``nb_filled`` counts customers whose city was filled in."""
    customer_counts = (
        fill_cities(companies, directory)
        .groupBy("city")
        .agg(
            count("*").alias("nb_customers"),
            count_if(col("source") == "zip").alias("nb_filled"),
        )
    )
    return full_join_counts(
        count_listings_per_city(listings), customer_counts, ["city"]
    )


def build_regional_mart(
    listings: DataFrame, companies: DataFrame, directory: DataFrame
) -> DataFrame:
    """Count distinct listings and customers per ``department``, per ``region`` and in ``total``.

    Listings are matched by city and companies by zip code. A key that matches several areas is assigned
    to the first in (region, department) sort order.
    """
    areas = directory.dropna(subset=["region", "department"])

    def assign_area(
        df: DataFrame, join_key: Column, directory_key: Column, id_alias: str
    ) -> DataFrame:
        area_lookup = areas.groupBy(directory_key.alias("key")).agg(
            F.min(struct("region", "department")).alias("area")
        )
        joined = lookup_join(
            df.select(col("id").alias(id_alias), join_key.alias("key")),
            area_lookup,
            ["key"],
        )
        return joined.select(id_alias, "area.*").fillna(UNKNOWN)

    ids = assign_area(listings, city_key(), city_key(), "listing").unionByName(
        assign_area(companies, clean_zip(), col("zip"), "company"),
        allowMissingColumns=True,
    )
    rollup_sql = "stack(3, 'department', region, department, 'region', region, NULL, 'total', NULL, NULL)"
    # Each row holds either a listing id or a company id, so one distinct deduplicates both at every level.
    distinct_ids = ids.selectExpr(
        "listing", "company", f"{rollup_sql} AS (level, region, department)"
    ).distinct()
    total_even_if_empty = create_local_df(
        ids.sparkSession, "level string", [{"level": "total"}]
    )
    return (
        distinct_ids.unionByName(total_even_if_empty, allowMissingColumns=True)
        .groupBy("level", "region", "department")
        .agg(
            count("listing").alias("nb_listings"),
            count("company").alias("nb_customers"),
        )
    )


def company_zip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each company's zip code for format, presence in the directory and consistency with the city."""
    return audit_zips(*read_tables(spark, data_dir, "companies", "postal_codes"))


def company_city_from_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the companies table with cities filled in from zip codes, and report the source of each city."""
    enriched = fill_cities(*read_tables(spark, data_dir, "companies", "postal_codes"))
    published = Warehouse.scratch(spark).publish("enriched_companies", enriched)
    return published.select("id", "city", "source", "n_candidates")


def city_monitoring_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city mart with missing company cities filled in from zip codes."""
    return build_enriched_mart(
        *read_tables(spark, data_dir, "listings", "companies", "postal_codes")
    )


def region_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing and customer counts by department, by region and for the whole country."""
    return build_regional_mart(
        *read_tables(spark, data_dir, "listings", "companies", "postal_codes")
    )
