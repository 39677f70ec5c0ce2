"""Locate listings by their coordinates, regardless of the city entered by the host."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, row_number, struct, upper

from citymart.functions.addresses import clean_zip
from citymart.functions.columns import first_matching_reason
from citymart.functions.geo import distance_km, is_valid_position
from citymart.functions.text import trimmed_city_key
from citymart.operators.counts import count_distinct_by, full_join_counts
from citymart.operators.skew import lookup_join
from citymart.operators.spatial import join_within_radius, filter_valid_coordinates
from citymart.plans.places.directory import fill_cities
from citymart.sources.archive import read_repartitioned, read_table, read_tables

# A position matches a town only if it is within this distance of one of the town's directory entries.
MAX_TOWN_DISTANCE_KM = 25.0
CATCHMENT_RADIUS_KM = 10.0


def find_nearest_towns(
    listings: DataFrame, directory: DataFrame, radius_km: float = MAX_TOWN_DISTANCE_KM
) -> DataFrame:
    """Find the nearest directory entry for each distinct listing position; nulls if none is within ``radius_km``."""
    entry = struct("zip", col("city").alias("town"))
    town_locations = (
        filter_valid_coordinates(directory)
        .groupBy("lon", "lat")
        .agg(F.min(entry).alias("entry"))
    )
    points = filter_valid_coordinates(listings).select("id", "lon", "lat").distinct()
    return join_within_radius(
        points, town_locations, radius_km, nearest_only=True
    ).select(*points.columns, "entry.*", "distance_km")


def compute_catchments(
    companies: DataFrame,
    directory: DataFrame,
    listings: DataFrame,
    radius_km: float = CATCHMENT_RADIUS_KM,
) -> DataFrame:
    """For each directory zip code with customers, count them and the distinct listings and hosts within ``radius_km``."""
    zip_locations = (
        filter_valid_coordinates(directory).select("zip", "lon", "lat").distinct()
    )
    customer_counts = companies.groupBy(clean_zip().alias("zip")).agg(
        count("*").alias("nb_customers")
    )
    points = filter_valid_coordinates(listings).select("id", "host_id", "lon", "lat")
    # Points are repartitioned by id before the join fans out, so deduplicating by (id, zip) needs no extra shuffle.
    is_first = (
        row_number().over(Window.partitionBy("id", "zip").orderBy("host_id")) == 1
    )
    supply = (
        join_within_radius(
            points,
            zip_locations.join(customer_counts, "zip", "semi"),
            radius_km,
            spread_by="id",
        )
        .filter("zip IS NOT NULL")
        .withColumn("is_first", is_first)
        .groupBy("zip", "host_id")
        .agg(count_if("is_first").alias("n_listings"))
        .groupBy("zip")
        .agg(
            F.sum("n_listings").alias("nb_listings"), count("host_id").alias("nb_hosts")
        )
    )
    return (
        customer_counts.join(zip_locations, "zip", "semi")
        .join(supply, "zip", "left")
        .fillna(0)
    )


def build_geocoded_mart(
    listings: DataFrame, companies: DataFrame, directory: DataFrame
) -> DataFrame:
    """Build the city mart by directory town, ignoring user-entered cities.

    Listings are assigned to the nearest town, and companies to their zip code's town if it is unambiguous.
    Unmatched records are counted in their source's null-city row.
    """
    town = upper("town").alias("city")
    geocoded = find_nearest_towns(listings, directory).select("id", town)
    invalid_positions = listings.filter(
        ~is_valid_position("coordinates.lon", "coordinates.lat").eqNullSafe(True)
    ).select("id")
    listing_cities = geocoded.unionByName(invalid_positions, allowMissingColumns=True)
    company_cities = fill_cities(
        companies.withColumn("city", lit(None).cast("string")), directory
    )
    return full_join_counts(
        count_distinct_by(listing_cities, ["city"], "id", "nb_listings"),
        count_distinct_by(company_cities, ["city"], "id", "nb_customers"),
        ["city"],
    )


def audit_coordinates(
    listings: DataFrame, directory: DataFrame, radius_km: float = MAX_TOWN_DISTANCE_KM
) -> DataFrame:
    """Return each distinct id, city and position with a coordinate validation ``status``.

    The status is the first match among ``missing``, ``out_of_range``, ``zero`` (0, 0), ``unchecked`` (the
    directory has no coordinates for the city), ``ok`` (within ``radius_km`` of the city), ``swapped``
    (within ``radius_km`` once lon and lat are swapped) and ``elsewhere``.
    """
    town_locations = (
        filter_valid_coordinates(directory)
        .select(trimmed_city_key(), "lon", "lat")
        .distinct()
    )
    points = listings.select("id", trimmed_city_key(), "coordinates.*")
    distances = (
        lookup_join(
            points, town_locations.toDF("city", "town_lon", "town_lat"), ["city"]
        )
        .groupBy(*points.columns)
        .agg(
            count("town_lon").alias("n_entries"),
            F.min(distance_km("lon", "lat", "town_lon", "town_lat")).alias(
                "as_given_km"
            ),
            F.min(distance_km("lat", "lon", "town_lon", "town_lat")).alias(
                "swapped_km"
            ),
        )
    )
    status = first_matching_reason(
        {
            "missing": "lon IS NULL OR lat IS NULL",
            "out_of_range": ~is_valid_position(),
            "zero": "lon = 0 AND lat = 0",
            "unchecked": "n_entries = 0",
            "ok": col("as_given_km") <= radius_km,
            "swapped": col("swapped_km") <= radius_km,
            "elsewhere": "true",
        }
    )
    return distances.select(*points.columns, status.alias("status"))


def listing_nearest_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse-geocode each listing position to a zip code and town from the directory."""
    return find_nearest_towns(
        read_repartitioned(spark, data_dir, "listings"),
        read_table(spark, data_dir, "postal_codes"),
    )


def company_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing counts within the catchment radius of each zip code that has customers."""
    companies, directory = read_tables(spark, data_dir, "companies", "postal_codes")
    return compute_catchments(
        companies, directory, read_repartitioned(spark, data_dir, "listings")
    )


def city_monitoring_located(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city mart from coordinates and zip codes, so missing or misspelt cities do not affect it."""
    companies, directory = read_tables(spark, data_dir, "companies", "postal_codes")
    return build_geocoded_mart(
        read_repartitioned(spark, data_dir, "listings"), companies, directory
    )


def listing_coordinate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag listing coordinates that are missing, swapped or far from the city entered by the host."""
    return audit_coordinates(
        read_repartitioned(spark, data_dir, "listings"),
        read_table(spark, data_dir, "postal_codes"),
    )
