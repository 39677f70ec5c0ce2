"""Replay the listings load jobs on archived exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from citymart import schemas
from citymart.jobs.listings import (
    LOADED,
    land_exports,
    load_with_quarantine,
    refresh_listings,
)
from citymart.operators.calendar import collect_distinct_days
from citymart.replay.inputs import create_export_mirror
from citymart.sinks.landing import read_landed_lines
from citymart.sinks.warehouse import Warehouse
from citymart.sources.archive import read_repartitioned, read_table, table_path
from citymart.sources.export import ArchivedExport

FLAT_LISTING_COLUMNS = [
    "coordinates.*" if name == "coordinates" else name
    for name in schemas.LISTINGS.names
]


def listings_export_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each day's export from a mirror of the service into the landing zone, and return the landed lines."""
    exports = read_table(spark, data_dir, "listing_exports")
    landed_by_day = land_exports(
        Warehouse.scratch(spark, export=create_export_mirror(exports)),
        collect_distinct_days(exports),
    )
    return read_landed_lines(spark, list(landed_by_day.values()))


def listings_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every daily refresh and return the listings table with the ``ds`` of the last loaded extract."""
    warehouse = Warehouse.scratch(
        spark, export=ArchivedExport(table_path(data_dir, "listing_exports"))
    )
    outcomes = refresh_listings(
        warehouse, collect_distinct_days(read_table(spark, data_dir, "listing_exports"))
    )
    last_loaded_day = max(
        (outcome.ds for outcome in outcomes if outcome.status == LOADED), default=None
    )
    return warehouse.listings.read().select(
        lit(last_loaded_day).cast("date").alias("ds"), *FLAT_LISTING_COLUMNS
    )


def listings_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid export lines for all days and countries as typed rows, and quarantine the rest."""
    days = collect_distinct_days(read_table(spark, data_dir, "listing_exports"))
    valid_listings, _ = load_with_quarantine(
        Warehouse.scratch(spark),
        read_repartitioned(spark, data_dir, "listing_exports"),
        days,
    )
    return valid_listings.select("line_id", "ds", *FLAT_LISTING_COLUMNS)
