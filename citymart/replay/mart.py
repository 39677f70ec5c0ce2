"""Replay the mart jobs on archived tables. Each returns the stored mart unless noted otherwise."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from citymart.jobs.companies import merge_batches
from citymart.jobs.daily import run_day
from citymart.jobs.mart import backfill, write_mart
from citymart.jobs.restatement import restate
from citymart.operators.calendar import collect_distinct_days, collect_date_range
from citymart.plans.companies.arrivals import get_on_time_days
from citymart.plans.mart.history import build_snapshot_marts
from citymart.replay.inputs import create_company_warehouse, create_empty_inbox
from citymart.sinks.warehouse import Warehouse
from citymart.sources.archive import read_table, read_tables

# Logical date used when reporting on the archived listings and companies.
ARCHIVE_DAY = date(2024, 1, 1)


def city_monitoring(
    spark: SparkSession, data_dir: str, ds: date = ARCHIVE_DAY
) -> DataFrame:
    """Build the mart for ``ds``: counts of distinct rental listings and customer companies per city."""
    warehouse = Warehouse.scratch(spark)
    write_mart(warehouse, ds, *read_tables(spark, data_dir, "listings", "companies"))
    return warehouse.monitoring.read()


def first_run_bootstrap(
    spark: SparkSession, data_dir: str, ds: date = ARCHIVE_DAY
) -> DataFrame:
    """Run the daily job on a new warehouse with no companies, then on the next day with all companies."""
    listings, companies = read_tables(spark, data_dir, "listings", "companies")
    warehouse = Warehouse.scratch(spark, company_files=create_empty_inbox(spark))
    warehouse.listings.replace_snapshot(listings, "archive")
    run_day(warehouse, ds)

    warehouse = warehouse.reopen()
    warehouse.listings.replace_snapshot(listings, "archive")
    warehouse.companies.replace_snapshot(companies, "archive")
    run_day(warehouse, ds + timedelta(days=1))
    return warehouse.monitoring.read()


def monitoring_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the mart for every day from the first to the last company batch."""
    listings, companies, batches = read_tables(
        spark, data_dir, "listings", "companies", "company_batches"
    )
    warehouse = Warehouse.scratch(spark)
    if days := collect_date_range(batches, "created_at"):
        backfill(warehouse, listings, companies, batches, days[0], days[-1])
    return warehouse.monitoring.read()


def monitoring_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart for each day with a listings snapshot, using the companies as of that day."""
    snapshots, companies, batches = read_tables(
        spark, data_dir, "listing_snapshots", "companies", "company_batches"
    )
    warehouse = Warehouse.scratch(spark)
    if days := collect_distinct_days(snapshots):
        warehouse.monitoring.write_clustered(
            build_snapshot_marts(snapshots, companies, batches, days), days
        )
    return warehouse.monitoring.read()


def monitoring_day_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a mart per snapshot day, then rerun the last day with current listings and the first with empty inputs."""
    snapshots, listings, companies = read_tables(
        spark, data_dir, "listing_snapshots", "listings", "companies"
    )
    warehouse = Warehouse.scratch(spark)
    if days := collect_distinct_days(snapshots):
        always_false = lit(False)
        warehouse.monitoring.write_clustered(
            build_snapshot_marts(snapshots, companies, None, days), days
        )
        write_mart(warehouse, days[-1], listings, companies)
        write_mart(
            warehouse,
            days[0],
            listings.filter(always_false),
            companies.filter(always_false),
        )
    return warehouse.monitoring.read()


def monitoring_late_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables without the late-arriving files, restate them, and return the counts that changed."""
    listings, companies, batches = read_tables(
        spark, data_dir, "listings", "companies", "company_batches"
    )
    warehouse = create_company_warehouse(spark, data_dir)
    batch_days = collect_distinct_days(batches, "created_at")
    missed_days = sorted(
        set(batch_days)
        - set(get_on_time_days(read_table(spark, data_dir, "company_files")))
    )
    on_time_batches = batches.filter(~col("created_at").isin(missed_days))
    merge_batches(warehouse, on_time_batches)
    if batch_days:
        backfill(
            warehouse,
            listings,
            companies,
            on_time_batches,
            batch_days[0],
            batch_days[-1],
        )
    return restate(
        warehouse,
        listings,
        companies,
        batches,
        missed_days,
        batch_days[-1] if batch_days else None,
    )
