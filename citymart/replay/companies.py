"""Replay the company load jobs on archived files, batches and uploads."""

from pyspark.sql import DataFrame, SparkSession

from citymart.functions.dates import date_range
from citymart.jobs.companies import (
    apply_corrections,
    load_and_validate_daily_files,
    merge_batches,
    stage_batch,
    upsert_daily_files,
)
from citymart.jobs.quarantine import (
    validate_uploads,
    merge_valid_records,
    unpack_uploads,
)
from citymart.operators.calendar import collect_distinct_days
from citymart.plans.companies.merges import (
    find_largest_batch_day,
    compute_rollback_corrections,
)
from citymart.replay.inputs import create_company_inbox, create_company_warehouse
from citymart.sinks.warehouse import Warehouse
from citymart.sources.archive import (
    read_repartitioned,
    read_table,
    read_tables,
    table_path,
)


def company_file_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each daily file, stage and upsert the accepted ones, and return the company table."""
    inbox, days = create_company_inbox(spark, data_dir)
    warehouse = create_company_warehouse(spark, data_dir, company_files=inbox)
    if days:
        upsert_daily_files(warehouse, date_range(days[0], days[-1]))
    return warehouse.companies.read()


def company_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staging table with each accepted file in turn and return the rows of all its snapshots."""
    inbox, days = create_company_inbox(spark, data_dir)
    warehouse = Warehouse.scratch(spark, company_files=inbox)
    for ds, daily_file in load_and_validate_daily_files(warehouse, days).items():
        stage_batch(warehouse, ds, daily_file)
    return warehouse.company_staging.read_snapshots(warehouse.company_staging.history())


def company_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge valid records, quarantine invalid ones, and return the load results per day."""
    return merge_valid_records(
        create_company_warehouse(spark, data_dir),
        read_table(spark, data_dir, "company_records"),
    )


def company_batch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all archived batches and return the company table."""
    warehouse = create_company_warehouse(spark, data_dir)
    merge_batches(warehouse, read_table(spark, data_dir, "company_batches"))
    return warehouse.companies.read()


def company_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed used by downstream replicas, with before and after values for each upserted company.

    All but the latest daily batch are upserted together and compacted. The latest batch is upserted in a separate
    run, which is then repeated as a no-op.
    """
    warehouse = create_company_warehouse(
        spark, data_dir, company_batches=table_path(data_dir, "company_batches")
    )
    days = collect_distinct_days(
        read_table(spark, data_dir, "company_batches"), "created_at"
    )
    upsert_daily_files(warehouse, days[:-1])
    warehouse.companies.fold()
    upsert_daily_files(warehouse, days[-1:])
    upsert_daily_files(warehouse.reopen(), days[-1:])
    return warehouse.companies.changes().drop("merged_in", "version")


def company_batch_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches, roll back the largest, and return the corrections applied."""
    companies, batches = read_tables(spark, data_dir, "companies", "company_batches")
    warehouse = create_company_warehouse(spark, data_dir)
    merge_batches(warehouse, batches)
    corrections = compute_rollback_corrections(
        warehouse.companies.read(), companies, batches, find_largest_batch_day(batches)
    )
    corrections = warehouse.publish("company_corrections", corrections)
    apply_corrections(warehouse, corrections)
    return corrections


def company_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of every readable upload, mapping columns by each file's header."""
    return unpack_uploads(
        Warehouse.scratch(spark), read_repartitioned(spark, data_dir, "company_uploads")
    )


def company_upload_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's validation result: accepted, or the first reason for rejecting the whole file."""
    return validate_uploads(
        Warehouse.scratch(spark), read_repartitioned(spark, data_dir, "company_uploads")
    )
