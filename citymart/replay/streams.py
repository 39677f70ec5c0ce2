"""Replay the streaming jobs on archived tables.

Each table is split into two deliveries, and the stream is stopped and resumed between them. The
deliveries overlap in event time, so the second contains late-arriving rows.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import StreamingQuery

from citymart.replay.inputs import (
    create_company_warehouse,
    deliver_daily_files,
    create_empty_inbox,
    write_daily_files,
)
from citymart.scratch import new_scratch_path
from citymart.sinks.warehouse import Warehouse
from citymart.sources.archive import read_repartitioned, read_table
from citymart.sources.files import FileSystem
from citymart.streaming import companies, listings, mart


def replay_in_two_deliveries(
    spark: SparkSession,
    tables: list[DataFrame],
    start_query: Callable[..., StreamingQuery],
) -> Warehouse:
    """Stream ``tables`` through ``start_query(warehouse, *streams)`` and return the resulting scratch warehouse."""
    warehouse = Warehouse.scratch(spark)
    base_dir = new_scratch_path(spark, "deliveries")
    filesystem = FileSystem(spark, base_dir)
    for table_index, table in enumerate(tables):
        table.withColumn("late", _is_late(table)).write.partitionBy("late").parquet(
            f"{base_dir}/waiting/{table_index}"
        )
        filesystem.make_folder(f"{base_dir}/inbox/{table_index}")
    for delivery_index, late_flag in enumerate(("false", "true")):
        streams = []
        for table_index, table in enumerate(tables):
            pending_dir = f"{base_dir}/waiting/{table_index}/late={late_flag}"
            inbox = f"{base_dir}/inbox/{table_index}"
            if filesystem.exists(pending_dir):
                filesystem.move(pending_dir, f"{inbox}/{delivery_index}")
            streams.append(
                spark.readStream.schema(table.schema)
                .option("recursiveFileLookup", True)
                .parquet(inbox)
            )
        start_query(warehouse.reopen(), *streams).awaitTermination()
    return warehouse


def company_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived daily files out of order and return the upserted company table."""
    inbox = create_empty_inbox(spark)
    warehouse = create_company_warehouse(spark, data_dir, company_files=inbox)
    paths_by_day = write_daily_files(read_table(spark, data_dir, "company_records"))
    for days in (sorted(paths_by_day)[1::2], sorted(paths_by_day)[::2]):
        deliver_daily_files(spark, {ds: paths_by_day[ds] for ds in days}, inbox)
        companies.stream_upsert(warehouse.reopen()).awaitTermination()
    return warehouse.companies.read()


def company_move_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the company batches and return every change of a company's city."""
    batches = read_table(spark, data_dir, "company_batches").select(
        "id", "city", "created_at"
    )
    start_query = partial(
        companies.stream_moves, starting=read_table(spark, data_dir, "companies")
    )
    return companies.company_moves(
        replay_in_two_deliveries(spark, [batches], start_query)
    ).read()


def company_weekly_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the company batches and return record counts per week and city."""
    batches = read_table(spark, data_dir, "company_batches").drop("address")
    warehouse = replay_in_two_deliveries(
        spark, [batches], companies.stream_weekly_activity
    )
    return companies.weekly_activity(warehouse).read()


def listing_export_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export lines and return listing counts per day and city."""
    lines = read_repartitioned(spark, data_dir, "listing_exports")
    return listings.export_counts(
        replay_in_two_deliveries(spark, [lines], listings.stream_export_counts)
    ).read()


def listing_registry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listing snapshots and return the registry of all listings seen."""
    snapshots = read_table(spark, data_dir, "listing_snapshots").select(
        "id", *listings.LATEST_COLUMNS
    )
    return listings.read_registry(
        replay_in_two_deliveries(spark, [snapshots], listings.stream_registry)
    )


def city_monitoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listings and company batches and return the incrementally updated city mart."""
    listings_df = read_table(spark, data_dir, "listings").select("id", "city")
    batches = read_table(spark, data_dir, "company_batches").select(
        "id", "city", "created_at"
    )
    start_query = partial(
        mart.stream_city_mart, starting=read_table(spark, data_dir, "companies")
    )
    return mart.live_monitoring(
        replay_in_two_deliveries(spark, [listings_df, batches], start_query)
    ).read()


def _is_late(df: DataFrame) -> Column:
    """Flag about half of the rows as late, using a row hash to spread them across all days and ids."""
    return xxhash64(*df.columns) < 0
