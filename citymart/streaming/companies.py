"""Streaming jobs for company files and batches."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_set,
    expr,
    lit,
    max_by,
    sort_array,
    struct,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery

from citymart.frames import create_local_df
from citymart.functions.text import city_key
from citymart.jobs.companies import merge_company_files
from citymart.jobs.deliveries import ValidatedBatch
from citymart.operators.merge import upsert_rows
from citymart.sinks.commits import ConcurrentWriteError
from citymart.sinks.deltas import DeltaTable, batch_label
from citymart.sinks.tables import DailyTable
from citymart.sinks.warehouse import Warehouse
from citymart.sources.company_files import (
    CompanyFile,
    find_zero_byte_files,
    stream_file_parts,
)
from citymart.sources.files import FileStatus
from citymart.streaming.runner import start_stream, create_one_shot_stream

log = logging.getLogger(__name__)

# Keeps the date-ordered observations whose city differs from the previous one. The first is the origin, not a move.
_CITY_MOVES_EXPR = """
    filter(
        zip_with(sightings, concat(array(string(NULL)), sightings.city),
                 (seen, before) -> struct(seen.created_at AS moved_on, before AS from_city, seen.city AS to_city)),
        step -> step.from_city <> step.to_city)"""
_WEEKLY_ACTIVITY_KEYS = ["week_start", "city"]


def stream_upsert(warehouse: Warehouse, interval: str | None = None) -> StreamingQuery:
    """Validate daily files as they arrive and upsert them into the company table using the daily job's merge.

    The state store tracks the parts received for each day, and a day is not merged until all of its numbered
    parts have arrived. A file is always validated as a whole: if another part arrives after a merge, the merge is
    rolled back and all parts are revalidated together. Late files never overwrite newer data, micro-batch replays
    are idempotent, and the daily job can run concurrently.

    Rejected files, including those with no bytes or no records, are recorded in ``rejected_files``.
    """
    spark = warehouse.spark
    inbox_dir = warehouse.settings.inbox
    parts_by_day_df = (
        stream_file_parts(spark, inbox_dir)
        .groupBy("ds")
        .agg(collect_set("part").alias("parts"))
    )
    rejected_table = rejected_files(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = [
            CompanyFile(ds, tuple(FileStatus(*part) for part in sorted(parts)))
            for ds, parts in batch_df.collect()
        ]
        for file in files:
            if file.missing_parts:
                log.info(
                    "the company file of %s waits for %d more parts",
                    file.ds,
                    file.missing_parts,
                )
        # A zero-byte file triggers a micro-batch but produces no rows, so it can only be found by listing the inbox.
        rejected_days = set(rejected_table.days())
        files += [
            file
            for file in find_zero_byte_files(spark, inbox_dir)
            if file.ds not in rejected_days
        ]
        complete_files = [file for file in files if not file.missing_parts]
        _record_rejections(
            rejected_table,
            _merge_with_retries(warehouse, complete_files, batch_label(batch_id)),
        )

    return start_stream(
        warehouse, "company_upsert", parts_by_day_df, process_batch, interval
    )


def rejected_files(warehouse: Warehouse) -> DailyTable:
    return warehouse.daily_table("rejected_files", "ds date, reason string")


def stream_moves(
    warehouse: Warehouse,
    batches: DataFrame,
    starting: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``company_moves``, which has one row for each change of a company's city.

    The state holds each company's city by date (at most one per day), plus its undated city from ``starting``,
    the initial company table. A late batch can invalidate or renumber moves, so each micro-batch writes the full
    move history of every affected company, replacing that company's previous rows.
    """
    initial_df = create_one_shot_stream(
        warehouse,
        "company_moves_start",
        starting.filter("city IS NOT NULL").select("id", "city"),
    )
    observations_df = (
        batches.filter("city IS NOT NULL")
        .select("id", "city", "created_at")
        .unionByName(initial_df, True)
    )
    city_history = sort_array(collect_set(struct("created_at", city_key())))
    history_df = observations_df.groupBy("id").agg(city_history.alias("sightings"))
    moves_df = history_df.filter("size(sightings) > 1").selectExpr(
        "id", f"{_CITY_MOVES_EXPR} AS moves"
    )
    return start_stream(
        warehouse, "company_moves", moves_df, company_moves(warehouse).append, interval
    )


def company_moves(warehouse: Warehouse) -> DeltaTable:
    schema = "id long, moved_on date, from_city string, to_city string, move_no int"
    delta_schema = "id long, moves array<struct<moved_on: date, from_city: string, to_city: string>>"
    return warehouse.delta_table(
        "company_moves", schema, delta_schema, _merge_move_deltas, in_mart=True
    )


def stream_weekly_activity(
    warehouse: Warehouse, batches: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``weekly_activity``: counts of records, distinct companies and missing zips per week and city.

    Streaming does not support distinct aggregations, so records deduplicated by week, city and company are
    counted alongside all records. Each micro-batch writes only the totals that changed, as a delta.
    """
    records_df = batches.select(
        trunc("created_at", "week").alias("week_start"), city_key(), "id", "zip"
    )
    deduplicated_df = (
        records_df.select(*_WEEKLY_ACTIVITY_KEYS, "id")
        .dropDuplicates()
        .withColumn("is_first", lit(True))
    )
    totals_df = (
        records_df.unionByName(deduplicated_df, allowMissingColumns=True)
        .groupBy(*_WEEKLY_ACTIVITY_KEYS)
        .agg(
            expr("count_if(is_first IS NULL) AS n_records"),
            expr("count(is_first) AS n_companies"),
            expr("count_if(is_first IS NULL AND zip IS NULL) AS n_no_zip"),
        )
    )
    return start_stream(
        warehouse,
        "weekly_activity",
        totals_df,
        weekly_activity(warehouse).append,
        interval,
    )


def weekly_activity(warehouse: Warehouse) -> DeltaTable:
    schema = (
        "week_start date, city string, n_records long, n_companies long, n_no_zip long"
    )
    return warehouse.delta_table(
        "weekly_activity",
        schema,
        schema,
        _merge_activity_deltas,
        in_mart=True,
        bucket_by="week_start",
    )


def _merge_activity_deltas(activity: DataFrame, deltas: DataFrame) -> DataFrame:
    latest_totals = [
        max_by(name, "batch_id").alias(name)
        for name in activity.columns
        if name not in _WEEKLY_ACTIVITY_KEYS
    ]
    return upsert_rows(
        activity,
        deltas.groupBy(*_WEEKLY_ACTIVITY_KEYS).agg(*latest_totals),
        _WEEKLY_ACTIVITY_KEYS,
    )


def _merge_move_deltas(moves: DataFrame, deltas: DataFrame) -> DataFrame:
    latest_df = deltas.groupBy("id").agg(max_by("moves", "batch_id").alias("moves"))
    numbered_df = latest_df.selectExpr(
        "id", "posexplode(moves) AS (place, move)"
    ).selectExpr("id", "move.*", "place + 1 AS move_no")
    return moves.join(latest_df, "id", "anti").unionByName(numbered_df)


def _merge_with_retries(
    warehouse: Warehouse, files: list[CompanyFile], label: str
) -> dict[date, ValidatedBatch]:
    """Merge the files, retrying on concurrent write conflicts because a stream has no scheduler to rerun it."""
    while True:
        try:
            return merge_company_files(warehouse, files, label)
        except ConcurrentWriteError as exc:
            log.info("merging again: %s", exc)


def _record_rejections(
    table: DailyTable, batches_by_day: dict[date, ValidatedBatch]
) -> None:
    """Write a row for each rejected day, and delete the row of any previously rejected day that is now accepted."""
    rows = [
        {"ds": ds, "reason": batch.reason}
        for ds, batch in batches_by_day.items()
        if batch.faults
    ]
    if days := {row["ds"] for row in rows} | batches_by_day.keys() & set(table.days()):
        table.write_clustered(
            create_local_df(table.spark, table.schema, rows).coalesce(1), days
        )
