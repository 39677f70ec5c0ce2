"""Company loads that quarantine invalid input and continue with the valid records."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    when,
)

from citymart import schemas
from citymart.functions.dates import ds_in
from citymart.jobs.companies import merge_batches
from citymart.operators.calendar import collect_distinct_days
from citymart.operators.checks import flag_duplicates
from citymart.plans.companies.records import record_rejection_reason, to_staging_rows
from citymart.plans.companies.states import build_state_transitions
from citymart.plans.companies.uploads import judge_uploads, read_uploads
from citymart.scratch import materialize, workspace
from citymart.sinks.tables import DailyTable
from citymart.sinks.warehouse import Warehouse
from citymart.sources.company_files import find_daily_files, read_daily_csv


def company_quarantine(warehouse: Warehouse) -> DailyTable:
    """Return the quarantine table, which holds each raw invalid record with its rejection ``reason``."""
    schema = f"{schemas.to_ddl(schemas.COMPANY_RECORDS)}, reason string"
    return warehouse.daily_table("company_quarantine", schema, in_mart=True)


def merge_valid_records(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Merge the good records of daily files and keep the bad ones in ``company_quarantine``.

    A record is bad if it would reject its file; all records of a repeated id are. Returns per day
    how many records there were, and how many were quarantined, inserted and updated.
    """
    validated = materialize(_with_rejection_reasons(records))
    invalid = validated.filter("reason IS NOT NULL")
    valid = to_staging_rows(validated.filter("reason IS NULL"))
    company_quarantine(warehouse).write_clustered(
        invalid, collect_distinct_days(validated)
    )
    pre_merge = warehouse.companies.read()
    merge_batches(warehouse, valid)

    merge_actions = build_state_transitions(pre_merge, valid, "id").selectExpr(
        "ds", "if(previous IS NULL, 'inserted', 'updated') AS action"
    )
    actions = merge_actions.union(invalid.select("ds", lit("quarantined")))
    return actions.groupBy("ds").agg(
        count("*").alias("n_records"),
        *(
            count_if(col("action") == action).alias(f"n_{action}")
            for action in ("quarantined", "inserted", "updated")
        ),
    )


def merge_files_with_quarantine(
    warehouse: Warehouse, days: Collection[date]
) -> list[date]:
    """Take the files of ``days`` without their bad records, which go to ``company_quarantine``. Returns those taken.

    This is for a rejected file whose sender will not mend it soon. Its good records count as the day's file, so the
    next daily run completes the day and restates the later ones, and a mended file would take their place.
    A file that is merged already, lacks a part or cannot be read as CSV throughout is left alone.
    """
    spark = warehouse.spark
    table = warehouse.companies
    version = table.current()
    merged_files = table.merged_files(version)
    daily_files = find_daily_files(spark, warehouse.settings.inbox, set(days))
    files = [
        file
        for file in daily_files
        if file.parts
        and not file.missing_parts
        and merged_files.get(file.ds) != file.fingerprint
    ]
    if not files:
        return []
    with workspace(spark, "salvage") as store:
        records = store(
            read_daily_csv(spark, files, store).withColumn(
                "record_id", monotonically_increasing_id()
            )
        )
        unreadable_days = collect_distinct_days(records.filter("fault IS NOT NULL"))
        if files_to_merge := {
            file.ds: file.fingerprint
            for file in files
            if file.ds not in unreadable_days
        }:
            validated = store(
                _with_rejection_reasons(records.filter(ds_in(files_to_merge)))
            )
            # Write invalid records first, so a crash cannot lose them after their file is marked as merged.
            company_quarantine(warehouse).write_clustered(
                validated.filter("reason IS NOT NULL"), files_to_merge
            )
            valid = to_staging_rows(validated.filter("reason IS NULL"))
            table.merge(
                valid,
                files_to_merge,
                "salvaged",
                version,
                withdrawn=files_to_merge.keys() & merged_files.keys(),
            )
    return sorted(files_to_merge)


def validate_uploads(warehouse: Warehouse, uploads: DataFrame) -> DataFrame:
    """Validate each upload and add the rejected ones, unchanged, to ``rejected_uploads``."""
    is_rejected = col("verdict") != "accepted"
    validated = materialize(
        judge_uploads(uploads).withColumn("content", when(is_rejected, col("content")))
    )
    rejected = validated.filter(is_rejected).select(*uploads.columns, "verdict")
    warehouse.publish_rows("rejected_uploads", rejected, ["upload_id"])
    return validated.select("upload_id", "ds", "verdict", "n_records")


def unpack_uploads(warehouse: Warehouse, uploads: DataFrame) -> DataFrame:
    """The records of all readable uploads. The others are added to ``unreadable_uploads``."""
    unpacked = materialize(read_uploads(uploads))
    unreadable = unpacked.filter("fault IS NOT NULL").select(
        "upload_id", "file_name", "fault"
    )
    warehouse.publish_rows("unreadable_uploads", unreadable, ["upload_id"])
    return unpacked.filter("record_no IS NOT NULL").drop("file_name", "fault")


def _with_rejection_reasons(records: DataFrame) -> DataFrame:
    flagged = flag_duplicates(records, "id", ["ds"], "record_id")
    reason = coalesce(
        record_rejection_reason(), when(col("is_repeated"), "duplicate_id")
    )
    return flagged.select(*records.columns, reason.alias("reason"))
