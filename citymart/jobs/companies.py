"""Company upsert: validate each daily file as a whole, stage it, and merge it into the company table.

The company table records which file was merged for each day. This makes the upsert idempotent: a file is merged
once, regardless of which job picks it up or how often.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from citymart import schemas
from citymart.jobs.deliveries import (
    UNREACHABLE,
    ValidatedBatch,
    LoadOutcome,
    stage_and_validate_batches,
)
from citymart.operators.calendar import collect_distinct_days
from citymart.operators.merge import collapse_batches, merge_upsert
from citymart.plans.companies.records import parse_records
from citymart.scratch import workspace
from citymart.sinks.snapshots import Snapshot
from citymart.sinks.warehouse import Warehouse
from citymart.sources.company_files import CompanyFile, find_daily_files, read_daily_csv
from citymart.sources.files import FileSystem

log = logging.getLogger(__name__)

MERGED = "merged"
NO_FILE = "no_file"
REJECTED = "rejected"

# Commit label for merges made by the daily job.
DAILY_LABEL = "daily"


def upsert_daily_files(
    warehouse: Warehouse, days: Sequence[date], again: bool = False
) -> list[LoadOutcome]:
    """Merge the valid files for ``days`` and return one outcome per day. Raises if the source is missing.

    With ``again``, previously merged files are merged again, which marks their companies as updated.
    """
    if warehouse.settings.company_batches:
        batches = _merge_archived_batches(warehouse, days, again)
    else:
        files = find_daily_files(warehouse.spark, warehouse.settings.inbox, set(days))
        batches = merge_company_files(warehouse, files, DAILY_LABEL, again)
    return _build_outcomes(warehouse, days, batches, NO_FILE)


def upsert_if_reachable(
    warehouse: Warehouse, days: Sequence[date], again: bool = False
) -> list[LoadOutcome]:
    """Run :func:`upsert_daily_files`, reporting a missing source as ``UNREACHABLE`` instead of raising."""
    source = warehouse.settings.company_batches or warehouse.settings.inbox
    if FileSystem(warehouse.spark, source).exists(source):
        return upsert_daily_files(warehouse, days, again)
    log.warning("the folder of company files is not there: %s", source)
    return _build_outcomes(warehouse, days, {}, UNREACHABLE, "no such folder")


def merge_company_files(
    warehouse: Warehouse, files: Sequence[CompanyFile], label: str, again: bool = False
) -> dict[date, ValidatedBatch]:
    """Validate the files that have not been merged yet, stage the valid ones in order, and merge them.

    A file that has changed since it was merged is revalidated. A single atomic commit retracts its previous
    contents and merges all valid files, so an interrupted run leaves either all the old files or all the new ones.
    """
    table = warehouse.companies
    staging = warehouse.company_staging
    version = table.current()
    merged_files = {} if again else table.merged_files(version)
    pending_files = {
        file.ds: file for file in files if merged_files.get(file.ds) != file.fingerprint
    }
    batches = validate_daily_files(warehouse, list(pending_files.values()))
    changed_days = sorted(pending_files.keys() & merged_files.keys())
    for ds in changed_days:
        log.warning("the company file of %s has changed since it was merged", ds)
    staged = {
        ds: snapshot
        for ds, batch in batches.items()
        if (snapshot := stage_batch(warehouse, ds, batch))
    }
    if staged:
        fingerprints = {ds: pending_files[ds].fingerprint for ds in staged}
        table.merge(
            staging.read_snapshots(list(staged.values())),
            fingerprints,
            label,
            version,
            changed_days,
        )
    elif changed_days:
        table.withdraw(*changed_days, label=label, after=version)
    return {file.ds: batches.get(file.ds, ValidatedBatch()) for file in files}


def load_and_validate_daily_files(
    warehouse: Warehouse, days: Sequence[date]
) -> dict[date, ValidatedBatch]:
    """Parse and validate the files that exist for ``days`` without modifying any table."""
    return validate_daily_files(
        warehouse,
        find_daily_files(warehouse.spark, warehouse.settings.inbox, set(days)),
    )


def validate_daily_files(
    warehouse: Warehouse, files: Sequence[CompanyFile]
) -> dict[date, ValidatedBatch]:
    """Read all files in one pass, validate each independently, and log the rejected ones.

    A file is rejected if it has zero bytes, a missing or unreadable part, an invalid record (see
    :func:`parse_records`), or a duplicate id. A header-only file is accepted.
    """
    batches = {
        file.ds: ValidatedBatch(faults=_missing_part_errors(file)) for file in files
    }
    if readable_files := [file for file in files if not batches[file.ds].faults]:
        with workspace(warehouse.spark, "company-lines") as store:
            records = read_daily_csv(warehouse.spark, readable_files, store)
            batches |= stage_and_validate_batches(
                warehouse, parse_records(records), unique="id"
            )
    for ds, batch in batches.items():
        if batch.faults:
            log.warning("rejected the company file of %s: %s", ds, batch.reason)
    return dict(sorted(batches.items()))


def stage_batch(
    warehouse: Warehouse, ds: date, batch: ValidatedBatch
) -> Snapshot | None:
    """Replace the staging table with a valid batch. For a rejected batch, do nothing and return None."""
    return (
        None
        if batch.faults
        else warehouse.company_staging.adopt_snapshot(batch.folder, ds.isoformat())
    )


def merge_batches(
    warehouse: Warehouse, batches: DataFrame, label: str = "batches"
) -> None:
    """Bulk-merge any number of validated batches by date in a single commit.

    A table with no merge history is rewritten once, without a change feed. Otherwise the batches are added to the
    history by date, so replicas can sync and the next daily run restates the affected mart partitions.
    """
    companies = warehouse.companies
    version = companies.current()
    if not companies.merges(version):
        merged_df = merge_upsert(
            companies.read(version), collapse_batches(companies.align(batches))
        )
        companies.replace_snapshot(merged_df, label, bucket_aligned=True, after=version)
    elif days := collect_distinct_days(batches, "created_at"):
        companies.merge_loose(
            batches.select(*schemas.COMPANY_STAGING.names).distinct(),
            days,
            label,
            version,
        )


def apply_corrections(
    warehouse: Warehouse, corrections: DataFrame, label: str = "corrections"
) -> None:
    """Delete the companies whose ``action`` is ``delete`` and restore those marked ``restore``."""
    companies = warehouse.companies
    restored_df = corrections.filter("action = 'restore'").select(
        *companies.schema.names
    )
    unchanged_df = companies.read().join(corrections, "id", "anti")
    companies.replace_snapshot(
        unchanged_df.unionByName(companies.align(restored_df)),
        label,
        bucket_aligned=True,
    )


def _merge_archived_batches(
    warehouse: Warehouse, days: Sequence[date], again: bool
) -> dict[date, ValidatedBatch]:
    """Like :func:`merge_company_files`, for batches that were already parsed and validated when archived."""
    table = warehouse.companies
    version = table.current()
    pending_days = sorted(
        set(days) - ({} if again else table.merged_files(version)).keys()
    )
    archive_df = warehouse.spark.read.schema(schemas.COMPANY_STAGING).parquet(
        warehouse.settings.company_batches
    )
    batches_df = archive_df.filter(col("created_at").isin(pending_days))
    if available_days := pending_days and collect_distinct_days(
        batches_df, "created_at"
    ):
        table.merge(
            batches_df, dict.fromkeys(available_days, "archived"), DAILY_LABEL, version
        )
    return dict.fromkeys(available_days, ValidatedBatch())


def _missing_part_errors(file: CompanyFile) -> dict[str, int]:
    if not file.parts:
        return {"empty": 1}
    return {"missing_part": file.missing_parts} if file.missing_parts else {}


def _build_outcomes(
    warehouse: Warehouse,
    days: Sequence[date],
    batches: dict[date, ValidatedBatch],
    *default: str,
) -> list[LoadOutcome]:
    """Build one outcome per day. ``default`` is the status and optional reason if no file was merged or rejected."""
    table = warehouse.companies
    statuses = dict.fromkeys(table.merged_files(table.current()), (MERGED,))
    statuses |= {
        ds: (REJECTED, batch.reason) for ds, batch in batches.items() if batch.faults
    }
    return [LoadOutcome(ds, *statuses.get(ds, default)) for ds in days]
