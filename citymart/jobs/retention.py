"""Lists expired job output for storage administrators to clean up. Nothing is deleted here."""

from citymart.jobs.companies import DAILY_LABEL
from citymart.jobs.run_log import RunLog
from citymart.sinks.deltas import get_last_batch_id
from citymart.sinks.landing import attempts_folder
from citymart.sinks.warehouse import DELTAS_SUFFIX, Warehouse
from citymart.sources.files import FileSystem


def find_expired_paths(warehouse: Warehouse, keep_versions: int = 1) -> list[str]:
    """List old drafts, landing attempts, compacted deltas and paths used only by expired table versions.

    The latest ``keep_versions`` versions of each table are retained. Some paths are single files. Call this only
    while no job is running; the result is empty if the daily job has an unlogged merge. Stored extracts for days
    pending a retry are retained, and the change feed never expires.
    """
    run_log = RunLog.read(warehouse)
    companies = warehouse.companies
    if any(
        merge.label == DAILY_LABEL
        for merge in companies.merges(companies.current(), run_log.companies_version)
    ):
        return []
    pending_suffixes = tuple(
        f"-{ds}" for ds, row in run_log.rows.items() if not row["mart_written"]
    )
    paths = []
    for table in warehouse.stored_tables():
        is_listings = table.location == warehouse.listings.location
        paths += [
            path
            for path in table.superseded_paths(keep_versions)
            if not (is_listings and path.endswith(pending_suffixes))
        ]
        deltas_dir, last_compacted_id = (
            table.location + DELTAS_SUFFIX,
            get_last_batch_id(table),
        )
        batch_dirs = [
            name
            for name in table.filesystem.names(deltas_dir)
            if name.startswith("batch_id=")
        ]
        paths += [
            f"{deltas_dir}/{name}"
            for name in batch_dirs
            if int(name.removeprefix("batch_id=")) <= last_compacted_id
        ]
    for parent in (
        warehouse.drafts_root,
        attempts_folder(warehouse.settings.landing_root),
    ):
        paths += [
            f"{parent}/{name}"
            for name in FileSystem(warehouse.spark, parent).names(parent)
        ]
    return paths
