"""Daily job: refresh the listings, merge the day's company file, and write the day's mart partition.

The two loads are independent, so each runs even if the other fails. The mart is written only if neither failed;
a day with no company file is not a failure. An incomplete day does not block later days, so a late-arriving file
may be merged after later partitions have been written. The job then restates the affected partitions.

Days are processed in steps, normally of one day each. A catch-up processes up to a month per step and produces the
same tables, with a single merge and a single mart job per step.

The job is idempotent and safe to run concurrently. It skips days whose mart is already written and retries only the
failed loads of the rest. Each table is published with a compare-and-set, so one of two overlapping runs may raise
:class:`ConcurrentWriteError`; retrying it picks up any remaining work.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame

from citymart.functions.dates import date_range, ds_in
from citymart.jobs import companies, listings
from citymart.jobs.deliveries import LoadOutcome
from citymart.jobs.lineage import days_changed_after, find_stale_days
from citymart.jobs.run_log import STATUS_KEPT, DayResult, RunLog
from citymart.operators.calendar import find_differing_days
from citymart.plans.companies.states import build_ledger_from_changes
from citymart.plans.mart.history import (
    build_daily_marts_from_ledger,
    build_snapshot_marts_from_ledger,
    refresh_customer_counts,
)
from citymart.scratch import Store, workspace
from citymart.sinks.commits import Version
from citymart.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

DAYS_PER_STEP = 31


@dataclass(frozen=True)
class PendingStep:
    """Days whose inputs are loaded but whose mart partitions and ``run_log`` rows are not yet written."""

    days: list[DayResult]
    run_log: RunLog
    rerun: bool


def run_day(warehouse: Warehouse, ds: date, rerun: bool = False) -> list[DayResult]:
    """Call :func:`run_days` for one logical date."""
    return run_days(warehouse, [ds], rerun)


def catch_up(
    warehouse: Warehouse,
    start: date,
    end: date,
    rerun: bool = False,
    days_per_step: int = DAYS_PER_STEP,
) -> list[DayResult]:
    """Call :func:`run_days` for every day from ``start`` to ``end``, inclusive."""
    return run_days(warehouse, date_range(start, end), rerun, days_per_step)


def run_days(
    warehouse: Warehouse,
    days: Iterable[date],
    rerun: bool = False,
    days_per_step: int = DAYS_PER_STEP,
) -> list[DayResult]:
    """Process the ``days`` that have no mart yet and return their results. Also restate any stale days.

    All requested days have a mart if and only if every result is complete. With ``rerun``, all days are
    reprocessed and their files merged again, which is required when a file arrives after a complete run.
    """
    warehouse.ensure_tables()
    run_log, results = RunLog.read(warehouse), []
    pending_days = [
        ds
        for ds in sorted(days)
        if rerun or not (ds in run_log.rows and run_log.day(ds).is_complete)
    ]
    for step_days in list(batched(pending_days, days_per_step)) or [()]:
        step = load_step(warehouse, step_days, run_log, rerun)
        run_log = finalize_step(warehouse, step)
        results += step.days
    return results


def load_step(
    warehouse: Warehouse,
    days: Sequence[date],
    run_log: RunLog | None = None,
    rerun: bool = False,
) -> PendingStep:
    """Load the inputs for ``days``, skipping those already loaded by a previous attempt."""
    run_log = run_log or RunLog.read(warehouse)
    previous_results = [
        run_log.day(ds) for ds in days if ds in run_log.rows and not rerun
    ]
    listing_outcomes = {
        day.ds: replace(day.listings, skipped=True)
        for day in previous_results
        if day.has_listings
    }
    company_outcomes = {
        day.ds: replace(day.companies, skipped=True)
        for day in previous_results
        if day.has_companies
    }
    if to_fetch := [ds for ds in days if ds not in listing_outcomes]:
        has_export = warehouse.settings.export is not None
        outcomes = (
            listings.refresh_listings(warehouse, to_fetch)
            if has_export
            else [LoadOutcome(ds, STATUS_KEPT) for ds in to_fetch]
        )
        listing_outcomes |= dict(zip(to_fetch, outcomes))
    if to_merge := [ds for ds in days if ds not in company_outcomes]:
        company_outcomes |= dict(
            zip(
                to_merge,
                companies.upsert_if_reachable(warehouse, to_merge, again=rerun),
            )
        )
    return PendingStep(
        [DayResult(ds, listing_outcomes[ds], company_outcomes[ds]) for ds in days],
        run_log,
        rerun,
    )


def finalize_step(warehouse: Warehouse, step: PendingStep) -> RunLog:
    """Write the mart partitions for newly completed and stale days, then update the run log."""
    table, run_log = warehouse.companies, step.run_log
    # Read the mart version first, so a run that publishes has seen every merge reflected in the previous mart.
    mart_version, version = warehouse.monitoring.current(), table.current()
    new_results = [day for day in step.days if step.rerun or day != run_log.day(day.ds)]
    completed_days = [day.ds for day in new_results if day.is_complete]
    stale_days = [
        ds
        for ds in find_stale_days(warehouse, mart_version, version)
        if ds not in completed_days
    ]
    first_changed = min(
        days_changed_after(warehouse, run_log.companies_version, version),
        default=date.max,
    )
    recount_start = max(first_changed, table.horizon(version))
    to_record = {ds: run_log.day(ds) for ds in run_log.rows if ds >= recount_start} | {
        day.ds: day for day in new_results
    }
    if not (to_record or stale_days):
        return run_log
    later_changes = table.changes(
        version, since=min([*to_record, *stale_days]) + timedelta(days=1)
    )
    with workspace(warehouse.spark, "step") as store:
        ledger = store(build_ledger_from_changes(table.read(version), later_changes))
        if completed_days or stale_days:
            updates_df, days = _build_mart_updates(
                warehouse, mart_version, ledger, completed_days, stale_days, store
            )
            lineage = dict.fromkeys(completed_days + stale_days, version.number)
            mart_version = warehouse.monitoring.write_clustered(
                updates_df, days, mart_version, lineage
            )
        row_counts = _sizes(to_record, ledger, warehouse.monitoring.read(mart_version))
    merged_files = table.merged_files(version)
    run_log = run_log.record(
        warehouse,
        (_mark_as_merged(day, merged_files) for day in to_record.values()),
        row_counts,
        version.number,
    )
    for day in new_results:
        log.info(
            "%s: listings %s, companies %s",
            day.ds,
            day.listings.status,
            day.companies.status,
        )
    return run_log


def _build_mart_updates(
    warehouse: Warehouse,
    version: Version,
    ledger: DataFrame,
    completed_days: list[date],
    stale_days: list[date],
    store: Store,
) -> tuple[DataFrame, list[date]]:
    """Return the mart rows to write and their dates: ``completed_days`` plus any ``stale_days`` whose counts changed."""
    mart_df = warehouse.monitoring.read(version).filter(ds_in(stale_days))
    restated_days = []
    if stale_days:
        recomputed_df = store(refresh_customer_counts(mart_df, ledger, stale_days))
        restated_days = find_differing_days(mart_df, recomputed_df)
        mart_df = recomputed_df.filter(ds_in(restated_days))
        log.info(
            "restating %d of %d stale days: %s",
            len(restated_days),
            len(stale_days),
            ", ".join(map(str, restated_days)),
        )
    if completed_days and warehouse.settings.export is None:
        mart_df = mart_df.unionByName(
            build_daily_marts_from_ledger(
                warehouse.listings.read(), ledger, completed_days
            )
        )
    elif completed_days:
        extracts_df = listings.read_extracts(warehouse, completed_days)
        mart_df = mart_df.unionByName(
            build_snapshot_marts_from_ledger(extracts_df, ledger, completed_days)
        )
    return mart_df, completed_days + restated_days


def _sizes(
    results: dict[date, DayResult], ledger: DataFrame, mart: DataFrame
) -> dict[date, dict]:
    """Return the row counts of the company table and the mart as of the end of each day."""
    daily_deltas = ledger.groupBy("ds").sum("n_gained", "n_updated").collect()
    completed_days = [ds for ds, result in results.items() if result.is_complete]
    mart_rows = (
        dict(mart.filter(ds_in(completed_days)).groupBy("ds").count().collect())
        if completed_days
        else {}
    )
    return {
        ds: {
            "company_rows": sum(
                n_gained for day, n_gained, _ in daily_deltas if (day or ds) <= ds
            ),
            "updated_rows": sum(
                n_updated for day, _, n_updated in daily_deltas if (day or ds) <= ds
            ),
            "mart_rows": mart_rows.get(ds, 0),
        }
        for ds in results
    }


def _mark_as_merged(result: DayResult, merged_files: dict[date, str]) -> DayResult:
    """Change a ``NO_FILE`` status to ``MERGED`` if another run or the stream has since merged a file for that day."""
    if result.companies.status == companies.NO_FILE and result.ds in merged_files:
        return replace(result, companies=LoadOutcome(result.ds, companies.MERGED))
    return result
