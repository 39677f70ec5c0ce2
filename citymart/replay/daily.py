"""Replay the daily job on archived exports and company files."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from citymart.frames import create_local_df
from citymart.functions.dates import date_range, ds_in
from citymart.jobs.companies import load_and_validate_daily_files
from citymart.jobs.daily import catch_up, load_step, run_day, run_days
from citymart.jobs.deliveries import LoadOutcome
from citymart.jobs.quarantine import company_quarantine, merge_files_with_quarantine
from citymart.operators.calendar import collect_distinct_days
from citymart.replay.inputs import create_company_inbox, create_company_warehouse
from citymart.replay.overlap import PausedRun
from citymart.sinks.commits import ConcurrentWriteError
from citymart.sinks.warehouse import Warehouse
from citymart.sources.archive import read_table, table_path
from citymart.sources.export import ArchivedExport
from citymart.sources.fetching import SourceUnreachable

ATTEMPT_SCHEMA = (
    "ds date, attempt int, listings_status string, companies_status string, complete boolean, "
    "company_rows long, updated_rows long, mart_customers long"
)


@dataclass(frozen=True)
class UnavailableExport:
    """Export stub that simulates an unreachable service."""

    def read(
        self, spark: SparkSession, days: Sequence[date], country: str
    ) -> DataFrame:
        raise SourceUnreachable("the export service is down")


def replay_daily_job(spark: SparkSession, data_dir: str) -> Warehouse:
    """Run the daily job for the full date range spanned by the archived exports and company files."""
    warehouse, days = _create_replay_warehouse(spark, data_dir)
    if days:
        catch_up(warehouse, days[0], days[-1])
    return warehouse


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart written by the daily job. Days with a failed input have no rows."""
    return replay_daily_job(spark, data_dir).monitoring.read()


def daily_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's load statuses and row counts from the daily job's run log."""
    run_log = replay_daily_job(spark, data_dir).run_log.read()
    return run_log.select(
        "ds",
        "listings_status",
        "companies_status",
        "mart_written",
        "listing_rows",
        "company_rows",
    )


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: stop between the first merge and its mart write, resume, then rerun.

    The archived listings table is not refreshed. Returns each day's row counts from the run log, which
    must match those of an uninterrupted run.
    """
    inbox, days = create_company_inbox(spark, data_dir)
    warehouse = _create_warehouse_with_listings(spark, data_dir, company_files=inbox)
    if days:
        first_accepted_day = next(
            (
                ds
                for ds, file in load_and_validate_daily_files(warehouse, days).items()
                if not file.faults
            ),
            None,
        )
        if first_accepted_day:
            catch_up(warehouse, days[0], first_accepted_day - timedelta(days=1))
            load_step(warehouse, [first_accepted_day])
        catch_up(warehouse.reopen(), days[0], days[-1])
        catch_up(warehouse.reopen(), days[0], days[-1])
    return warehouse.run_log.read().select(
        "ds", "company_rows", "updated_rows", "mart_rows"
    )


def daily_run_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate retries by running each day twice, with source outages on the first attempt.

    The export is unavailable on even days of the month, and the company file directory on every third day.
    Returns the status of each attempt and the counts in the stored tables after it.
    """
    warehouse, days = _create_replay_warehouse(spark, data_dir)
    settings, rows = warehouse.settings, []
    for ds in days:
        outage_settings = replace(
            settings,
            export=UnavailableExport() if ds.day % 2 == 0 else settings.export,
            company_files=(
                f"{settings.inbox}-unmounted" if ds.day % 3 == 0 else settings.inbox
            ),
        )
        for attempt, attempt_settings in enumerate(
            (outage_settings, settings), start=1
        ):
            (result,) = run_day(Warehouse(spark, attempt_settings), ds) or (None,)
            rows.append(
                {
                    "ds": ds,
                    "attempt": attempt,
                    "listings_status": _attempt_status(result and result.listings),
                    "companies_status": _attempt_status(result and result.companies),
                    "complete": not result or result.is_complete,
                    **_count_stored_rows(warehouse, ds),
                }
            )
    return create_local_df(spark, ATTEMPT_SCHEMA, rows)


def daily_run_late_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a late retry: every third day's company file is unavailable until all other days have run.

    The archived listings table is not refreshed. Returns each day's run log counts after the retry (which must match
    a run without the outage), the company count logged before the retry, and whether the day's mart was restated.
    """
    inbox, file_days = create_company_inbox(spark, data_dir)
    warehouse = _create_warehouse_with_listings(spark, data_dir, company_files=inbox)
    outage_warehouse = Warehouse(
        spark, replace(warehouse.settings, company_files=f"{inbox}-unmounted")
    )
    days = date_range(file_days[0], file_days[-1]) if file_days else []
    run_days(outage_warehouse, [ds for ds in days if ds.day % 3 == 0])
    run_days(warehouse, [ds for ds in days if ds.day % 3])
    counts_before = warehouse.run_log.read().selectExpr(
        "ds", "company_rows AS company_rows_before"
    )
    mart_version_before = warehouse.monitoring.current()
    run_days(warehouse.reopen(), days)
    is_restated = ds_in(
        warehouse.monitoring.days_replaced_after(mart_version_before)
    ).alias("mart_restated")
    count_columns = "company_rows_before", "company_rows", "updated_rows", "mart_rows"
    return (
        warehouse.run_log.read()
        .join(counts_before, "ds")
        .select("ds", *count_columns, is_restated)
    )


def daily_run_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate reprocessing: run all days, merge the valid records from rejected company files, then rerun.

    The archived listings table is not refreshed. Returns each day's quarantined record count, company counts before
    and after reprocessing, mart customer count, and whether the day's mart was restated.
    """
    inbox, file_days = create_company_inbox(spark, data_dir)
    warehouse = _create_warehouse_with_listings(spark, data_dir, company_files=inbox)
    days = date_range(file_days[0], file_days[-1]) if file_days else []
    rejected_days = [
        result.ds for result in run_days(warehouse, days) if not result.is_complete
    ]
    counts_before = warehouse.run_log.read().selectExpr(
        "ds", "company_rows AS company_rows_before"
    )
    mart_version_before = warehouse.monitoring.current()
    merge_files_with_quarantine(warehouse, rejected_days)
    run_days(warehouse.reopen(), days)

    quarantine_counts = (
        company_quarantine(warehouse)
        .read()
        .groupBy("ds")
        .agg(count("*").alias("n_quarantined"))
    )
    customer_counts = (
        warehouse.monitoring.read()
        .groupBy("ds")
        .agg(F.sum("nb_customers").alias("mart_customers"))
    )
    daily_counts = (
        warehouse.run_log.read()
        .join(counts_before, "ds")
        .join(quarantine_counts, "ds", "left")
        .join(customer_counts, "ds", "left")
    )
    is_restated = ds_in(
        warehouse.monitoring.days_replaced_after(mart_version_before)
    ).alias("mart_restated")
    count_columns = (
        "n_quarantined",
        "company_rows_before",
        "company_rows",
        "updated_rows",
        "mart_customers",
    )
    return daily_counts.select("ds", *count_columns, is_restated).fillna(0)


def daily_run_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate concurrent runs: a manual catch-up of all days overlaps a scheduled run that omits the first day.

    Both read the same company table version. The scheduled run commits first, so the manual run hits a write conflict;
    its retry merges the missed file and restates the later marts. Returns counts from the stored tables per file day.
    """
    warehouse = _create_warehouse_with_listings(
        spark, data_dir, company_batches=table_path(data_dir, "company_batches")
    )
    days = collect_distinct_days(
        read_table(spark, data_dir, "company_batches"), "created_at"
    )
    single_step_options = {"days_per_step": len(days) + 1}
    with PausedRun(
        warehouse, days[1:], **single_step_options
    ) as scheduled_run, PausedRun(warehouse, days, **single_step_options) as manual_run:
        scheduled_run.finish()
        with suppress(ConcurrentWriteError):
            manual_run.finish()
    run_days(warehouse.reopen(), days, **single_step_options)

    unpivot_expr = (
        "stack(2, created_at, 1, 0, updated_at, 0, 1) AS (ds, n_created, n_updated)"
    )
    company_events = (
        warehouse.companies.read().selectExpr(unpivot_expr).filter(ds_in(days))
    )
    mart = warehouse.monitoring.read().selectExpr(
        "ds", "1 AS mart_rows", "nb_customers AS mart_customers"
    )
    metrics = (
        warehouse.run_log.read()
        .select("ds")
        .unionByName(company_events, True)
        .unionByName(mart, True)
    )
    return (
        metrics.fillna(0)
        .groupBy("ds")
        .agg(*(F.sum(name).alias(name) for name in metrics.columns[1:]))
    )


def _create_warehouse_with_listings(
    spark: SparkSession, data_dir: str, **settings
) -> Warehouse:
    """Create a warehouse with no export source, seeded with the archived listings and companies."""
    warehouse = create_company_warehouse(spark, data_dir, **settings)
    warehouse.listings.replace_snapshot(
        read_table(spark, data_dir, "listings"), "archive"
    )
    return warehouse


def _create_replay_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, list[date]]:
    """Return a warehouse that reads from the archive, and every day from the first input to the last."""
    inbox, file_days = create_company_inbox(spark, data_dir)
    export = ArchivedExport(table_path(data_dir, "listing_exports"))
    warehouse = create_company_warehouse(
        spark, data_dir, company_files=inbox, export=export
    )
    days = file_days + collect_distinct_days(
        read_table(spark, data_dir, "listing_exports")
    )
    return warehouse, date_range(min(days), max(days)) if days else []


def _attempt_status(outcome: LoadOutcome | None) -> str:
    if outcome is None or outcome.skipped:
        return "skipped"
    return "failed" if outcome.status in ("missing", "rejected") else outcome.status


def _count_stored_rows(warehouse: Warehouse, ds: date) -> dict[str, int]:
    customer_counts = (
        warehouse.monitoring.read().filter(col("ds") == ds).select("nb_customers")
    )
    combined = (
        warehouse.companies.read()
        .select("id", "updated_at")
        .unionByName(customer_counts, allowMissingColumns=True)
    )
    agg_exprs = (
        "count(id) AS company_rows",
        "count(updated_at) AS updated_rows",
        "coalesce(sum(nb_customers), 0) AS mart_customers",
    )
    return combined.selectExpr(*agg_exprs).first().asDict()
