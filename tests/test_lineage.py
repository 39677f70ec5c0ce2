"""Tests for late-arriving files and concurrent runs."""

import json
from dataclasses import replace

import pytest

from citymart import __main__ as command_line
from citymart import schemas
from citymart.jobs.companies import merge_batches, upsert_daily_files
from citymart.jobs.daily import catch_up, finalize_step, load_step, run_day, run_days
from citymart.jobs.lineage import mart_lineage
from citymart.jobs.quarantine import company_quarantine, merge_files_with_quarantine
from citymart.jobs.run_log import RunLog
from citymart.replay.overlap import PausedRun
from citymart.sinks.commits import CommitLog, ConcurrentWriteError
from citymart.sinks.warehouse import Warehouse
from citymart.sources.export import ArchivedExport
from citymart.streaming.companies import stream_upsert
from tests.support import (
    multiset,
    day,
    create_df,
    make_listing_line,
    rows,
    write_archive,
    write_company_file,
)
from tests.test_daily import FailingExport

DAYS = [day(number) for number in range(1, 6)]
# The day 2 file moves company 1 to Nice; the day 4 file then moves it to Lyon.
EXPECTED_MART = multiset(
    (day(1), "PAU", None, 1),
    (day(2), "NICE", None, 1),
    (day(3), "NICE", None, 1),
    (day(4), "LYON", None, 2),
    (day(5), "LYON", None, 2),
)
EXPECTED_COMPANIES = multiset(
    (1, "c", "Lyon", "1", day(1), day(4)), (2, "d", "Lyon", "1", day(4), None)
)
EXPECTED_LOG = multiset(
    (day(1), "merged", 1, 0),
    (day(2), "merged", 1, 1),
    (day(3), "no_file", 1, 1),
    (day(4), "merged", 2, 1),
    (day(5), "no_file", 2, 1),
)


@pytest.fixture(autouse=True)
def files(inbox):
    write_company_file(inbox, 1, "1,a,Pau,1,{ds}")
    write_company_file(inbox, 2, "1,b,Nice,1,{ds}")
    write_company_file(inbox, 4, "1,c,Lyon,1,{ds}", "2,d,Lyon,1,{ds}")


def run_skipping_day_two(warehouse) -> None:
    run_day(
        Warehouse(
            warehouse.spark, replace(warehouse.settings, company_files="/unmounted")
        ),
        day(2),
    )
    run_days(warehouse, set(DAYS) - {day(2)})


def assert_matches_in_order_run(warehouse) -> None:
    assert (
        rows(warehouse.monitoring.read()) == EXPECTED_MART
        and rows(warehouse.companies.read()) == EXPECTED_COMPANIES
    )
    assert (
        rows(
            warehouse.run_log.read(),
            "ds",
            "companies_status",
            "company_rows",
            "updated_rows",
        )
        == EXPECTED_LOG
    )
    assert not any(row.missed_files for row in mart_lineage(warehouse).collect())


def test_cli_restates_only_affected_later_days(
    warehouse, tmp_path, capsys, monkeypatch
):
    run_skipping_day_two(warehouse)
    settings_path = tmp_path / "settings.json"
    previous_version = warehouse.monitoring.current()
    settings_path.write_text(json.dumps(vars(warehouse.settings)))
    retry_args = ["daily", "--settings", str(settings_path), "--start", "2024-01-02"]
    original_append = CommitLog.append
    with monkeypatch.context() as patch:
        patch.setattr(
            CommitLog,
            "append",
            lambda log, parent, *args: original_append(log, None, *args),
        )
        assert command_line.main(retry_args) == command_line.EXIT_TEMPFAIL
    assert command_line.main(retry_args) == 0
    assert_matches_in_order_run(warehouse)
    assert warehouse.monitoring.days_replaced_after(previous_version) == [day(3)]
    assert (
        command_line.main(["lineage", "--settings", str(settings_path), "--rows", "1"])
        == 0
    )
    assert "|2024-01-05|2|3|2024-01-04|[]|" in capsys.readouterr().out.replace(" ", "")


def test_next_run_completes_interrupted_restatement(warehouse, monkeypatch):
    def raise_interrupted(*args):
        raise InterruptedError

    run_skipping_day_two(warehouse)
    step = load_step(warehouse, [day(2)])
    assert {
        row.ds.day: row.missed_files for row in mart_lineage(warehouse).collect()
    } == {1: [], 3: [day(2)], 4: [day(2)], 5: [day(2)]}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunLog, "record", raise_interrupted)
        finalize_step(warehouse, step)
    catch_up(warehouse.reopen(), day(1), day(5))
    assert_matches_in_order_run(warehouse)


@pytest.mark.parametrize("streamed", [False, True])
def test_late_file_for_completed_day_matches_in_order_run(warehouse, inbox, streamed):
    late_file = (inbox / "2024-01-02.csv").rename(inbox / "on-its-way")
    run_days(warehouse, DAYS)
    late_file.rename(inbox / "2024-01-02.csv")
    if streamed:
        stream_upsert(warehouse).awaitTermination()
    run_day(warehouse, day(2), rerun=not streamed)
    assert_matches_in_order_run(warehouse)


def test_bulk_load_triggers_restatement_and_survives_same_day_file_replacement(
    spark, warehouse, inbox
):
    write_company_file(inbox, 2, "9,x,Brest,1,{ds}")
    run_days(warehouse, DAYS)
    merge_batches(
        warehouse,
        create_df(spark, schemas.COMPANY_STAGING, [(1, "b", "Nice", "1", day(2))] * 2),
    )
    assert rows(mart_lineage(warehouse).selectExpr("size(missed_files)")) == {
        (0,): 1,
        (1,): 4,
    }
    write_company_file(inbox, 2)
    upsert_daily_files(warehouse, [day(2)])
    assert run_days(warehouse, DAYS) == []
    assert_matches_in_order_run(warehouse)


def test_days_without_history_after_snapshot_replacement_are_not_restated(
    spark, warehouse
):
    run_days(warehouse, DAYS)
    table = warehouse.companies
    table.replace_snapshot(table.read(), "by-hand")
    table.merge_loose(
        create_df(spark, schemas.COMPANY_STAGING, [(3, "e", "Metz", "1", day(1))]),
        [day(1)],
        "late",
    )
    run_days(warehouse, DAYS)
    assert rows(warehouse.monitoring.read()) == EXPECTED_MART + multiset(
        (day(4), "METZ", None, 1), (day(5), "METZ", None, 1)
    )
    assert rows(warehouse.run_log.read(), "ds", "company_rows") == multiset(
        *zip(DAYS, (1, 1, 1, 3, 3))
    )
    assert rows(mart_lineage(warehouse).filter("is_closed"), "ds") == multiset(
        *zip(DAYS[:3])
    )
    with pytest.raises(ValueError, match="no history before 2024-01-04"):
        table.as_of(day(3))


def test_salvaged_file_completes_day_and_is_superseded_by_corrected_file(
    warehouse, inbox, tmp_path, capsys
):
    write_company_file(
        inbox,
        2,
        "1,b,Nice,1,{ds}",
        "7,x,Metz,1,{ds}",
        "07,x,Metz,1,{ds}",
        "8,x,Metz,1,never",
    )
    write_company_file(inbox, 6, "9,x,Metz,1,{ds}", '10,"never closed,Metz,1,{ds}')
    assert [
        result.ds for result in run_days(warehouse, DAYS) if not result.is_complete
    ] == [day(2)]
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps(vars(warehouse.settings)))
    command_line.main(
        [
            "salvage",
            "--settings",
            str(settings_path),
            "--start",
            "2024-01-01",
            "--end",
            "2024-01-06",
        ]
    )
    assert (
        capsys.readouterr().out == "2024-01-02  companies: salvaged\n"
        and merge_files_with_quarantine(warehouse, DAYS) == []
    )
    run_days(warehouse, DAYS)
    assert_matches_in_order_run(warehouse)
    assert rows(company_quarantine(warehouse).read(), "id", "reason") == multiset(
        ("7", "duplicate_id"), ("07", "duplicate_id"), ("8", "wrong_date")
    )

    write_company_file(inbox, 2, "7,x,Metz,1,{ds}")
    previous_version = warehouse.companies.current()
    upsert_daily_files(warehouse, [day(2)])
    assert warehouse.companies.current().number == previous_version.number + 1
    assert rows(warehouse.companies.as_of(day(2)), "id", "city") == multiset(
        (1, "Pau"), (7, "Metz")
    )


def test_late_listings_update_run_log_for_days_with_missing_listings(
    new_warehouse, tmp_path
):
    archive = write_archive(
        tmp_path, {"listing_exports": [(0, day(2), "France", make_listing_line(1))]}
    )
    export = ArchivedExport(f"{archive}/listing_exports.parquet")
    warehouse = new_warehouse(export=FailingExport(export))
    catch_up(warehouse, day(2), day(3))
    run_day(
        Warehouse(warehouse.spark, replace(warehouse.settings, export=export)), day(2)
    )
    assert rows(
        warehouse.run_log.read(), "listings_status", "listing_rows"
    ) == multiset(("loaded", 1), ("missing", 1))


def test_concurrent_write_before_merge_fails_run_without_duplicates(warehouse):
    with PausedRun(warehouse, DAYS[1:]) as paused_run:
        run_days(warehouse, DAYS)
        with pytest.raises(ConcurrentWriteError):
            paused_run.finish()
    assert run_days(warehouse.reopen(), DAYS[1:]) == []
    assert_matches_in_order_run(warehouse)


def test_concurrent_write_after_merge_loses_no_run_log_rows(warehouse):
    step = load_step(warehouse, DAYS[2:])
    run_days(warehouse.reopen(), DAYS[:2])
    with pytest.raises(ConcurrentWriteError):
        finalize_step(warehouse, step)
    run_days(warehouse, DAYS[2:])
    assert_matches_in_order_run(warehouse)
