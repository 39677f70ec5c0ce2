import json
import re
import shutil
from dataclasses import dataclass, replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from citymart import schemas
from citymart.__main__ import main
from citymart.jobs.companies import merge_batches
from citymart.jobs.daily import catch_up, finalize_step, load_step, run_day
from citymart.jobs.listings import load_with_quarantine
from citymart.jobs.mart import backfill
from citymart.jobs.restatement import restate
from citymart.jobs.retention import find_expired_paths
from citymart.sinks.warehouse import Warehouse
from citymart.sources.export import ArchivedExport
from citymart.sources.fetching import SourceUnreachable
from tests.support import (
    multiset,
    day,
    create_df,
    make_listing_line,
    rows,
    write_archive,
    write_company_file,
)

# The export has an invalid line on the 3rd and no data on the 6th; the company file for the 4th has a duplicate ID.
EXPORT_LINES_BY_DAY = {
    2: [make_listing_line(1), make_listing_line(1), make_listing_line(2, "Pau")],
    3: [make_listing_line(1), '{"id": 2}'],
    4: [make_listing_line(3, "pau")],
    5: [make_listing_line(3, "pau"), make_listing_line(4, None)],
}
EXPECTED_MART = multiset(
    (day(2), "PARIS", 1, 1),
    (day(2), "PAU", 1, None),
    (day(2), None, None, 1),
    (day(5), "PAU", 1, 2),
    (day(5), None, 1, None),
    (day(5), None, None, 1),
)
EXPECTED_COMPANIES = multiset(
    (1, "a", "Pau", "01", day(2), day(3)),
    (2, "b", "Nice", "NA", day(2), day(6)),
    (3, "c", "PAU", None, day(3), None),
)
EXPECTED_LOG = multiset(
    (day(2), "loaded", None, "merged", None, True, 3, 2, 0, 3),
    (day(3), "rejected", "missing_host_id (1)", "merged", None, False, 3, 3, 1, 0),
    (day(4), "loaded", None, "rejected", "duplicate_id (2)", False, 1, 3, 1, 0),
    (day(5), "loaded", None, "no_file", None, True, 2, 3, 1, 3),
    (day(6), "missing", "the export has no lines", "merged", None, False, 2, 3, 2, 0),
)


@pytest.fixture
def export(tmp_path, inbox) -> ArchivedExport:
    write_company_file(inbox, 2, "1,a,Paris,01,{ds}", "2,b,NA,NA,{ds}")
    write_company_file(inbox, 3, "1,a,Pau,01,{ds}", "3,c,PAU,,{ds}")
    write_company_file(inbox, 4, "9,x,Lyon,1,{ds}", "9,x,Lyon,1,{ds}")
    write_company_file(inbox, 6, "2,b,Nice,NA,{ds}")
    records = [
        (0, day(day_number), "France", line)
        for day_number, lines in EXPORT_LINES_BY_DAY.items()
        for line in lines
    ]
    archive = write_archive(
        tmp_path, {"listing_exports": [*records, (0, day(2), "Spain", "not JSON")]}
    )
    return ArchivedExport(f"{archive}/listing_exports.parquet")


def assert_caught_up(warehouse):
    assert rows(warehouse.monitoring.read()) == EXPECTED_MART
    assert rows(warehouse.companies.read()) == EXPECTED_COMPANIES
    assert rows(warehouse.run_log.read()) == EXPECTED_LOG
    assert rows(warehouse.listings.read(), "id", "city") == multiset(
        (3, "pau"), (4, None)
    )
    assert rows(warehouse.company_staging.read()) == multiset(
        (2, "b", "Nice", "NA", day(6))
    )


def list_table_files(warehouse) -> list[Path]:
    tables = (
        warehouse.listings,
        warehouse.companies,
        warehouse.monitoring,
        warehouse.run_log,
    )
    return sorted(file for table in tables for file in Path(table.location).rglob("*"))


@pytest.mark.parametrize("days_per_step", [1, 31])
def test_catch_up_result_is_independent_of_step_size(
    new_warehouse, export, days_per_step
):
    warehouse = new_warehouse(export=export)
    catch_up(warehouse, day(2), day(6), days_per_step=days_per_step)
    assert_caught_up(warehouse)
    landing_dirs = sorted(
        path.name for path in Path(warehouse.settings.landing_root).glob("2*")
    )
    assert landing_dirs == ["20240102", "20240103", "20240104", "20240105"]


@pytest.mark.parametrize("closed_days", [0, 1])
def test_run_interrupted_after_merge_resumes_and_is_idempotent(
    new_warehouse, export, closed_days
):
    warehouse = new_warehouse(export=export)
    if closed_days:
        run_day(warehouse, day(2))
    load_step(warehouse, [day(day_number) for day_number in range(2 + closed_days, 6)])
    assert len(warehouse.monitoring.days()) == closed_days
    catch_up(warehouse.reopen(), day(2), day(6))
    assert_caught_up(warehouse)
    files_before = list_table_files(warehouse)
    assert [
        (result.ds.day, result.is_complete)
        for result in catch_up(warehouse.reopen(), day(2), day(6))
    ] == [(3, False), (4, False), (6, False)]
    assert list_table_files(warehouse) == files_before


def test_run_interrupted_before_log_commit_reruns_step(new_warehouse, export):
    warehouse = new_warehouse(export=export)
    catch_up(warehouse, day(2), day(6))
    shutil.rmtree(max(Path(warehouse.run_log.location).glob("_commits/*")))
    reopened_warehouse = warehouse.reopen()
    assert len(catch_up(reopened_warehouse, day(2), day(6))) == 5
    assert_caught_up(reopened_warehouse)


def test_catch_up_succeeds_after_expired_paths_are_deleted(new_warehouse, export):
    warehouse = new_warehouse(export=export)
    step = load_step(warehouse, [day(2), day(3), day(4)])
    assert find_expired_paths(warehouse) == []
    finalize_step(warehouse, step)
    for path in find_expired_paths(warehouse):
        shutil.rmtree(path)
    assert [
        len(table.history())
        for table in (warehouse.listings, warehouse.company_staging)
    ] == [1, 1]
    catch_up(warehouse, day(2), day(6))
    assert_caught_up(warehouse)


def test_late_arriving_file_is_applied_in_date_order_on_resume(warehouse, inbox):
    write_company_file(inbox, 3, "1,a,Pau,1,{ds}")
    load_step(warehouse, [day(2), day(3)])
    write_company_file(inbox, 2, "1,a,Nice,1,{ds}")
    late_result, merged_result = catch_up(warehouse.reopen(), day(2), day(3))
    assert (late_result.companies.status, merged_result.companies.status) == (
        "merged",
        "merged",
    )
    assert rows(warehouse.companies.read()) == multiset(
        (1, "a", "Pau", "1", day(2), day(3))
    )
    assert rows(warehouse.monitoring.read()) == multiset(
        (day(2), "NICE", None, 1), (day(3), "PAU", None, 1)
    )


def test_retry_merges_corrected_file_exactly_once(warehouse, inbox):
    write_company_file(inbox, 2, "x,a,Pau,1,{ds}")
    assert not run_day(warehouse, day(2))[0].is_complete
    write_company_file(inbox, 2, "1,a,Pau,1,{ds}")
    # Simulate the first retry being interrupted after its merge.
    load_step(warehouse, [day(2)])
    assert run_day(warehouse, day(2))[0].is_complete
    assert run_day(warehouse, day(2)) == []
    assert rows(warehouse.companies.read(), "id", "updated_at") == multiset((1, None))
    assert rows(warehouse.monitoring.read()) == multiset((day(2), "PAU", None, 1))
    assert rows(warehouse.run_log.read(), "ds", "companies_status") == multiset(
        (day(2), "merged")
    )
    run_day(warehouse, day(2), rerun=True)
    assert rows(warehouse.companies.read(), "id", "updated_at") == multiset((1, day(2)))


@dataclass(frozen=True)
class FailingExport:
    """An export that raises an error when lines for the 2nd are read."""

    archive: ArchivedExport
    message: str = f"{SourceUnreachable.__name__}: lost"

    def read(self, spark, days, country):
        return self.archive.read(spark, days, country).withColumn(
            "line", expr(f"if(day(ds) = 2, raise_error('{self.message}'), line)")
        )


def test_fetch_failure_affects_only_its_day_and_retry_reruns_only_failed_load(
    new_warehouse, export
):
    warehouse = new_warehouse(export=FailingExport(export))
    results = catch_up(warehouse, day(2), day(6))
    assert [result.listings.status for result in results] == [
        "unreachable",
        "rejected",
        "loaded",
        "loaded",
        "missing",
    ]
    assert results[0].companies.status == "merged"
    assert set(rows(warehouse.monitoring.read(), "ds")) == {(day(5),)}
    assert not run_day(warehouse, day(2))[0].is_complete

    recovered = Warehouse(warehouse.spark, replace(warehouse.settings, export=export))
    (retry_result,) = run_day(recovered, day(2))
    assert (
        retry_result.is_complete
        and retry_result.companies.skipped
        and not retry_result.listings.skipped
    )
    assert (
        rows(recovered.monitoring.read()) == EXPECTED_MART
        and rows(recovered.companies.read()) == EXPECTED_COMPANIES
    )
    assert rows(recovered.listings.read(), "id") == multiset((3,), (4,))


def test_non_fetch_error_propagates(new_warehouse, export):
    with pytest.raises(PySparkException, match="disk full"):
        run_day(new_warehouse(export=FailingExport(export, "disk full")), day(2))


def test_previously_unreachable_file_does_not_overwrite_newer_records(warehouse, inbox):
    inbox.rmdir()
    assert run_day(warehouse, day(2))[0].companies.status == "unreachable"
    inbox.mkdir()
    write_company_file(inbox, 2, "1,a,Nice,1,{ds}", "2,a,Nice,1,{ds}")
    write_company_file(inbox, 3, "1,a,Pau,1,{ds}")
    run_day(warehouse, day(3))
    assert run_day(warehouse, day(2))[0].is_complete
    assert rows(warehouse.companies.read()) == multiset(
        (1, "a", "Pau", "1", day(2), day(3)), (2, "a", "Nice", "1", day(2), None)
    )
    assert rows(warehouse.monitoring.read().filter(col("ds") == day(2))) == multiset(
        (day(2), "NICE", None, 2)
    )


def test_restatement_overwrites_only_changed_partitions_and_is_idempotent(
    spark, warehouse
):
    listings_df = create_df(spark, "id long, city string", [(1, "Pau"), (2, None)])
    companies_df = warehouse.companies.read().limit(0)
    updates = [
        (1, "a", None, "1", day(1)),
        (1, "b", "Pau", "1", day(2)),
        (1, "c", "Nice", "1", day(3)),
    ]
    batches_df, merged_df = (
        create_df(spark, schemas.COMPANY_STAGING, records)
        for records in ([*updates, (2, "d", "Pau", "1", day(4))], updates[::2])
    )
    merge_batches(warehouse, merged_df)
    backfill(warehouse, listings_df, companies_df, merged_df, day(1), day(4))
    third_day_files = sorted(
        Path(warehouse.monitoring.location).glob("*/ds=2024-01-03/*")
    )
    changes_df = restate(
        warehouse, listings_df, companies_df, batches_df, [day(2), day(4)], day(4)
    )
    assert rows(changes_df) == multiset(
        (day(2), None, 0, 1, 0), (day(2), "PAU", 1, 0, 1), (day(4), "PAU", 1, 0, 1)
    )
    assert rows(warehouse.companies.read()) == multiset(
        (1, "c", "Nice", "1", day(1), day(3)), (2, "d", "Pau", "1", day(4), None)
    )
    assert (
        sorted(Path(warehouse.monitoring.location).glob("*/ds=2024-01-03/*"))
        == third_day_files
        != []
    )
    files_before = list_table_files(warehouse)
    assert restate(
        warehouse, listings_df, companies_df, batches_df, [day(2), day(4)], day(4)
    ).isEmpty()
    assert list_table_files(warehouse) == files_before


def test_backfill_overwrites_only_its_date_range(spark, warehouse):
    listings_df = create_df(spark, "id long, city string", [(1, "Pau")])
    companies_df = create_df(
        spark, schemas.COMPANIES, [(1, "a", "Nice", "1", day(20), None)]
    )
    batches_df = create_df(
        spark,
        schemas.COMPANY_STAGING,
        [(2, "a", "Sète", "1", day(1)), (1, "a", "Pau", "1", day(3))],
    )
    warehouse.monitoring.write_clustered(
        create_df(spark, schemas.MONITORING, [(day(n), "OLD", 1, 1) for n in (3, 4)]),
        [day(3), day(4)],
    )
    for _ in range(2):
        backfill(warehouse, listings_df, companies_df, batches_df, day(2), day(3))
        assert rows(warehouse.monitoring.read()) == multiset(
            (day(2), "PAU", 1, None),
            (day(2), "NICE", None, 1),
            (day(2), "SÈTE", None, 1),
            (day(3), "PAU", 1, 1),
            (day(3), "SÈTE", None, 1),
            (day(4), "OLD", 1, 1),
        )


def test_each_line_is_either_loaded_or_quarantined_exactly_once(spark, warehouse):
    lines = [
        (1, day(2), "France", make_listing_line(7)),
        (2, day(2), None, "{"),
        (3, day(3), "Spain", '{"id": 1}'),
    ]
    valid_df, quarantined_df = load_with_quarantine(
        warehouse, create_df(spark, schemas.LISTING_EXPORTS, lines), [day(2), day(3)]
    )
    assert rows(valid_df, "line_id", "ds", "id") == multiset((1, day(2), 7))
    assert rows(quarantined_df) == multiset(
        (*lines[1], "malformed"), (*lines[2], "missing_host_id")
    )


def test_cli_runs_configured_deployment(spark, tmp_path, inbox, export, capsys):
    settings_path = tmp_path / "settings.json"
    locations = {
        "warehouse": str(tmp_path / "tables"),
        "company_files": str(inbox),
        "export": {"archive": export.path},
    }
    settings_path.write_text(
        json.dumps(
            {
                **locations,
                "raw_namespace": "cli_raw",
                "mart_namespace": "cli_mart",
                "buckets": 2,
            }
        )
    )
    assert (
        main(
            [
                "daily",
                "--settings",
                str(settings_path),
                "--start",
                "2024-01-02",
                "--end",
                "2024-01-06",
            ]
        )
        == 1
    )
    assert (
        "2024-01-04  listings: loaded  companies: rejected, duplicate_id (2)"
        in capsys.readouterr().out
    )
    assert (
        main(["daily", "--settings", str(settings_path), "--start", "2024-01-04"]) == 1
    )
    assert (
        main(["daily", "--settings", str(settings_path), "--start", "2024-01-05"]) == 0
    )
    assert (
        rows(
            spark.sql(
                "SELECT ds, city, nb_listings, nb_customers FROM cli_mart.monitoring"
            )
        )
        == EXPECTED_MART
    )
    assert (
        main(
            [
                "query",
                "export_facet_counts",
                "--data",
                str(tmp_path),
                "--output",
                str(tmp_path / "facets"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "facets")).count() == 5
    assert main(["expirable", "--settings", str(settings_path), "--keep", "1"]) == 0
    assert re.search(
        r"/cli_raw/listings/v00000001-\w+-2024-01-02\n", capsys.readouterr().out
    )
    assert main(["list"]) == 0
    assert "city_monitoring " in capsys.readouterr().out
