"""Streaming tests that replay each stream's last micro-batch to simulate a crash between its writes and its commit."""

from pathlib import Path

import pyarrow.parquet as pq

from citymart import schemas
from citymart.jobs.retention import find_expired_paths
from citymart.sinks import deltas
from citymart.sources.files import FileSystem
from citymart.streaming import companies, listings, mart
from tests.support import (
    HEADER,
    create_arrow_table,
    multiset,
    configured,
    day,
    create_df,
    make_listing_line,
    get_executed_plan,
    rows,
    write_company_file,
)


class ParquetStreamSource:
    """A streaming test source backed by a directory of Parquet files."""

    def __init__(self, spark, folder: Path, schema):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def send(self, *records) -> None:
        pq.write_table(
            create_arrow_table(self.schema, list(records)),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


def run_with_crash_recovery(warehouse, start_query) -> None:
    start_query(warehouse.reopen()).awaitTermination()
    (commits_dir,) = Path(warehouse.settings.warehouse).glob("checkpoints/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    restarted_query = start_query(warehouse.reopen())
    restarted_query.awaitTermination()
    assert restarted_query.lastProgress.batchId == int(last_commit.name)


def make_company_record(
    company_id: int, city: str | None, day_number: int, zip_code: str | None = "1"
) -> tuple:
    return company_id, "a", city, zip_code, day(day_number)


def test_files_are_merged_by_date_regardless_of_arrival_order(spark, warehouse, inbox):
    initial_version = warehouse.companies.replace_snapshot(
        create_df(spark, schemas.COMPANIES, [(1, "a", "Pau", "1", day(20), None)]),
        "start",
    )
    write_company_file(
        inbox, 5, "1,late,Nice,1,{ds}", "2,late,,1,{ds}", "3,only,Sète,1,{ds}"
    )
    write_company_file(inbox, 6, "4,a,b,1,2024-01-05")
    (inbox / "2024-02-30.csv").write_text("id\n1\n")
    companies.stream_upsert(warehouse).awaitTermination()
    write_company_file(
        inbox,
        2,
        "1,Lyon,early,1,{ds}",
        "2,Lyon,early,1,{ds}",
        "5,Lyon,early,1,{ds}",
        header="id,city,address,zip,created_at",
    )
    run_with_crash_recovery(warehouse, companies.stream_upsert)
    assert warehouse.companies.current().state["base"] == initial_version.state["base"]
    assert (
        rows(spark.table(warehouse.companies.name))
        == rows(warehouse.companies.read())
        == multiset(
            (1, "late", "Nice", "1", day(20), day(5)),
            (2, "late", None, "1", day(2), day(5)),
            (3, "only", "Sète", "1", day(5), None),
            (5, "early", "Lyon", "1", day(2), None),
        )
    )
    assert rows(companies.rejected_files(warehouse).read()) == multiset(
        (day(6), "wrong_date (1)")
    )

    warehouse.companies.replace_snapshot(
        warehouse.companies.read().filter("id = 3"), "by-hand"
    )
    write_company_file(inbox, 7, "6,a,b,1,{ds}")
    companies.stream_upsert(warehouse).awaitTermination()
    assert rows(warehouse.companies.read(), "id") == multiset((3,), (6,))


def test_multipart_file_is_validated_across_all_parts(warehouse, inbox, monkeypatch):
    def write_parts(parts: dict[tuple[int, str], int]) -> None:
        for (day_number, part_name), company_id in parts.items():
            (inbox / f"{day(day_number)}.csv").mkdir(exist_ok=True)
            (inbox / f"{day(day_number)}.csv" / part_name).write_text(
                f"{HEADER}\n{company_id},a,b,1,{day(day_number)}\n"
            )

    write_parts(
        {(1, "only"): 1, (2, "2-of-2"): 2, (3, "1-of-2"): 3, (4, "a"): 4, (5, "a"): 5}
    )
    companies.stream_upsert(warehouse).awaitTermination()
    assert rows(warehouse.companies.read(), "id") == multiset((1,), (4,), (5,))

    listed_dirs = []
    original_entries = FileSystem.entries
    monkeypatch.setattr(
        FileSystem,
        "entries",
        lambda self, folder: listed_dirs.append(folder)
        or original_entries(self, folder),
    )
    write_parts({(2, "1-of-2"): 20, (3, "2-of-2"): 3, (4, "b"): 4, (5, "b"): 50})
    run_with_crash_recovery(warehouse, companies.stream_upsert)
    assert rows(warehouse.companies.read(), "id", "updated_at") == multiset(
        *((key, None) for key in (1, 2, 20, 5, 50))
    )
    assert rows(companies.rejected_files(warehouse).read()) == multiset(
        *((day(n), "duplicate_id (2)") for n in (3, 4))
    )
    assert set(listed_dirs) == {str(inbox)}


def test_late_batch_recomputes_company_moves(spark, warehouse, tmp_path):
    source = ParquetStreamSource(spark, tmp_path / "batches", schemas.COMPANY_STAGING)
    initial_df = create_df(spark, "id long, city string", [(1, "Pau"), (2, None)])

    def start_query(target):
        return companies.stream_moves(target, source.stream, initial_df)

    source.send(
        make_company_record(1, "Nice", 5),
        make_company_record(2, "Pau", 2),
        make_company_record(2, None, 3),
        make_company_record(2, "Sète", 4),
    )
    start_query(warehouse).awaitTermination()
    source.send(make_company_record(1, "nice", 3), make_company_record(1, "Pau", 6))
    run_with_crash_recovery(warehouse, start_query)
    assert rows(companies.company_moves(warehouse).read()) == multiset(
        (1, day(3), "PAU", "NICE", 1),
        (1, day(6), "NICE", "PAU", 2),
        (2, day(4), "PAU", "SÈTE", 1),
    )


def test_weekly_activity_counts_late_rows_exactly_once(spark, warehouse, tmp_path):
    source = ParquetStreamSource(spark, tmp_path / "batches", schemas.COMPANY_STAGING)

    def start_query(target):
        return companies.stream_weekly_activity(target, source.stream)

    source.send(make_company_record(1, None, 7), make_company_record(1, "Pau", 29))
    start_query(warehouse).awaitTermination()
    source.send(
        make_company_record(1, None, 1, zip_code=None), make_company_record(2, None, 1)
    )
    run_with_crash_recovery(warehouse, start_query)
    assert rows(companies.weekly_activity(warehouse).read()) == multiset(
        (day(1), None, 3, 2, 1), (day(29), "PAU", 1, 1, 0)
    )


def test_weekly_totals_are_stored_as_deltas_that_supersede_compacted_rows(
    spark, warehouse, tmp_path
):
    source = ParquetStreamSource(spark, tmp_path / "batches", schemas.COMPANY_STAGING)
    activity = companies.weekly_activity(warehouse)
    source.send(make_company_record(1, None, 2), make_company_record(1, "Pau", 29))
    companies.stream_weekly_activity(warehouse, source.stream).awaitTermination()
    assert activity.compact()
    compacted_version = activity.base.current()
    source.send(make_company_record(2, None, 3))
    companies.stream_weekly_activity(warehouse, source.stream).awaitTermination()
    activity = companies.weekly_activity(warehouse.reopen())
    assert (
        activity.base.current() == compacted_version
        and activity.deltas.read().filter("batch_id = 1").count() == 1
    )
    assert rows(activity.read()) == multiset(
        (day(1), None, 2, 2, 0), (day(29), "PAU", 1, 1, 0)
    )


def test_export_lines_are_counted_and_quarantined_exactly_once(
    spark, warehouse, tmp_path
):
    source = ParquetStreamSource(spark, tmp_path / "lines", schemas.LISTING_EXPORTS)

    def start_query(target):
        return listings.stream_export_counts(target, source.stream)

    source.send(
        (1, day(2), "France", make_listing_line(1)),
        (2, day(3), "France", make_listing_line(1)),
        (3, day(2), "Spain", "{"),
    )
    start_query(warehouse).awaitTermination()
    source.send(
        (4, day(2), "France", make_listing_line(1, "paris")), (5, day(2), "France", "{")
    )
    run_with_crash_recovery(warehouse, start_query)
    assert rows(listings.export_counts(warehouse).read()) == multiset(
        (day(2), "PARIS", 1, 2), (day(3), "PARIS", 1, 1)
    )
    assert rows(listings.export_quarantine(warehouse).read()) == multiset(
        (5, day(2), "{", "malformed")
    )

    assert listings.export_counts(warehouse).compact()
    source.send((6, day(2), "France", make_listing_line(2)))
    query = start_query(warehouse.reopen())
    query.awaitTermination()
    assert (
        query.lastProgress.numInputRows,
        query.lastProgress.stateOperators[0].numRowsUpdated,
    ) == (1, 2)
    assert rows(listings.export_counts(warehouse).read()) == multiset(
        (day(2), "PARIS", 2, 3), (day(3), "PARIS", 1, 1)
    )


def test_late_snapshot_does_not_overwrite_newer_registry_values(
    spark, warehouse, tmp_path
):
    source = ParquetStreamSource(
        spark, tmp_path / "extracts", schemas.LISTING_SNAPSHOTS
    )

    def start_query(target):
        return listings.stream_registry(target, source.stream)

    source.send({"id": 1, "host_id": 5, "city": "New", "ds": day(9)})
    start_query(warehouse).awaitTermination()
    source.send(
        *(
            {
                "id": key,
                "host_id": 1,
                "city": "Old",
                "updated_date": day(30),
                "ds": day(2),
            }
            for key in (1, 1, 2)
        )
    )
    run_with_crash_recovery(warehouse, start_query)
    assert rows(listings.read_registry(warehouse)) == multiset(
        (1, day(2), day(9), 2, 5, "New", True), (2, day(2), day(2), 1, 1, "Old", False)
    )


def test_registry_appends_delta_per_micro_batch_and_compacts_periodically(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(deltas, "COMPACT_EVERY", 2)
    source = ParquetStreamSource(
        spark, tmp_path / "extracts", schemas.LISTING_SNAPSHOTS
    )
    registry = listings.listing_registry(warehouse)
    states = []
    for day_number in (1, 2, 3):
        source.send(
            {"id": day_number % 2, "host_id": day_number, "ds": day(day_number)}
        )
        listings.stream_registry(warehouse.reopen(), source.stream).awaitTermination()
        states.append((registry.base.current().label, registry.pending_batches()))
    assert states == [("empty", [0]), ("stream-1", []), ("stream-1", [2])]
    assert rows(
        listings.read_registry(warehouse), "id", "n_extracts", "host_id"
    ) == multiset((0, 1, 2), (1, 2, 3))
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        plan = get_executed_plan(registry.read())
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    expired_dirs = {
        Path(path).name
        for path in find_expired_paths(warehouse)
        if "listing_registry" in path
    }
    assert expired_dirs == {
        registry.base.history()[0].folder,
        "batch_id=0",
        "batch_id=1",
    }


def test_live_mart_updates_from_either_stream(spark, warehouse, tmp_path):
    listing_source = ParquetStreamSource(spark, tmp_path / "listings", schemas.LISTINGS)
    company_source = ParquetStreamSource(
        spark, tmp_path / "batches", schemas.COMPANY_STAGING
    )
    initial_df = create_df(spark, "id long, city string", [(1, "Sète"), (2, None)])

    def start_query(target):
        return mart.stream_city_mart(
            target, listing_source.stream, company_source.stream, initial_df
        )

    listing_source.send({"id": 1, "city": "Pau"}, {"id": 2})
    company_source.send(make_company_record(1, "Pau", 5))
    start_query(warehouse).awaitTermination()
    assert rows(mart.live_monitoring(warehouse).read()) == multiset(
        ("PAU", 1, 1), (None, 1, None), (None, None, 1)
    )
    listing_source.send({"id": 1, "city": "PAU"}, {"id": 2}, {"id": 1, "city": "Nice"})
    company_source.send(
        make_company_record(1, "Lyon", 3), make_company_record(2, "Nice", 3)
    )
    run_with_crash_recovery(warehouse, start_query)
    assert rows(mart.live_monitoring(warehouse).read()) == multiset(
        ("PAU", 1, 1), ("NICE", 1, 1), (None, 1, None)
    )
    listing_source.send({"id": 1, "city": "Nice"})
    query = start_query(warehouse.reopen())
    query.awaitTermination()
    assert (
        query.lastProgress.numInputRows
        == query.lastProgress.stateOperators[0].numRowsUpdated
        == 1
    )
    assert rows(mart.live_monitoring(warehouse).read()) == multiset(
        ("PAU", 1, 1), ("NICE", 1, 1), (None, 1, None)
    )
