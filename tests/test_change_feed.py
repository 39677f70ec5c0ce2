"""Test the company table's merges, change feed and compaction against a reference implementation."""

import shutil
from pathlib import Path

import pytest

from citymart import schemas
from citymart.jobs.retention import find_expired_paths
from citymart.operators.changes import apply_changes
from citymart.sinks import merged
from citymart.sinks.commits import CommitLog
from tests.support import multiset, day, create_df, rows
from tests.test_merge import reference_merge, generate_random_tables


def reference_change_feed(companies: list[tuple], batches: list[tuple]) -> list[tuple]:
    rows_by_id = {row[0]: row for row in companies}
    feed = []
    for key, *address_fields, ds in sorted(batches, key=lambda row: row[-1]):
        existing = rows_by_id.get(key)
        rows_by_id[key] = (
            (key, *address_fields, existing[4], ds)
            if existing
            else (key, *address_fields, ds, None)
        )
        action_and_preimage = (
            ("update", *existing[1:4], existing[5])
            if existing
            else ("insert", None, None, None, None)
        )
        feed.append((ds, key, *action_and_preimage, *rows_by_id[key][1:]))
    return feed


def merge(table, batches: list[tuple]):
    files_by_date = dict.fromkeys({row[-1] for row in batches}, "file")
    return table.merge(
        create_df(table.spark, schemas.COMPANY_STAGING, batches), files_by_date, "test"
    )


def list_data_files(table) -> set[Path]:
    return set(Path(table.location).rglob("*.parquet"))


@pytest.fixture
def ranged(spark, warehouse):
    """Return a company table with 400 even ids spread across about a dozen files."""
    table = warehouse.companies
    companies = [(2 * key, "a", "Pau", "1", day(1), None) for key in range(400)]
    table.file_rows = 40
    table.replace_snapshot(create_df(spark, schemas.COMPANIES, companies), "start")
    return table


def test_out_of_order_batches_produce_same_table_and_feed_as_date_order(
    spark, warehouse
):
    (companies, batches), table = generate_random_tables(), warehouse.companies
    replica_version = table.replace_snapshot(
        create_df(spark, schemas.COMPANIES, companies), "start"
    )
    replica_rows, applied_rows = companies, []
    # Day 5 is delivered twice. A negative number rolls back that day's batch.
    for step in ([3, 6], [7], [2, 5], "fold", [5], [-3], [4], [-2], "fold"):
        if step == "fold":
            version = table.fold()
        elif step[0] < 0:
            version, applied_rows = table.withdraw(day(-step[0])), [
                row for row in applied_rows if row[-1].day != -step[0]
            ]
        else:
            incoming_rows = [row for row in batches if row[-1].day in step]
            version, applied_rows = (
                merge(table, incoming_rows),
                applied_rows + incoming_rows,
            )
        synced_df = apply_changes(
            create_df(spark, schemas.COMPANIES, replica_rows),
            table.feed_after(replica_version.number),
        )
        replica_rows = list(map(tuple, synced_df.collect()))
        replica_version = version
        assert (
            rows(spark.table(table.name))
            == multiset(*replica_rows)
            == multiset(*reference_merge(companies, applied_rows))
        )
    assert rows(table.changes().drop("merged_in", "version")) == multiset(
        *reference_change_feed(companies, applied_rows)
    )
    assert rows(table.as_of(day(4))) == multiset(
        *reference_merge(companies, [row for row in applied_rows if row[-1] <= day(4)])
    )
    assert sorted(table.merged_files(table.current())) == [
        day(4),
        day(5),
        day(6),
        day(7),
    ]


def test_rolls_back_and_merges_batches_in_single_commit(spark, warehouse):
    (companies, batches), table = generate_random_tables(), warehouse.companies
    table.replace_snapshot(create_df(spark, schemas.COMPANIES, companies), "start")
    initial_rows = [row for row in batches if row[-1] != day(2)]
    initial_version = merge(table, initial_rows)
    # Day 2 arrives late, day 4 is replaced by a file with different ids, and day 7 is rolled back without replacement.
    new_rows = [row for row in batches if row[-1] == day(2)] + [
        (key, "new", None, "2", day(4)) for key in range(5, 60, 3)
    ]
    files_by_date = {day(2): "late", day(4): "mended"}
    version = table.merge(
        create_df(spark, schemas.COMPANY_STAGING, new_rows),
        files_by_date,
        "test",
        withdrawn=[day(4), day(7)],
    )
    applied_rows = [row for row in initial_rows if row[-1].day not in (4, 7)] + new_rows
    replica_df = create_df(
        spark, schemas.COMPANIES, reference_merge(companies, initial_rows)
    )
    synced_df = apply_changes(replica_df, table.feed_after(initial_version.number))
    assert version.number == initial_version.number + 1
    assert (
        rows(table.read())
        == rows(synced_df)
        == multiset(*reference_merge(companies, applied_rows))
    )
    assert rows(table.changes().drop("merged_in", "version")) == multiset(
        *reference_change_feed(companies, applied_rows)
    )
    assert table.merged_files(version) == files_by_date | dict.fromkeys(
        map(day, (3, 5, 6)), "file"
    )


def test_single_row_merge_reads_and_writes_one_file_and_compaction_rewrites_one(
    spark, ranged
):
    batch = [(100, "b", "Nice", "2", day(2))]
    initial_version = ranged.current()
    initial_files = list_data_files(ranged)
    (matched_file,) = ranged.files_holding(
        create_df(spark, schemas.COMPANY_STAGING, batch), initial_version
    )
    skipped_files = {
        path: path.read_bytes()
        for path in initial_files
        if path.name != matched_file.name
    }
    for path, content in skipped_files.items():
        path.write_bytes(bytes(len(content)))
    merge(ranged, batch)
    assert len(skipped_files) >= 9 and len(list_data_files(ranged) - initial_files) == 1
    compacted_version = ranged.fold()
    assert len(list_data_files(ranged) - initial_files) == 2
    assert set(ranged.base_files(initial_version)) - set(
        ranged.base_files(compacted_version)
    ) == {matched_file}
    for path, content in skipped_files.items():
        path.write_bytes(content)
    assert rows(ranged.read(), "city", "updated_at") == {
        ("Pau", None): 399,
        ("Nice", day(2)): 1,
    }


def test_compaction_triggers_on_size_or_merge_count_and_only_obsolete_files_expire(
    warehouse, ranged, monkeypatch
):
    monkeypatch.setattr(merged, "FOLD_MERGES", 2)
    keys_by_day = {2: range(700, 800), 3: [1], 4: [2]}
    labels = [
        merge(ranged, [(key, "b", "Nice", "2", day(n)) for key in keys]).label
        for n, keys in keys_by_day.items()
    ]
    assert labels == ["folded", "test", "folded"]
    files_before_cleanup = list_data_files(ranged)
    for path in map(Path, find_expired_paths(warehouse)):
        shutil.rmtree(path) if path.is_dir() else path.unlink()
    table = warehouse.reopen().companies
    assert (
        list_data_files(ranged) < files_before_cleanup
        and table.changes().count() == 102
    )
    assert rows(table.read(), "city") == {("Pau",): 349, ("Nice",): 102}


def test_crash_before_commit_publishes_neither_rows_nor_feed(
    spark, warehouse, monkeypatch
):
    def simulate_crash(*args):
        raise InterruptedError

    table = warehouse.companies
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "append", simulate_crash)
        merge(table, [(1, "a", "Nice", "1", day(2))])
    table = warehouse.reopen().companies
    assert (
        list_data_files(table)
        and table.read().isEmpty()
        and spark.table(f"{table.name}_feed").isEmpty()
    )
    merge(table, [(1, "a", "Pau", "1", day(2))])
    assert rows(
        spark.table(f"{table.name}_feed"), "version", "action", "city"
    ) == multiset((1, "insert", "Pau"))


def test_feed_rejects_version_older_than_snapshot_replacement(ranged):
    with pytest.raises(ValueError, match="copy it again"):
        ranged.feed_after(0)
