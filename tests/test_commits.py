"""Test commits under concurrent and interrupted writes."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from citymart import schemas
from citymart.sinks.commits import ConcurrentWriteError
from citymart.sinks.tables import DailyTable
from citymart.sources.files import FileSystem
from tests.support import multiset, day, create_df, rows


def test_exactly_one_concurrent_writer_claims_version(spark, tmp_path, monkeypatch):
    barrier = Barrier(6)
    monkeypatch.setattr(FileSystem, "exists", lambda *_: barrier.wait() < 0)
    filesystem = FileSystem(spark, str(tmp_path))
    with ThreadPoolExecutor(6) as pool:
        for version_dir in (tmp_path / str(version) for version in range(10)):
            claimed = list(
                pool.map(
                    filesystem.claim, [str(version_dir)] * 6, ["record"] * 6, "012345"
                )
            )
            assert claimed.count(True) == 1 and (
                version_dir / "record"
            ).read_text() == str(claimed.index(True))


@pytest.mark.parametrize("name", ["companies", "company_staging"])
def test_rejects_write_based_on_stale_snapshot(spark, warehouse, name):
    slow_writer = getattr(warehouse, name)
    fast_writer = getattr(warehouse.reopen(), name)

    def read_with_extra_row(table, key: int):
        return table.read().union(create_df(spark, table.schema, [{"id": key}]))

    stale_df = read_with_extra_row(slow_writer, 1)
    fast_writer.replace_snapshot(read_with_extra_row(fast_writer, 2), "fast")
    with pytest.raises(ConcurrentWriteError):
        slow_writer.replace_snapshot(stale_df, "slow")
    assert rows(spark.table(slow_writer.name), "id") == multiset((2,))
    slow_writer.replace_snapshot(read_with_extra_row(slow_writer, 1), "repeated")
    assert rows(fast_writer.read(), "id") == multiset((1,), (2,))


@pytest.mark.parametrize(
    ("owner", "step", "is_new"),
    [(FileSystem, "claim", False), (DailyTable, "_show", True)],
)
def test_interrupted_multi_day_write_is_atomic(
    spark, warehouse, monkeypatch, owner, step, is_new
):
    def simulate_crash(*args):
        raise InterruptedError

    mart = warehouse.monitoring
    days = [day(1), day(2), day(3)]
    old_rows = [(ds, "OLD", 1, 1) for ds in days]
    new_rows = [(ds, "NEW", 2, 2) for ds in days[::2]]
    mart.write_clustered(create_df(spark, schemas.MONITORING, old_rows), days)
    old_snapshot_df = mart.read()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, simulate_crash)
        mart.write_clustered(create_df(spark, schemas.MONITORING, new_rows), days)
    assert rows(spark.table(mart.name)) == multiset(*old_rows)
    assert (
        rows(warehouse.reopen().monitoring.read())
        == rows(spark.table(mart.name))
        == multiset(*(new_rows if is_new else old_rows))
    )
    assert rows(old_snapshot_df) == multiset(*old_rows)
