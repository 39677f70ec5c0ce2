"""Pause the daily job just before it commits the company merge, to simulate concurrent runs."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from threading import Event
from typing import Self

from citymart.jobs.daily import run_days
from citymart.jobs.run_log import DayResult
from citymart.sinks.commits import CommitLog, Version
from citymart.sinks.tables import VersionedTable
from citymart.sinks.warehouse import Warehouse


class PausedRun:
    """Context manager that calls :func:`run_days` in a separate thread, sharing only persisted state with other runs.

    Entering the context blocks until the run has read the company table and written, but not committed, its merge.
    If there is nothing to merge, it blocks until the run finishes.
    """

    def __init__(self, warehouse: Warehouse, days: Sequence[date], **options):
        self._warehouse = warehouse.reopen()
        self._days = days
        self._options = options
        self._held = Event()
        self._released = Event()
        self._thread = ThreadPoolExecutor(1)

    def __enter__(self) -> Self:
        table = self._warehouse.companies
        table.commits = _PausingCommitLog(table, self._wait)
        self._run = self._thread.submit(
            run_days, self._warehouse, self._days, **self._options
        )
        self._run.add_done_callback(lambda _: self._held.set())
        self._held.wait()
        return self

    def __exit__(self, *error) -> None:
        self._released.set()
        self._thread.shutdown()

    def finish(self) -> list[DayResult]:
        """Resume the run and return its results, re-raising any exception."""
        self._released.set()
        return self._run.result()

    def _wait(self) -> None:
        self._held.set()
        self._released.wait()


class _PausingCommitLog(CommitLog):
    def __init__(self, table: VersionedTable, pause: Callable[[], None]):
        super().__init__(table.filesystem, table.location)
        self._pause = pause

    def append(self, base_version: Version | None, label: str, state: dict) -> Version:
        self._pause()
        return super().append(base_version, label, state)
