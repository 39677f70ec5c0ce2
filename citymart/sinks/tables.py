"""Base classes and partitioned table types for Parquet tables in the Spark catalog.

The stored files are the source of truth, so a new session with an empty catalog can recover every table.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from pathlib import PurePosixPath
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from citymart.schemas import to_ddl
from citymart.scratch import unique_name
from citymart.sinks.commits import CommitLog, ConcurrentWriteError, Version
from citymart.sources.files import FileSystem


@dataclass
class Table:
    spark: SparkSession
    name: str
    location: str
    schema: StructType

    @cached_property
    def filesystem(self) -> FileSystem:
        return FileSystem(self.spark, self.location)

    def _create(
        self, name: str, columns_ddl: str, layout: str, folder: str = ""
    ) -> None:
        """Create the namespace and an external table over ``folder`` in the table's location, if they are missing."""
        namespace = name.rpartition(".")[0]
        parent_dir = self.location.rpartition("/")[0]
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {self._literal(parent_dir)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet {layout} "
            f"LOCATION {self._literal(f'{self.location}/{folder}')}"
        )

    def _write_buckets(
        self,
        df: DataFrame,
        folder: str,
        key: str,
        num_buckets: int,
        rows_per_file: int = 0,
    ) -> None:
        # Bucketed writes require a named table. This one is external, so dropping it keeps the files.
        temp_table = f"{self.name}_{unique_name()}"
        path = self.filesystem.qualified(f"{self.location}/{folder}")
        writer = (
            df.select(*self.schema.names).write.bucketBy(num_buckets, key).sortBy(key)
        )
        writer.saveAsTable(
            temp_table, "parquet", path=path, maxRecordsPerFile=rows_per_file
        )
        self.spark.sql(f"DROP TABLE {temp_table}")

    def _literal(self, path: str) -> str:
        return (
            "'"
            + self.filesystem.qualified(path).replace("\\", "\\\\").replace("'", "\\'")
            + "'"
        )


@dataclass
class VersionedTable(Table, ABC):
    """A table that is modified only through commits; see :mod:`citymart.sinks.commits`.

    A write is based on the version ``after``, and raises :class:`ConcurrentWriteError` if that is no longer the
    latest. It defaults to the version last returned by :meth:`read`, or else the latest when the write starts.
    """

    _last_read: Version | None = field(default=None, init=False, repr=False)
    _shown: Version | None = field(default=None, init=False, repr=False)

    @cached_property
    def commits(self) -> CommitLog:
        return CommitLog(self.filesystem, self.location)

    def ensure_table(self) -> Self:
        """Create the namespace and an empty table if they do not exist. Existing rows are kept."""
        if self.current() is None:
            with suppress(ConcurrentWriteError):
                self.commits.append(
                    None, "empty", {"kind": type(self).__name__, **self._empty_state()}
                )
        self._open(self.current())
        self._show_latest()
        return self

    def current(self) -> Version | None:
        """Return the latest committed version, or None if :meth:`ensure_table` has not created the table yet."""
        return self.commits.latest()

    def is_written(self) -> bool:
        return self.current().number > 0

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version of the table, by default the current one. Later commits do not affect the result."""
        if version is None:
            version = self._last_read = self.current()
        return self._rows(version)

    def superseded_paths(self, keep_versions: int) -> list[str]:
        """List the table's paths, committed or not, that the newest ``keep_versions`` versions do not reference."""
        if keep_versions < 1:
            raise ValueError("the current version has to be kept")
        numbers = range(self.current().number + 1)[-keep_versions:]
        live_paths = {
            PurePosixPath(path)
            for number in numbers
            for path in self._paths(self.commits.version(number))
        }
        return list(
            self._besides(
                PurePosixPath(),
                live_paths,
                {parent for path in live_paths for parent in path.parents},
            )
        )

    def _besides(
        self, folder: PurePosixPath, live_paths: set, parent_dirs: set
    ) -> Iterator[str]:
        for entry in self.filesystem.entries(f"{self.location}/{folder}"):
            if folder / entry.name in parent_dirs:
                yield from self._besides(folder / entry.name, live_paths, parent_dirs)
            elif folder / entry.name not in live_paths:
                yield f"{self.location}/{folder / entry.name}"

    def _start_write(self, after: Version | None) -> Version:
        after, self._last_read = after or self._last_read or self.current(), None
        return after

    def _publish(self, after: Version, label: str, **state_updates) -> Version:
        version = self.commits.append(after, label, after.state | state_updates)
        self._show_latest()
        return version

    def _show_latest(self) -> Version:
        """Point the catalog entry at the latest version, retrying if another run commits concurrently."""
        while (latest := self.current()) != self._shown:
            self._show(latest)
            self._shown = latest
        return latest

    def _define_view(self, query: str) -> None:
        command = (
            "ALTER VIEW"
            if self.spark.catalog.tableExists(self.name)
            else "CREATE VIEW IF NOT EXISTS"
        )
        self.spark.sql(f"{command} {self.name} AS {query}")

    @abstractmethod
    def _empty_state(self) -> dict:
        """Return the commit state of an empty table."""

    @abstractmethod
    def _open(self, version: Version) -> None:
        """Create the catalog objects required before any version can be exposed."""

    @abstractmethod
    def _show(self, version: Version) -> None:
        """Atomically point the table's catalog entry at ``version``."""

    @abstractmethod
    def _rows(self, version: Version) -> DataFrame:
        """Return the rows of ``version``."""

    @abstractmethod
    def _paths(self, version: Version) -> list[str]:
        """Return the folders and files that ``version`` references, relative to the table's location."""


@dataclass
class DailyTable(VersionedTable):
    """A table partitioned by ``ds``, in which a single commit can overwrite any number of partitions.

    Each write stores its partitions in its own folder, and a version maps each day to a write. In the catalog,
    ``<name>_writes`` is a partitioned table over all writes, and ``<name>`` is a view of the current partitions.
    """

    cluster_by: tuple[str, ...] = ()
    _registered: set[str] = field(default_factory=set, init=False, repr=False)

    def days(self) -> list[date]:
        """Return the days that have been written, including empty ones."""
        return sorted(map(date.fromisoformat, self.current().state["writes"]))

    def days_replaced_after(self, version: Version) -> list[date]:
        """Return the days in ``version`` that have since been overwritten."""
        replaced = (
            version.state["writes"].items() - self.current().state["writes"].items()
        )
        return sorted(date.fromisoformat(day) for day, _ in replaced)

    def lineage(self, version: Version) -> dict[date, int]:
        """Return the source table version that each day reflects, where the writer recorded one."""
        return {
            date.fromisoformat(day): source_version
            for day, source_version in version.state["lineage"].items()
        }

    def overwrite_partition(self, df: DataFrame, ds: date) -> None:
        """Overwrite the ``ds`` partition with ``df``, even if ``df`` is empty."""
        self.write_clustered(df.withColumn("ds", lit(ds)), [ds])

    def write_clustered(
        self,
        df: DataFrame,
        days: Collection[date],
        after: Version | None = None,
        lineage: Mapping[date, int] | None = None,
    ) -> Version:
        """Overwrite the partitions for ``days`` with ``df``, whose rows must all belong to them. Other days are kept.

        The overwrite is atomic, and a day without rows is cleared. Each file holds a distinct, sorted range of
        ``cluster_by``, so filters on those columns can skip files and row groups. ``lineage`` is stored in the
        same commit, and may also include days that are not overwritten.
        """
        after, write_id = self._start_write(after), f"w{unique_name()}"
        if days:
            if self.cluster_by:
                df = df.repartitionByRange("ds", *self.cluster_by).sortWithinPartitions(
                    "ds", *self.cluster_by
                )
            df.select(*self.schema.names).write.partitionBy("ds").parquet(
                f"{self.location}/write={write_id}"
            )
        new_writes = dict.fromkeys(map(str, days), write_id)
        source_versions = {
            day: number
            for day, number in after.state["lineage"].items()
            if day not in new_writes
        }
        source_versions |= {str(ds): number for ds, number in (lineage or {}).items()}
        return self._publish(
            after,
            "days",
            writes=after.state["writes"] | new_writes,
            lineage=source_versions,
        )

    def _empty_state(self) -> dict:
        return {"writes": {}, "lineage": {}}

    def _open(self, version: Version) -> None:
        self._create(
            f"{self.name}_writes",
            f"{to_ddl(self.schema)}, write string",
            "PARTITIONED BY (write, ds)",
        )

    def _show(self, version: Version) -> None:
        self._define_view(self._statement(version))

    def _rows(self, version: Version) -> DataFrame:
        return self.spark.sql(self._statement(version))

    def _paths(self, version: Version) -> list[str]:
        return [
            f"write={write_id}/ds={day}"
            for day, write_id in version.state["writes"].items()
        ]

    def _statement(self, version: Version) -> str:
        """Register the partitions of ``version`` in the catalog, and return a query for its rows."""
        writes = version.state["writes"].items()
        if (
            unregistered := {
                f"PARTITION (write = '{write_id}', ds = '{day}')"
                for day, write_id in writes
            }
            - self._registered
        ):
            self.spark.sql(
                f"ALTER TABLE {self.name}_writes ADD IF NOT EXISTS {' '.join(unregistered)}"
            )
            self._registered |= unregistered
        partition_filter = in_list_sql(
            "concat(write, '/', ds)", [f"{write_id}/{day}" for day, write_id in writes]
        )
        return f"SELECT {', '.join(self.schema.names)} FROM {self.name}_writes WHERE {partition_filter}"


@dataclass
class BatchLog(Table):
    """A table to which a single stream adds one partition per micro-batch. A retried batch overwrites its partition."""

    def ensure_table(self) -> Self:
        """Create the namespace and an empty table if they do not exist. Existing partitions are kept."""
        self.filesystem.make_folder(self.location)
        layout = "OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (batch_id)"
        self._create(self.name, f"{to_ddl(self.schema)}, batch_id bigint", layout)
        if self.filesystem.names(self.location):
            self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
        return self

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*self.schema.names)

    def batch_ids(self) -> list[int]:
        """Return the sorted IDs of the non-empty micro-batches."""
        names = self.filesystem.names(self.location)
        return sorted(
            int(name.removeprefix("batch_id="))
            for name in names
            if name.startswith("batch_id=")
        )

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        # In a streaming query, df belongs to a separate session. Each session caches table metadata, so refresh both.
        df.sparkSession.catalog.refreshTable(self.name)
        df.select(*self.schema.names, lit(batch_id)).write.insertInto(
            self.name, overwrite=True
        )
        self.spark.catalog.refreshTable(self.name)


def in_list_sql(expression: str, values: Collection[str | int]) -> str:
    """Build a SQL ``IN`` predicate, or ``false`` if ``values`` is empty. Values must be numbers or plain names."""
    return f"{expression} IN ({', '.join(map(repr, values))})" if values else "false"
