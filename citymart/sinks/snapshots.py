"""Tables that are fully overwritten on each write, such as the listings and the run log."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from citymart.schemas import to_ddl
from citymart.scratch import unique_name
from citymart.sinks.commits import Version
from citymart.sinks.tables import VersionedTable


@dataclass(frozen=True)
class Snapshot:
    label: str
    folder: str
    is_shelved: bool


@dataclass
class SnapshotTable(VersionedTable):
    """A table whose contents are replaced atomically.

    Overwriting a folder in place deletes the old data before the new rows exist. Instead, each snapshot is written
    to its own folder and committed before the catalog is pointed at it. A version's label identifies what produced
    it, so the data and the progress marker are committed together.

    If ``bucket_by`` is set, the table is bucketed by that column so that joins on it do not shuffle the table. The
    number of buckets is fixed when the table is first created.
    """

    bucket_by: str | None = None
    buckets: int = 0

    def replace_snapshot(
        self,
        df: DataFrame,
        label: str,
        bucket_aligned: bool = False,
        after: Version | None = None,
    ) -> Version:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        Set ``bucket_aligned`` to skip the shuffle when each partition of ``df`` already holds exactly one bucket,
        for example after a join on the bucket column.
        """
        after = self._start_write(after)
        folder = _unique_folder_name(after.number + 1, label)
        if self.buckets:
            self._write_buckets(
                df if bucket_aligned else self.align(df),
                folder,
                self.bucket_by,
                self.buckets,
            )
        else:
            df.select(*self.schema.names).write.parquet(f"{self.location}/{folder}")
        return self._publish(after, label, folder=folder, shelved=None)

    def adopt_snapshot(
        self,
        source_dir: str | None,
        label: str,
        archive_only: bool = False,
        after: Version | None = None,
    ) -> Snapshot:
        """Move a folder of Parquet files into the table as its new snapshot. Passing None empties the table.

        With ``archive_only``, the snapshot is stored as shelved and never becomes visible to readers of the table.
        """
        if self.buckets:
            raise ValueError(f"{self.name} is bucketed and cannot adopt plain files")
        after = self._start_write(after or self.current())
        folder = _unique_folder_name(after.number + 1, label)
        if source_dir:
            self.filesystem.move(source_dir, f"{self.location}/{folder}")
        else:
            self.filesystem.make_folder(f"{self.location}/{folder}")
        if archive_only:
            self._publish(after, after.label, shelved=[label, folder])
        else:
            self._publish(after, label, folder=folder, shelved=None)
        return Snapshot(label, folder, archive_only)

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's bucketing."""
        return df.repartition(self.buckets, self.bucket_by)

    def snapshots(self) -> Iterator[Snapshot]:
        """Yield the snapshot stored by each version, newest first, skipping expired ones."""
        for number in range(self.current().number, -1, -1):
            version = self.commits.version(number)
            label, folder = version.state["shelved"] or (
                version.label,
                version.state["folder"],
            )
            if self.filesystem.exists(f"{self.location}/{folder}"):
                yield Snapshot(label, folder, bool(version.state["shelved"]))

    def history(self) -> list[Snapshot]:
        """Return the snapshots that have been visible to readers, oldest first."""
        return [snapshot for snapshot in self.snapshots() if not snapshot.is_shelved][
            ::-1
        ]

    def read_snapshots(
        self, snapshots: Sequence[Snapshot], schema: StructType | None = None
    ) -> DataFrame:
        """Read the union of ``snapshots``. Adopted files may contain columns that are not in the table schema."""
        paths = (f"{self.location}/{snapshot.folder}" for snapshot in snapshots)
        return self.spark.read.schema(schema or self.schema).parquet(*paths)

    def path_of(self, version: Version) -> str:
        return f"{self.location}/{version.state['folder']}"

    def _empty_state(self) -> dict:
        folder = _unique_folder_name(0, "empty")
        self.filesystem.make_folder(f"{self.location}/{folder}")
        return {
            "buckets": self.buckets if self.bucket_by else 0,
            "folder": folder,
            "shelved": None,
        }

    def _open(self, version: Version) -> None:
        self.buckets = version.state["buckets"]
        layout = (
            f"CLUSTERED BY ({self.bucket_by}) INTO {self.buckets} BUCKETS"
            if self.buckets
            else ""
        )
        self._create(self.name, to_ddl(self.schema), layout, version.state["folder"])

    def _show(self, version: Version) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {self._literal(self.path_of(version))}"
        )

    def _rows(self, version: Version) -> DataFrame:
        # Bucketing metadata is only available when reading through the catalog.
        if self.buckets and version == self._show_latest():
            return self.spark.table(self.name)
        return self.spark.read.schema(self.schema).parquet(self.path_of(version))

    def _paths(self, version: Version) -> list[str]:
        return [version.state["folder"]]


def _unique_folder_name(version_number: int, label: str) -> str:
    """Return a unique folder name, since concurrent runs may both write data for the same version number."""
    return f"v{version_number:08d}-{unique_name()}-{label}"
