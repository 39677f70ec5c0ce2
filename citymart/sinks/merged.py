"""Merge-on-read table with a change feed. Daily batches are upserted at a cost proportional to their size.

A merge writes only its change rows (see :mod:`citymart.operators.changes`). These form the change feed and are also
applied to the *base* files on read, so one commit updates the table and the feed atomically. Changes are periodically
compacted into the base. Base files are bucketed by id so that joins do not shuffle them. Each file's id range is
tracked, so merges read, and compactions rewrite, only the files whose range covers a changed id.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit, pmod
from pyspark.sql.types import StructField, StructType

from citymart.frames import create_local_df
from citymart.operators.changes import (
    CHANGE_KEY,
    IS_MERGE,
    apply_changes_sql,
    apply_changes,
    compute_merge_changes,
    revise_changes,
    revert_changes,
)
from citymart.schemas import to_ddl
from citymart.scratch import unique_name
from citymart.sinks.commits import ConcurrentWriteError, Version
from citymart.sinks.tables import VersionedTable, in_list_sql

MAX_ROWS_PER_FILE = 2_000_000
# Compact after this many merges, or once pending changes both fill a file and reach this fraction of the base rows.
FOLD_MERGES = 32
COMPACTION_THRESHOLD = 0.25

_RANGES_FILE = "_ranges.json"


@dataclass(frozen=True)
class BaseFile:
    folder: str
    name: str
    bucket: int
    low: int
    high: int
    rows: int


@dataclass(frozen=True)
class MergeEntry:
    """Metadata for one merge and its change feed folder.

    ``files`` maps each day to the fingerprint of its merged source file, or None if the day was withdrawn.
    ``loose_days`` lists the days of batches without a source file. If ``restates`` is set, the folder also contains
    corrections that supersede earlier change rows, up to ``last_day``.
    """

    version: int
    label: str
    folder: str
    files: dict[str, str | None]
    last_day: str
    restates: bool
    rows: int
    loose_days: Sequence[str] = ()

    @property
    def days(self) -> set[date]:
        """The days that this entry merged or withdrew."""
        return set(map(date.fromisoformat, [*self.files, *self.loose_days]))


@dataclass
class MergedTable(VersionedTable):
    """An upsert table whose schema has an integer ``id``, any value columns, ``created_at`` and ``updated_at``.

    In the catalog, ``<name>`` is a view of the current rows, and ``<name>_feed`` holds the change rows, partitioned
    by the ``version`` that committed them. The number of buckets is fixed when the table is first created.
    """

    buckets: int = 1
    file_rows: int = MAX_ROWS_PER_FILE
    _bases: dict[str, list[BaseFile]] = field(
        default_factory=dict, init=False, repr=False
    )
    _registered: set[str] = field(default_factory=set, init=False, repr=False)

    def merge(
        self,
        batches_df: DataFrame,
        fingerprints: Mapping[date, str],
        label: str,
        after: Version | None = None,
        withdrawn: Collection[date] = (),
    ) -> Version:
        """Merge the batches for the days in ``fingerprints``, and record each day's source file fingerprint.

        Batches are applied in date order, so late-arriving data never overwrites newer data. A previously merged
        day is merged again on top of its earlier files, unless it is in ``withdrawn``. In that case the same commit
        retracts those files, so readers never see a state between the old file and the new one.
        """
        return self._revise(batches_df, label, after, fingerprints, withdrawn=withdrawn)

    def merge_loose(
        self,
        batches_df: DataFrame,
        days: Collection[date],
        label: str,
        after: Version | None = None,
    ) -> Version:
        """Like :meth:`merge`, but for batches without a source file. They are kept if a day's file is withdrawn."""
        return self._revise(batches_df, label, after, {}, loose_days=days)

    def withdraw(
        self, *days: date, label: str = "withdrawn", after: Version | None = None
    ) -> Version:
        """Retract the files merged for ``days``, leaving the table and change feed as if they were never merged."""
        return self.merge(
            create_local_df(self.spark, self.schema, []).drop("updated_at"),
            {},
            label,
            after,
            days,
        )

    def fold(self, after: Version | None = None) -> Version:
        """Compact pending changes into the affected base files. The table's rows and change feed are unchanged."""
        after = self._start_write(after or self.current())
        if not self._pending_merges(after):
            return after
        pending_df = self.align(self.spark.sql(self._pending_sql(after)))
        affected_files = self.files_holding(pending_df, after)
        # A bucketed sort-merge join keeps a bucket's unchanged and changed rows in one task, so they share files.
        base_df = self.spark.sql(self._base_sql(after, affected_files)).hint("merge")
        kept_files = [
            file for file in self.base_files(after) if file not in affected_files
        ]
        return self._publish(
            after,
            "folded",
            **self._write_base(apply_changes(base_df, pending_df), kept_files, after),
        )

    def replace_snapshot(
        self,
        df: DataFrame,
        label: str,
        bucket_aligned: bool = False,
        after: Version | None = None,
    ) -> Version:
        """Overwrite the table with ``df``, and reset the change feed and the record of merged files.

        This advances the :meth:`horizon`. Set ``bucket_aligned`` to skip the shuffle when each partition of ``df``
        already holds exactly one bucket.
        """
        after = self._start_write(after)
        base_state = self._write_base(
            df if bucket_aligned else self.align(df), [], after
        )
        horizon = max(self.horizon(after), self._last_day(after))
        return self._publish(
            after,
            label,
            **base_state,
            replaced=after.number + 1,
            merges=[],
            horizon=str(horizon),
        )

    def horizon(self, version: Version) -> date:
        """Return the earliest day available for time travel: the last day merged before the latest overwrite."""
        return date.fromisoformat(version.state.get("horizon", str(date.min)))

    def changes(
        self, version: Version | None = None, since: date = date.min
    ) -> DataFrame:
        """Return the change history from ``since`` onward, with corrections applied: one row per batch and id."""
        merges = [
            merge
            for merge in self.merges(version or self.current())
            if merge.last_day >= str(since)
        ]
        df = self.spark.sql(self._feed_sql(merges)).filter(
            expr(f"ds >= DATE '{since}'")
        )
        if restating_versions := [merge.version for merge in merges if merge.restates]:
            corrections_df = (
                df.filter(in_list_sql("version", restating_versions))
                .filter("version > merged_in")
                .alias("new")
            )
            keys_match = " AND ".join(f"old.{name} = new.{name}" for name in CHANGE_KEY)
            df = df.alias("old").join(
                corrections_df,
                expr(f"{keys_match} AND old.version < new.version"),
                "anti",
            )
        return df.filter(IS_MERGE)

    def feed_after(self, from_number: int, version: Version | None = None) -> DataFrame:
        """Return the rows :func:`apply_changes` needs to update a copy of version ``from_number`` to ``version``."""
        version = version or self.current()
        if from_number < version.state["replaced"]:
            raise ValueError(
                f"{self.name} was replaced by version {version.state['replaced']}; copy it again"
            )
        return self.spark.sql(self._feed_sql(self.merges(version, from_number)))

    def as_of(self, ds: date) -> DataFrame:
        """Return the table as of the end of ``ds``, including late data and corrections received since."""
        version = self.current()
        if ds < self.horizon(version):
            raise ValueError(
                f"{self.name} has been replaced, and has no history before {self.horizon(version)}"
            )
        return revert_changes(
            self.read(version), self.changes(version, since=ds + timedelta(days=1))
        )

    def rows_of(self, ids: DataFrame, version: Version) -> DataFrame:
        """Return the rows whose ``id`` is in ``ids``, skipping base files that cannot contain any of them."""
        queries = self._base_sql(
            version, self.files_holding(ids, version)
        ), self._pending_sql(version)
        # The number of ids grows with the batch, so shuffle them to the buckets rather than broadcast via the driver.
        keys_df = ids.select("id").hint("shuffle_hash")
        return apply_changes(
            *(self.spark.sql(query).join(keys_df, "id", "semi") for query in queries)
        )

    def files_holding(self, ids: DataFrame, version: Version) -> set[BaseFile]:
        """Return the base files whose bucket and id range cover at least one ``id`` in ``ids``."""
        files = self.base_files(version)
        file_stats = [
            {"file": index, **asdict(file)} for index, file in enumerate(files)
        ]
        # Safe to broadcast: one row per file is less than the driver already needs to plan a scan of those files.
        ranges_df = broadcast(
            create_local_df(
                self.spark, "file int, bucket int, low long, high long", file_stats
            )
        )
        bucketed_df = ids.select(
            "id", pmod(F.hash("id"), lit(self.buckets)).alias("bucket")
        )
        matched_df = (
            bucketed_df.join(ranges_df, "bucket")
            .filter("id BETWEEN low AND high")
            .select("file")
            .distinct()
        )
        return {files[row.file] for row in matched_df.collect()}

    def base_files(self, version: Version) -> list[BaseFile]:
        base_id = version.state["base"]
        if base_id and base_id not in self._bases:
            manifest = json.loads(
                self.filesystem.read_text(
                    f"{self.location}/base/{base_id}/{_RANGES_FILE}"
                )
            )
            self._bases[base_id] = [BaseFile(**file) for file in manifest]
        return self._bases.get(base_id, [])

    def merges(self, version: Version, after_number: int = 0) -> list[MergeEntry]:
        """Return the merges since the last overwrite that are newer than version ``after_number``, oldest first."""
        return [
            MergeEntry(**merge)
            for merge in version.state["merges"]
            if merge["version"] > after_number
        ]

    def merged_files(self, version: Version) -> dict[date, str]:
        """Return the fingerprint of the source file merged for each day, as of ``version``."""
        latest = {
            day: fingerprint
            for merge in self.merges(version)
            for day, fingerprint in merge.files.items()
        }
        return {
            date.fromisoformat(day): fingerprint
            for day, fingerprint in latest.items()
            if fingerprint
        }

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's bucketing."""
        return df.repartition(self.buckets, "id")

    def _revise(
        self,
        batches_df: DataFrame,
        label: str,
        after: Version | None,
        fingerprints: Mapping[date, str],
        withdrawn: Collection[date] = (),
        loose_days: Collection[date] = (),
    ) -> Version:
        after, days = self._start_write(after), [*fingerprints, *withdrawn, *loose_days]
        version_number = after.number + 1
        target_df = self.rows_of(batches_df, after)
        source_df = batches_df.withColumn("merged_in", lit(version_number))
        if restates := bool(withdrawn) or min(days) < self._last_day(after):
            retracted = [
                (ds, m.version)
                for m in self.merges(after)
                for ds in withdrawn
                if m.files.get(str(ds))
            ]
            changes_df = revise_changes(
                target_df, self.changes(after, since=min(days)), source_df, retracted
            )
        else:
            changes_df = compute_merge_changes(target_df, source_df)
        folder, n_rows = self._write_feed(changes_df, version_number)
        files = {str(ds): fingerprints.get(ds) for ds in (*withdrawn, *fingerprints)}
        last_day = max(*days, self._last_day(after))
        merge = MergeEntry(
            version_number,
            label,
            folder,
            files,
            str(last_day),
            restates,
            n_rows,
            list(map(str, loose_days)),
        )
        return self._append(merge, after)

    def _last_day(self, version: Version) -> date:
        return max(
            (date.fromisoformat(merge.last_day) for merge in self.merges(version)),
            default=date.min,
        )

    def _write_feed(self, rows: DataFrame, version_number: int) -> tuple[str, int]:
        """Write the change rows for ``version_number``, and return their folder and row count."""
        folder = f"feed/v{version_number:08d}-{unique_name()}"
        rebalanced_df = (
            rows.select(*self._feed_schema.names)
            .hint("rebalance")
            .sortWithinPartitions("ds", "id")
        )
        rebalanced_df.write.parquet(f"{self.location}/{folder}")
        return (
            folder,
            self.spark.read.schema(self._feed_schema)
            .parquet(f"{self.location}/{folder}")
            .count(),
        )

    def _append(self, merge: MergeEntry, after: Version) -> Version:
        version = self._publish(
            after, merge.label, merges=[*after.state["merges"], asdict(merge)]
        )
        if self._is_fold_due(version):
            # A conflict is safe to ignore: the merge is already committed, and the concurrent writer will compact.
            with suppress(ConcurrentWriteError):
                return self.fold(version)
        return version

    def _is_fold_due(self, version: Version) -> bool:
        pending = self._pending_merges(version)
        base_rows = sum(file.rows for file in self.base_files(version))
        is_large = sum(merge.rows for merge in pending) >= max(
            self.file_rows, COMPACTION_THRESHOLD * base_rows
        )
        return is_large or len(pending) >= FOLD_MERGES

    def _pending_merges(self, version: Version) -> list[MergeEntry]:
        return self.merges(version, version.state["folded"])

    def _write_base(
        self, rows: DataFrame, kept_files: list[BaseFile], after: Version
    ) -> dict:
        """Write ``rows`` as new base files, and return the state that references them and ``kept_files``."""
        base_id = f"v{after.number + 1:08d}_{unique_name()}"
        path = f"{self.location}/base/{base_id}"
        self._write_buckets(rows, f"base/{base_id}", "id", self.buckets, self.file_rows)
        by_file = (
            self.spark.read.schema(self.schema)
            .parquet(path)
            .groupBy("_metadata.file_name")
        )
        stats_df = by_file.agg(
            pmod(F.hash(F.min("id")), lit(self.buckets)),
            F.min("id"),
            F.max("id"),
            count("*"),
        )
        self._bases[base_id] = [
            *kept_files,
            *(BaseFile(base_id, *stats) for stats in stats_df.collect()),
        ]
        self.filesystem.write_text(
            f"{path}/{_RANGES_FILE}",
            json.dumps([asdict(file) for file in self._bases[base_id]]),
        )
        return {"base": base_id, "folded": after.number + 1}

    @property
    def _feed_schema(self) -> StructType:
        fields = [column for column in self.schema if column.name != "id"]
        old_fields = [
            StructField(f"old_{column.name}", column.dataType)
            for column in fields
            if column.name != "created_at"
        ]
        return StructType(
            [
                *StructType.fromDDL("ds date, merged_in int, id long, action string"),
                *old_fields,
                *fields,
            ]
        )

    def _base_sql(self, version: Version, files: Collection[BaseFile]) -> str:
        """Build a query over the given subset of a version's base files.

        Bucketing requires a catalog table. Each base gets its own, because sessions cache a table's file listing.
        """
        columns = ", ".join(self.schema.names)
        table = f"{self.name}_base_{version.state['base']}"
        if not files:
            return f"SELECT {columns} FROM {self.name}_feed WHERE false"
        if table not in self._registered:
            layout = f"OPTIONS (recursiveFileLookup 'true') CLUSTERED BY (id) INTO {self.buckets} BUCKETS"
            self._create(table, to_ddl(self.schema), layout, "base")
            self._registered.add(table)
        return f"SELECT {columns} FROM {table} WHERE {in_list_sql('_metadata.file_name', [file.name for file in files])}"

    def _feed_sql(self, merges: list[MergeEntry]) -> str:
        """Register the feed partitions of ``merges`` in the catalog, and return a query for their change rows."""
        if unregistered := [
            merge for merge in merges if merge.folder not in self._registered
        ]:
            paths = (
                self._literal(f"{self.location}/{merge.folder}")
                for merge in unregistered
            )
            partitions = (
                f"PARTITION (version = {m.version}) LOCATION {path}"
                for m, path in zip(unregistered, paths)
            )
            self.spark.sql(
                f"ALTER TABLE {self.name}_feed ADD IF NOT EXISTS {' '.join(partitions)}"
            )
            self._registered |= {merge.folder for merge in unregistered}
        return f"SELECT * FROM {self.name}_feed WHERE {in_list_sql('version', [merge.version for merge in merges])}"

    def _pending_sql(self, version: Version) -> str:
        return self._feed_sql(self._pending_merges(version))

    def _statement(self, version: Version) -> str:
        base_sql = self._base_sql(version, self.base_files(version))
        if not self._pending_merges(version):
            return base_sql
        return apply_changes_sql(
            f"({base_sql})", f"({self._pending_sql(version)})", self.schema.names
        )

    def _empty_state(self) -> dict:
        return {
            "buckets": self.buckets,
            "base": None,
            "folded": 0,
            "replaced": 0,
            "merges": [],
        }

    def _open(self, version: Version) -> None:
        self.buckets = version.state["buckets"]
        self._create(
            f"{self.name}_feed",
            f"{to_ddl(self._feed_schema)}, version int",
            "PARTITIONED BY (version)",
            "feed",
        )
        self._feed_sql(self.merges(version))

    def _show(self, version: Version) -> None:
        self._define_view(self._statement(version))

    def _rows(self, version: Version) -> DataFrame:
        return self.spark.sql(self._statement(version))

    def _paths(self, version: Version) -> list[str]:
        files = [f"base/{file.folder}/{file.name}" for file in self.base_files(version)]
        return [
            *files,
            f"base/{version.state['base']}/{_RANGES_FILE}",
            *(merge.folder for merge in self.merges(version)),
        ]
