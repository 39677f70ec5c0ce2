"""Access to a deployment's tables. Each table and its namespace are created on first use."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citymart import schemas
from citymart.operators.merge import upsert_rows
from citymart.scratch import new_scratch_path, unique_name
from citymart.settings import Settings
from citymart.sinks.commits import CommitLog
from citymart.sinks.deltas import DeltaTable
from citymart.sinks.merged import MergedTable
from citymart.sinks.snapshots import SnapshotTable
from citymart.sinks.tables import BatchLog, DailyTable, VersionedTable
from citymart.sources.files import FileSystem

# Appended to a base table's name and location to form those of its deltas table.
DELTAS_SUFFIX = "_deltas"

_TABLE_TYPES = {
    table_cls.__name__: table_cls
    for table_cls in (SnapshotTable, DailyTable, MergedTable)
}


class Warehouse:
    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings

    @classmethod
    def scratch(cls, spark: SparkSession, **settings) -> "Warehouse":
        """Create an empty warehouse with unique namespaces in the shared checkpoint folder."""
        suffix = unique_name()
        namespaces = {
            "raw_namespace": f"raw_{suffix}",
            "mart_namespace": f"datamart_{suffix}",
        }
        return cls(
            spark,
            Settings(new_scratch_path(spark, "warehouse"), **namespaces, **settings),
        )

    def reopen(self) -> "Warehouse":
        """Return a new instance of this warehouse with no cached state, as a new process would see it."""
        return Warehouse(self.spark, self.settings)

    @cached_property
    def listings(self) -> SnapshotTable:
        return self.snapshot_table("listings", schemas.LISTINGS)

    @cached_property
    def company_staging(self) -> SnapshotTable:
        return self.snapshot_table("company_staging", schemas.COMPANY_STAGING)

    @cached_property
    def companies(self) -> MergedTable:
        return MergedTable(
            *self._define("companies", schemas.COMPANIES, in_mart=False), self._buckets
        ).ensure_table()

    @cached_property
    def monitoring(self) -> DailyTable:
        return self.daily_table(
            "monitoring", schemas.MONITORING, cluster_by=["city"], in_mart=True
        )

    @cached_property
    def run_log(self) -> SnapshotTable:
        """The run log, with one row per day. It is a snapshot table so that a step logs all its days atomically."""
        return self.snapshot_table("run_log", schemas.RUN_LOG, in_mart=True)

    def ensure_tables(self) -> list[str]:
        """Create any missing tables required by the daily job, and return the names of all required tables."""
        tables = (
            self.listings,
            self.company_staging,
            self.companies,
            self.monitoring,
            self.run_log,
        )
        return [table.name for table in tables]

    def snapshot_table(
        self,
        name: str,
        schema: StructType | str,
        bucket_by: str | None = None,
        in_mart: bool = False,
    ) -> SnapshotTable:
        return SnapshotTable(
            *self._define(name, schema, in_mart), bucket_by, self._buckets
        ).ensure_table()

    def daily_table(
        self,
        name: str,
        schema: StructType | str,
        cluster_by: Sequence[str] = (),
        in_mart: bool = False,
    ) -> DailyTable:
        return DailyTable(
            *self._define(name, schema, in_mart), cluster_by=tuple(cluster_by)
        ).ensure_table()

    def batch_log(self, name: str, schema: StructType | str) -> BatchLog:
        return BatchLog(*self._define(name, schema, in_mart=False)).ensure_table()

    def delta_table(
        self,
        name: str,
        schema: StructType | str,
        delta_schema: StructType | str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        in_mart: bool = False,
        bucket_by: str = "id",
    ) -> DeltaTable:
        """Get or create a bucketed table to which a stream appends deltas."""
        base = self.snapshot_table(name, schema, bucket_by, in_mart)
        deltas = BatchLog(
            self.spark,
            base.name + DELTAS_SUFFIX,
            base.location + DELTAS_SUFFIX,
            schemas.to_struct_type(delta_schema),
        )
        return DeltaTable(base, deltas.ensure_table(), merge_fn)

    def stored_tables(self) -> list[VersionedTable]:
        """Return every versioned table in storage, from any job. They lack schemas, so use them only for listing."""
        filesystem = FileSystem(self.spark, self.settings.warehouse)
        tables = []
        for namespace in dict.fromkeys(
            (self.settings.raw_namespace, self.settings.mart_namespace)
        ):
            folder = f"{self.settings.warehouse}/{namespace}"
            for name in filesystem.names(folder):
                if version := CommitLog(filesystem, f"{folder}/{name}").latest():
                    table_cls = _TABLE_TYPES[version.state["kind"]]
                    tables.append(
                        table_cls(
                            self.spark,
                            f"{namespace}.{name}",
                            f"{folder}/{name}",
                            StructType(),
                        )
                    )
        return tables

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a derived table in the mart namespace with ``df``, and read it back."""
        table = self.snapshot_table(name, df.schema, in_mart=True)
        table.replace_snapshot(df, "rebuilt")
        return table.read()

    def publish_rows(self, name: str, df: DataFrame, keys: list[str]) -> None:
        """Upsert ``df`` into a derived table in the mart namespace, matching on ``keys``."""
        table = self.snapshot_table(name, df.schema, in_mart=True)
        table.replace_snapshot(
            upsert_rows(table.read(), df, keys) if table.is_written() else df,
            "extended",
        )

    def publish_days(self, name: str, df: DataFrame, days: Sequence[date]) -> DataFrame:
        """Overwrite the ``ds`` partitions for ``days`` in a derived table, and read the table back."""
        table = self.daily_table(name, df.schema, in_mart=True)
        table.write_clustered(df, days)
        return table.read()

    @property
    def drafts_root(self) -> str:
        return f"{self.settings.warehouse}/drafts"

    def draft_folder(self) -> str:
        """Return a unique staging path in the warehouse for data that may become a table's next version."""
        return f"{self.drafts_root}/{unique_name()}"

    def checkpoint_folder(self, stream_name: str) -> str:
        return f"{self.settings.warehouse}/checkpoints/{stream_name}"

    @property
    def _buckets(self) -> int:
        return self.settings.buckets or self.spark.sparkContext.defaultParallelism

    def _define(
        self, name: str, schema: StructType | str, in_mart: bool
    ) -> tuple[SparkSession, str, str, StructType]:
        """Return the constructor arguments common to all table types: session, qualified name, location and schema."""
        namespace = (
            self.settings.mart_namespace if in_mart else self.settings.raw_namespace
        )
        table_name = self.settings.table_names.get(name, name)
        location = f"{self.settings.warehouse}/{namespace}/{table_name}"
        return (
            self.spark,
            f"{namespace}.{table_name}",
            location,
            schemas.to_struct_type(schema),
        )
