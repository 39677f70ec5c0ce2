"""Merge-on-read tables that a stream updates incrementally, at a cost proportional to each micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from citymart.sinks.snapshots import SnapshotTable
from citymart.sinks.tables import BatchLog

# Number of pending deltas that triggers compaction, so a base row is rewritten once per this many micro-batches.
COMPACT_EVERY = 32

_BATCH_LABEL_PREFIX = "stream-"


def batch_label(batch_id: int) -> str:
    return f"{_BATCH_LABEL_PREFIX}{batch_id}"


def get_last_batch_id(table: SnapshotTable) -> int:
    """Return the micro-batch ID of the table's current version, or -1 if it was not written by a stream."""
    label = table.current().label
    return (
        int(label.removeprefix(_BATCH_LABEL_PREFIX))
        if label.startswith(_BATCH_LABEL_PREFIX)
        else -1
    )


@dataclass
class DeltaTable:
    """A bucketed ``base`` table plus one ``deltas`` partition per micro-batch since the base was written.

    ``fold(base, deltas)`` returns the table's current rows. The deltas include ``batch_id`` and are co-partitioned
    with the base, so grouping and joining on the bucket column in ``fold`` needs no additional shuffle.
    """

    base: SnapshotTable
    deltas: BatchLog
    fold: Callable[[DataFrame, DataFrame], DataFrame]

    def read(self) -> DataFrame:
        pending_df = self.deltas.spark.table(self.deltas.name).filter(
            col("batch_id") > get_last_batch_id(self.base)
        )
        return self.fold(self.base.read(), self.base.align(pending_df))

    def pending_batches(self) -> list[int]:
        last_compacted_id = get_last_batch_id(self.base)
        return [
            batch_id
            for batch_id in self.deltas.batch_ids()
            if batch_id > last_compacted_id
        ]

    def append(self, rows: DataFrame, batch_id: int) -> bool:
        """Write a micro-batch, overwriting any earlier attempt. Return whether it triggered a compaction."""
        self.deltas.write_batch(rows, batch_id)
        return len(self.pending_batches()) >= COMPACT_EVERY and self.compact()

    def compact(self) -> bool:
        """Compact the pending deltas into the base, and return whether there were any."""
        pending_ids = self.pending_batches()
        if pending_ids:
            self.base.replace_snapshot(self.read(), batch_label(pending_ids[-1]))
        return bool(pending_ids)
