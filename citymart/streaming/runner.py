"""Shared helpers for the streaming jobs.

A micro-batch can be replayed after a failure, so every job writes idempotently. No job sets a
watermark: late rows are never dropped, and state is retained indefinitely.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from citymart.sinks.warehouse import Warehouse


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start the streaming query ``name``, or resume it from its checkpoint in the warehouse.

    With an ``interval`` such as ``"5 minutes"``, the query keeps running on a processing-time trigger.
    Without one, it processes all available data and stops, which suits scheduled runs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.checkpoint_folder(name))
        .trigger(**trigger)
        .start()
    )


def create_one_shot_stream(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Create a stream that emits ``df`` in its first micro-batch, from a snapshot written on the first run."""
    snapshot_table = warehouse.snapshot_table(name, df.schema)
    if not snapshot_table.is_written():
        snapshot_table.replace_snapshot(df, "start")
    return warehouse.spark.readStream.schema(df.schema).parquet(
        snapshot_table.path_of(snapshot_table.current())
    )
