"""Update the city mart incrementally from streams of listings and company batches.

The state store tracks the city assignment of each id. For every affected id, a micro-batch emits +1 for a
new assignment and -1 for the one it replaces, and these deltas are added to the stored counts.
Earlier input is never reread or recounted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, current_timestamp, lit, struct
from pyspark.sql.streaming import StreamingQuery

from citymart.functions.text import city_key
from citymart.operators.counts import full_join_counts
from citymart.scratch import workspace
from citymart.sinks.deltas import batch_label, get_last_batch_id
from citymart.sinks.snapshots import SnapshotTable
from citymart.sinks.warehouse import Warehouse
from citymart.streaming.runner import start_stream, create_one_shot_stream

# Values of the ``side`` column, each naming the mart column that a row counts towards.
LISTED, SERVED = "nb_listings", "nb_customers"

# +1 for a company's current city and -1 for its city before this micro-batch. Undated rows sort as oldest.
_COMPANY_CHANGES_EXPR = """
    array(struct(array_max(sightings).city AS city, 1 AS change),
          transform(array(array_max(filter(sightings, seen -> seen.arrived != now))),
                    before -> struct(before.city AS city, if(before IS NULL, 0, -1) AS change))[0])"""


def stream_city_mart(
    warehouse: Warehouse,
    listings: DataFrame,
    batches: DataFrame,
    starting: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``live_monitoring``. Each company is counted in the city from its latest batch by date.

    ``starting`` is the initial company table, before any batches. It is read only on the first run.
    """
    mart_table = live_monitoring(warehouse)
    # The timestamp is constant within a micro-batch and stays the same when the batch is replayed.
    batch_timestamp = current_timestamp().alias("arrived")
    initial_df = create_one_shot_stream(
        warehouse, "live_monitoring_start", starting.select("id", "city")
    )
    companies_df = batches.select("id", "city", "created_at").unionByName(
        initial_df, allowMissingColumns=True
    )
    company_events_df = companies_df.select(
        lit(SERVED).alias("side"),
        "id",
        struct("created_at", city_key(), batch_timestamp).alias("seen"),
    )
    listing_events_df = listings.select(
        lit(LISTED).alias("side"), "id", city_key(), batch_timestamp
    )
    state_df = (
        listing_events_df.unionByName(company_events_df, allowMissingColumns=True)
        .groupBy("side", "id", "city")
        .agg(
            collect_set("seen").alias("sightings"),
            F.min("arrived").alias("first_listed"),
        )
        .withColumn("now", current_timestamp())
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(warehouse.spark, "placements") as checkpoint:
            deltas_df = checkpoint(_compute_count_deltas(batch_df))
            # Adding deltas is not idempotent, so replaying an already applied batch only restores the state store.
            if batch_id > get_last_batch_id(mart_table):
                mart_table.replace_snapshot(
                    _apply_count_deltas(mart_table.read(), deltas_df),
                    batch_label(batch_id),
                )

    return start_stream(warehouse, "live_monitoring", state_df, process_batch, interval)


def live_monitoring(warehouse: Warehouse) -> SnapshotTable:
    return warehouse.snapshot_table(
        "live_monitoring", f"city string, {LISTED} long, {SERVED} long", in_mart=True
    )


def _compute_count_deltas(batch_df: DataFrame) -> DataFrame:
    listing_changes_expr = "array(struct(city, if(first_listed = now, 1, 0) AS change))"
    deltas_df = batch_df.selectExpr(
        "side",
        f"inline(if(side = '{LISTED}', {listing_changes_expr}, {_COMPANY_CHANGES_EXPR}))",
    )
    return deltas_df.groupBy("city", "side").agg(F.sum("change").alias("change"))


def _apply_count_deltas(mart_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    combined_df = mart_df.unpivot(
        "city", [LISTED, SERVED], "side", "change"
    ).unionByName(deltas_df)

    def sum_by_city(side: str) -> DataFrame:
        return (
            combined_df.filter(col("side") == side)
            .groupBy("city")
            .agg(F.sum("change").alias(side))
            .filter(f"{side} > 0")
        )

    return full_join_counts(sum_by_city(LISTED), sum_by_city(SERVED), ["city"])
