"""Streaming jobs for raw export lines and typed listing extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    current_timestamp,
    expr,
    size,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from citymart import schemas
from citymart.functions.columns import ranking_keys
from citymart.functions.text import city_key
from citymart.operators.conform import filter_by_facets
from citymart.scratch import workspace
from citymart.sinks.deltas import DeltaTable
from citymart.sinks.tables import BatchLog
from citymart.sinks.warehouse import Warehouse
from citymart.sources.ndjson import parse_lines
from citymart.streaming.runner import start_stream

# Columns that the registry keeps from each listing's latest row.
LATEST_COLUMNS = ("ds", "updated_date", "host_id", "city")


def stream_export_counts(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``export_counts``: distinct listings and valid lines per day and city of the configured country.

    Invalid lines go to ``export_quarantine`` without affecting other lines. The state store tracks the listings of
    each day and city, with the line count under a null id. A micro-batch therefore never rereads earlier data, and
    writes one delta row per affected day and city. Invalid lines pass through the same aggregation so that each
    line is parsed only once.
    """
    counts_table = export_counts(warehouse)
    quarantine_table = export_quarantine(warehouse)
    parsed_df = parse_lines(
        filter_by_facets(lines, country=warehouse.settings.country), schemas.LISTINGS
    )
    keyed_df = parsed_df.select(
        "ds",
        city_key(),
        expr("explode(if(reason IS NULL, array(id, NULL), array(NULL))) AS id"),
        expr("if(reason IS NULL, NULL, struct(line_id, line, reason)) AS bad"),
        # The timestamp is constant within a micro-batch and stays the same when the batch is replayed.
        current_timestamp().alias("arrived"),
    )
    state_df = keyed_df.groupBy("ds", "city", "id", "bad").agg(
        count("*").alias("n"), F.min("arrived").alias("first_seen")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = (
            "count_if(id IS NOT NULL AND is_new) AS nb_listings",
            "max(n) FILTER (WHERE id IS NULL) AS n_lines",
        )
        with workspace(warehouse.spark, "lines") as checkpoint:
            summary_df = checkpoint(
                batch_df.groupBy("ds", "city", "bad").agg(*map(expr, agg_exprs))
            )
            quarantine_table.write_batch(
                summary_df.filter("bad IS NOT NULL").select("ds", "bad.*"), batch_id
            )
            counts_table.append(summary_df.filter("bad IS NULL"), batch_id)

    flagged_df = state_df.withColumn("is_new", col("first_seen") == current_timestamp())
    return start_stream(warehouse, "export_counts", flagged_df, process_batch, interval)


def export_counts(warehouse: Warehouse) -> DeltaTable:
    """Return the counts table. In its deltas, ``nb_listings`` is incremental and ``n_lines`` is cumulative."""
    schema = "ds date, city string, nb_listings long, n_lines long"
    return warehouse.delta_table(
        "export_counts",
        schema,
        schema,
        _merge_count_deltas,
        in_mart=True,
        bucket_by="ds",
    )


def export_quarantine(warehouse: Warehouse) -> BatchLog:
    return warehouse.batch_log(
        "export_quarantine", "line_id long, ds date, line string, reason string"
    )


def stream_registry(
    warehouse: Warehouse, snapshots: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``listing_registry``: every listing ever extracted, with its extract dates and latest host and city.

    Each micro-batch writes only its own rows. They are merged into the registry with a set union and a minimum,
    so a late or duplicate extract cannot overwrite a newer one, and the bucketed registry is not shuffled.
    """
    updates_df = snapshots.select("id", *LATEST_COLUMNS)
    return start_stream(
        warehouse,
        "listing_registry",
        updates_df,
        listing_registry(warehouse).append,
        interval,
    )


def read_registry(warehouse: Warehouse) -> DataFrame:
    """Return the consumer view of the registry. A listing is ``online`` if it is in the latest extract so far."""
    registry = listing_registry(warehouse)
    registry_df = registry.read()
    days_df = (
        registry.base.read().select("ds").union(registry.deltas.read().select("ds"))
    )
    return registry_df.select(
        "id",
        array_min("days").alias("first_ds"),
        col("ds").alias("last_ds"),
        size("days").cast("long").alias("n_extracts"),
        "host_id",
        "city",
        (col("ds") == days_df.agg(F.max("ds")).scalar()).alias("online"),
    )


def listing_registry(warehouse: Warehouse) -> DeltaTable:
    latest_ddl = "ds date, updated_date date, host_id long, city string"
    return warehouse.delta_table(
        "listing_registry",
        f"id long, days array<date>, {latest_ddl}",
        f"id long, {latest_ddl}",
        _merge_registry_deltas,
        in_mart=True,
    )


def _merge_count_deltas(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    totals = F.sum("nb_listings").alias("nb_listings"), F.max("n_lines").alias(
        "n_lines"
    )
    return (
        counts.unionByName(deltas.drop("batch_id")).groupBy("ds", "city").agg(*totals)
    )


def _merge_registry_deltas(registry: DataFrame, rows: DataFrame) -> DataFrame:
    sort_keys = ranking_keys(
        highest=["unix_date(ds)", "unix_date(updated_date)"], lowest=["host_id", "city"]
    )
    ranked_row = struct(*sort_keys, *LATEST_COLUMNS)
    updates_df = rows.groupBy("id").agg(
        collect_set("ds").alias("new_days"), F.min(ranked_row).alias("new_row")
    )
    return (
        registry.select("id", "days", ranked_row.alias("row"))
        .join(updates_df, "id", "full")
        .selectExpr(
            "id",
            "array_union(coalesce(days, array()), coalesce(new_days, array())) AS days",
            *(f"least(row, new_row).{name} AS {name}" for name in LATEST_COLUMNS),
        )
    )
