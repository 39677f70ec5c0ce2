"""Restatement of the mart and the company table for late-arriving files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from citymart.functions.dates import date_range, ds_in
from citymart.operators.calendar import collect_distinct_days
from citymart.operators.merge import collapse_batches, merge_upsert
from citymart.plans.mart.history import build_daily_marts
from citymart.scratch import materialize, workspace
from citymart.sinks.warehouse import Warehouse


def restate(
    warehouse: Warehouse,
    listings: DataFrame,
    companies: DataFrame,
    batches: DataFrame,
    missed_days: Sequence[date],
    end: date | None,
) -> DataFrame:
    """Apply the late batches for ``missed_days`` and return the counts that changed.

    ``companies`` is the table before any of ``batches`` were applied. Only changed mart partitions up to ``end``
    are overwritten. Only companies in the late batches are recomputed, from all their batches in date order, so an
    old file never overwrites newer data. The company table is corrected first, and a rerun writes nothing.
    """
    mart = warehouse.monitoring
    days = date_range(min(missed_days), end) if missed_days else []
    with workspace(warehouse.spark, "restatement") as store:
        _upsert_corrected_companies(
            warehouse,
            store(_recompute_companies(warehouse, companies, batches, missed_days)),
        )
        restated = (
            store(build_daily_marts(listings, companies, batches, days))
            if days
            else mart.read().limit(0)
        )
        changes = materialize(
            _changed_counts(mart.read().filter(ds_in(days)), restated)
        )
        if changed_days := collect_distinct_days(changes):
            mart.write_clustered(restated.filter(ds_in(changed_days)), changed_days)
    return changes


def _recompute_companies(
    warehouse: Warehouse,
    companies: DataFrame,
    batches: DataFrame,
    missed_days: Sequence[date],
) -> DataFrame:
    """Recompute the companies in the late batches and return the rows that differ from the stored table."""
    affected_ids = batches.filter(col("created_at").isin(list(missed_days))).select(
        "id"
    )
    recomputed = merge_upsert(
        companies.join(affected_ids, "id", "semi"),
        collapse_batches(batches.join(affected_ids, "id", "semi")),
    )
    return recomputed.subtract(
        warehouse.companies.read().join(affected_ids, "id", "semi")
    )


def _upsert_corrected_companies(warehouse: Warehouse, corrected: DataFrame) -> None:
    if not corrected.isEmpty():
        table = warehouse.companies
        unchanged = table.read().join(corrected, "id", "anti")
        table.replace_snapshot(
            unchanged.unionByName(table.align(corrected)),
            "restated",
            bucket_aligned=True,
        )


def _changed_counts(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Return the changed customer counts by day and city. The listings' null-city row has none, so it is excluded."""
    combined = published.withColumnRenamed("nb_customers", "nb_published").unionByName(
        restated.withColumnRenamed("nb_customers", "nb_restated"),
        allowMissingColumns=True,
    )
    counts = (
        combined.filter("coalesce(nb_published, nb_restated) IS NOT NULL")
        .groupBy("ds", "city")
        .agg(
            *(
                coalesce(F.max(name), lit(0)).alias(name)
                for name in ("nb_listings", "nb_published", "nb_restated")
            )
        )
    )
    return counts.filter("nb_published != nb_restated")
