"""Write the city mart for a single day or backfill it over a date range."""

from datetime import date

from pyspark.sql import DataFrame

from citymart.functions.dates import date_range
from citymart.plans.mart.counts import build_city_mart
from citymart.plans.mart.history import build_daily_marts
from citymart.sinks.warehouse import Warehouse


def write_mart(
    warehouse: Warehouse, ds: date, listings: DataFrame, companies: DataFrame
) -> None:
    """Overwrite mart partition ``ds`` with per-city counts from ``listings`` and ``companies``."""
    warehouse.monitoring.overwrite_partition(build_city_mart(listings, companies), ds)


def backfill(
    warehouse: Warehouse,
    listings: DataFrame,
    companies: DataFrame,
    batches: DataFrame,
    start: date,
    end: date,
) -> None:
    """Overwrite the mart partitions from ``start`` to ``end`` in one job, with the same result as daily runs.

    ``companies`` is the table before any of ``batches`` are applied. Partitions outside the range are preserved.
    The result depends only on the inputs, so the job is idempotent and safe to rerun after an interruption.
    """
    if days := date_range(start, end):
        warehouse.monitoring.write_clustered(
            build_daily_marts(listings, companies, batches, days), days
        )
