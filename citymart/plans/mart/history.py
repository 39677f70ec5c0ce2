"""Historical city marts, computed for multiple days at once from day-to-day changes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lead, row_number

from citymart import schemas
from citymart.functions.dates import date_array, ds_in
from citymart.functions.text import city_key
from citymart.operators.counts import count_distinct_by, full_join_counts
from citymart.plans.companies.states import build_customer_ledger, history_window
from citymart.plans.mart.counts import count_customers_per_city, count_listings_per_city
from citymart.sources.archive import read_tables


def build_customer_periods(ledger: DataFrame) -> DataFrame:
    """Return each city's ``nb_customers`` (null if zero) per validity period ``[since, until)``.

    A city's periods cover all time: the first has a null ``since``, the last a null ``until``.
    """
    ledger = ledger.withColumns(
        {
            "next_ds": lead("ds").over(history_window("city")),
            "turn": row_number().over(history_window("city")),
        }
    )
    period_sql = (
        "struct(ds AS since, next_ds AS until, nullif(nb_customers, 0) AS nb_customers)"
    )
    initial_period_sql = (
        "struct(date(NULL) AS since, ds AS until, bigint(NULL) AS nb_customers)"
    )
    return ledger.selectExpr(
        "city",
        f"inline(if(turn = 1 AND ds IS NOT NULL, array({initial_period_sql}, {period_sql}), array({period_sql})))",
    )


def build_daily_marts(
    listings: DataFrame, companies: DataFrame, batches: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Build the mart for each of ``days``, using the companies as of that day and the same listings throughout."""
    return build_daily_marts_from_ledger(
        listings,
        build_customer_ledger(companies, _filter_batches_up_to(batches, days)),
        days,
    )


def build_daily_marts_from_ledger(
    listings: DataFrame, ledger: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Variant of :func:`build_daily_marts` that takes a ledger. Joins the periods before exploding them by day."""
    joined = full_join_counts(
        count_listings_per_city(listings), build_customer_periods(ledger), ["city"]
    )
    non_empty_periods = joined.filter(
        coalesce("nb_listings", "nb_customers").isNotNull()
    )
    return _explode_periods_by_day(non_empty_periods, days).select(
        *schemas.MONITORING.names
    )


def build_snapshot_marts(
    snapshots: DataFrame,
    companies: DataFrame,
    batches: DataFrame | None,
    days: Sequence[date],
) -> DataFrame:
    """Build the mart for each of ``days``, using that day's listing snapshot and the companies as of that day.

    If ``batches`` is None, the same companies are used for every day.
    """
    if batches is not None:
        return build_snapshot_marts_from_ledger(
            snapshots,
            build_customer_ledger(companies, _filter_batches_up_to(batches, days)),
            days,
        )
    return _join_snapshot_counts(
        snapshots,
        count_customers_per_city(companies).withColumn("ds", explode(date_array(days))),
        days,
    )


def build_snapshot_marts_from_ledger(
    snapshots: DataFrame, ledger: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Variant of :func:`build_snapshot_marts` that takes a ledger."""
    return _join_snapshot_counts(snapshots, _daily_customer_counts(ledger, days), days)


def refresh_customer_counts(
    marts: DataFrame, ledger: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Recompute customer counts in the stored ``marts`` for ``days`` from the ledger, reusing the listing counts."""
    listing_counts = marts.filter("nb_listings IS NOT NULL").drop("nb_customers")
    return full_join_counts(
        listing_counts, _daily_customer_counts(ledger, days), ["ds", "city"]
    )


def city_customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's customer count on the days it changed, broken down by new customers and relocations."""
    return build_customer_ledger(
        *read_tables(spark, data_dir, "companies", "company_batches")
    ).filter("ds IS NOT NULL")


def _daily_customer_counts(ledger: DataFrame, days: Sequence[date]) -> DataFrame:
    return _explode_periods_by_day(
        build_customer_periods(ledger).filter("nb_customers IS NOT NULL"), days
    )


def _join_snapshot_counts(
    snapshots: DataFrame, customer_counts: DataFrame, days: Sequence[date]
) -> DataFrame:
    listing_counts = count_distinct_by(
        snapshots.filter(ds_in(days)), ["ds", city_key()], "id", "nb_listings"
    )
    return full_join_counts(listing_counts, customer_counts, ["ds", "city"])


def _filter_batches_up_to(batches: DataFrame, days: Sequence[date]) -> DataFrame:
    return batches.filter(col("created_at") <= max(days))


def _explode_periods_by_day(periods: DataFrame, days: Sequence[date]) -> DataFrame:
    """Explode each period into one row for each of ``days`` that it covers."""
    start_sql = f"greatest(since, DATE '{min(days)}')"
    end_sql = f"least(until - 1, DATE '{max(days)}')"
    exploded = periods.filter(f"{start_sql} <= {end_sql}").selectExpr(
        "*", f"explode(sequence({start_sql}, {end_sql})) AS ds"
    )
    return exploded.filter(ds_in(days)).drop("since", "until")
