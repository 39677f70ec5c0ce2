"""Reports on company table merges: SCD Type 2 history, merge audit, late-arriving files and rollback."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    lit,
    nullif,
    row_number,
    struct,
    when,
)

from citymart.functions.dates import parse_file_date
from citymart.operators.merge import collapse_batches, merge_upsert
from citymart.plans.companies.states import build_state_transitions, history_window
from citymart.schemas import COMPANY_DETAIL_COLUMNS
from citymart.sinks.warehouse import Warehouse
from citymart.sources.archive import read_tables


def build_company_scd2(companies: DataFrame, batches: DataFrame) -> DataFrame:
    """Return every version of each company, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    A new version starts whenever address, city or zip changes by exact string comparison, even when it
    reverts to an earlier value. A batch that changes nothing creates no version.
    """
    state = struct(*COMPANY_DETAIL_COLUMNS)
    window = history_window("id")
    initial = companies.select(
        "id", lit(None), coalesce("updated_at", "created_at"), state
    )
    states = initial.union(
        batches.select("id", "created_at", "created_at", state)
    ).toDF("id", "ds", "since", "state")
    return (
        states.withColumn("previous", lag("state").over(window))
        .filter("state IS DISTINCT FROM previous")
        .withColumns(
            {
                "version": row_number().over(window),
                "valid_to": lead("since").over(window),
            }
        )
        .selectExpr(
            "id",
            "version",
            "state.*",
            "since AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )


def audit_merges(companies: DataFrame, batches: DataFrame) -> DataFrame:
    """Count inserts, changed rows, no-op updates, cities set to null and the resulting table rows per batch."""
    daily_counts = (
        build_state_transitions(companies, batches, *COMPANY_DETAIL_COLUMNS)
        .groupBy("ds")
        .agg(
            expr("count_if(previous IS NULL) AS n_inserted"),
            expr("count_if(state <> previous) AS n_changed"),
            expr("count_if(state = previous) AS n_unchanged"),
            expr(
                "count_if(state.city IS NULL AND previous.city IS NOT NULL) AS n_city_cleared"
            ),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_inserts = F.sum("n_inserted").over(Window.orderBy("ds"))
    return daily_counts.withColumn(
        "company_rows", companies.agg(count("*")).scalar() + cumulative_inserts
    )


def merge_in_arrival_order(
    companies: DataFrame, batches: DataFrame, files: DataFrame
) -> DataFrame:
    """Merge batches into the company table in file arrival order, skipping batches without a file.

    A late-arriving file overwrites newer values. ``outdated`` flags the companies left with stale data.
    """
    arrivals = files.select(
        parse_file_date(col("file_name")).alias("created_at"), "arrived_at"
    ).dropna()
    # File names are unique, so there is at most one file per calendar day.
    arrived_batches = batches.join(broadcast(arrivals), "created_at")
    per_company = arrived_batches.groupBy("id").agg(
        F.min(struct("arrived_at", "created_at")).alias("first"),
        F.max(struct("arrived_at", "created_at", *COMPANY_DETAIL_COLUMNS)).alias(
            "last"
        ),
        F.max("created_at").alias("newest"),
    )
    changes = per_company.select(
        "id",
        *(f"last.{name}" for name in COMPANY_DETAIL_COLUMNS),
        (col("newest") > col("last.created_at")).alias("outdated"),
        "first.created_at",
        nullif(col("last.created_at"), col("first.created_at")).alias("updated_at"),
    )
    return merge_upsert(companies.withColumn("outdated", lit(False)), changes).select(
        *companies.columns, "outdated"
    )


def find_largest_batch_day(batches: DataFrame) -> date | None:
    """Return the date of the batch with the most rows, choosing the earliest on ties."""
    largest = (
        batches.groupBy("created_at")
        .count()
        .orderBy(desc("count"), "created_at")
        .first()
    )
    return largest and largest.created_at


def compute_rollback_corrections(
    current: DataFrame,
    starting: DataFrame,
    batches: DataFrame,
    rollback_day: date | None,
) -> DataFrame:
    """Return the corrections to the ``current`` table that roll back the batch of ``rollback_day``.

    Only companies in that batch can differ, so only their merges are replayed from ``starting``. The
    ``action`` is ``delete`` for companies that exist only because of that batch, otherwise ``restore``.
    """
    is_reverted = col("created_at") == rollback_day
    affected = batches.filter(is_reverted).select("id")
    expected = merge_upsert(
        starting.join(affected, "id", "semi"),
        collapse_batches(batches.filter(~is_reverted).join(affected, "id", "semi")),
    )
    value_columns = [name for name in current.columns if name != "id"]
    compared = (
        current.join(affected, "id", "semi")
        .select("id", struct(*value_columns).alias("stored"))
        .join(
            expected.select("id", struct(*value_columns).alias("wanted")), "id", "left"
        )
    )
    action = when(col("wanted").isNull(), "delete").otherwise("restore")
    return compared.filter(~col("stored").eqNullSafe(col("wanted"))).select(
        "id", action.alias("action"), "wanted.*"
    )


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an SCD Type 2 table of the company history that the upsert overwrites."""
    versions = build_company_scd2(
        *read_tables(spark, data_dir, "companies", "company_batches")
    )
    return Warehouse.scratch(spark).publish("company_history", versions)


def company_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the merge metrics of the company table for each daily batch."""
    return audit_merges(*read_tables(spark, data_dir, "companies", "company_batches"))


def company_merge_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company table after merging files in arrival order, with outdated rows flagged."""
    return merge_in_arrival_order(
        *read_tables(spark, data_dir, "companies", "company_batches", "company_files")
    )
