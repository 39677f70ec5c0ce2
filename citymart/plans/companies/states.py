"""Company state transitions, derived from the batches without running the merges.

The company table is treated as the initial state before all batches, regardless of its dates. It is
only joined and counted, so a bucketed table is never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lit, struct

from citymart.functions.text import city_key


def history_window(key: str) -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by ``ds``, nulls first. Assumes one row per key and day."""
    return Window.partitionBy(key).orderBy("ds")


def build_state_transitions(
    companies: DataFrame, batches: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return each batch row's ``ds`` and ``state`` (a struct of ``columns``) with the company's ``previous`` state.

    ``previous`` is null for inserts.
    """
    state = struct(*columns)
    batch_states = batches.select(
        "id", col("created_at").alias("ds"), state.alias("state")
    )
    return (
        batch_states.withColumn("earlier", lag("state").over(history_window("id")))
        .join(companies.select("id", state.alias("starting")), "id", "left")
        .select("id", "ds", "state", coalesce("earlier", "starting").alias("previous"))
    )


def build_customer_ledger(companies: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute ``n_new``, ``n_moved_in``, ``n_moved_out`` and ``nb_customers`` per city and day with a change.

    Rows of the company table count as new customers with a null ``ds``. Events are aggregated before the
    running total, so the cost scales with the batches rather than with days times companies.
    """
    changes = build_state_transitions(companies, batches, city_key()).filter(
        "state IS DISTINCT FROM previous"
    )
    inflow = "struct(state.city, if(previous IS NULL, 'new', 'moved_in') AS event)"
    outflow = "struct(previous.city, if(previous IS NULL, NULL, 'moved_out') AS event)"
    events = changes.selectExpr("ds", f"inline(array({inflow}, {outflow}))").filter(
        "event IS NOT NULL"
    )
    initial_events = companies.select(lit(None), city_key(), lit("new"))
    counts = (
        events.union(initial_events)
        .groupBy("ds", "city")
        .agg(
            *(
                expr(f"count_if(event = '{event}') AS n_{event}")
                for event in ("new", "moved_in", "moved_out")
            )
        )
    )
    return counts.withColumn(
        "nb_customers",
        F.sum(expr("n_new + n_moved_in - n_moved_out")).over(history_window("city")),
    )


def build_ledger_from_changes(companies: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute ``nb_customers`` per city for each day in ``changes``, with the baseline on a null ``ds``.

    Here ``companies`` is the table *after* applying ``changes``, which are rows of its change feed. Each change is
    counted on its own day and subtracted from the table's counts to derive the baseline, so no join is needed.
    ``n_gained`` is the daily net change in customers, and ``n_updated`` counts the companies whose ``updated_at``
    is set for the first time.
    """
    inflow = "struct(city, 1 AS n_gained, int(action = 'update' AND old_updated_at IS NULL) AS n_updated)"
    outflow = (
        "struct(old_city AS city, -int(action = 'update') AS n_gained, 0 AS n_updated)"
    )
    deltas = changes.selectExpr(
        "ds AS day", f"inline(array({inflow}, {outflow}))"
    ).selectExpr(
        "*",
        "inline(array(struct(day AS ds, 1 AS sign), struct(date(NULL) AS ds, -1 AS sign)))",
    )
    entries = deltas.selectExpr(
        "ds", "city", "sign * n_gained AS n_gained", "sign * n_updated AS n_updated"
    ).union(companies.selectExpr("NULL", "city", "1", "int(updated_at IS NOT NULL)"))
    counts = entries.groupBy("ds", city_key()).agg(
        *(F.sum(name).alias(name) for name in ("n_gained", "n_updated"))
    )
    return counts.withColumn(
        "nb_customers", F.sum("n_gained").over(history_window("city"))
    )
