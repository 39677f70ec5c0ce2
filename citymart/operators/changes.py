"""Change data capture for merges: one change row per batch and id, with the row's before and after images.

The table has an ``id``, any value columns, ``created_at`` and ``updated_at``. Batches are ordered by their day
``ds``, then by ``merged_in`` within a day. Since change rows hold both images, they are enough to roll a copy of
the table forward, to roll it back, and to insert a late-arriving batch before later ones.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    first,
    lag,
    last,
    row_number,
    struct,
)

# Columns that identify a change row.
CHANGE_KEY = ("ds", "merged_in", "id")
# The other two actions, restore and delete, revert an earlier change row.
IS_MERGE = "action IN ('insert', 'update')"


def compute_merge_changes(target: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the change rows for applying each of ``batches`` to ``target`` in order with :func:`merge_upsert`.

    Batch rows carry the batch day in ``created_at`` and its ``merged_in``. Ids are unique within a batch, so each
    id's window has at most one row per batch. ``target`` only needs the rows for the ids in ``batches``.
    """
    value_cols = [
        name
        for name in target.columns
        if name not in ("id", "created_at", "updated_at")
    ]
    window = Window.partitionBy("id").orderBy("ds", "merged_in")
    source = batches.withColumnRenamed("created_at", "ds").withColumns(
        {
            "turn": row_number().over(window),
            "first_ds": first("ds").over(window),
            "earlier": lag(struct("ds", *value_cols)).over(window),
        }
    )
    joined = source.join(
        target.select("id", struct(*target.columns).alias("stored")), "id", "left"
    )
    is_insert = "stored IS NULL AND turn = 1"
    return joined.selectExpr(
        *CHANGE_KEY,
        f"if({is_insert}, 'insert', 'update') AS action",
        *(
            f"if(turn = 1, stored.{name}, earlier.{name}) AS old_{name}"
            for name in value_cols
        ),
        "CASE WHEN turn = 1 THEN stored.updated_at WHEN turn > 2 OR stored IS NOT NULL THEN earlier.ds END"
        " AS old_updated_at",
        *value_cols,
        "if(stored IS NULL, first_ds, stored.created_at) AS created_at",
        f"if({is_insert}, NULL, ds) AS updated_at",
    )


def revise_changes(
    target: DataFrame,
    changes: DataFrame,
    batches: DataFrame,
    withdrawn: Collection[tuple[date, int]] = (),
) -> DataFrame:
    """Return change rows that insert ``batches`` into the history of ``target`` and revert ``withdrawn`` batches.

    Withdrawn batches are identified by ``(ds, merged_in)``. ``changes`` must hold all change rows since the earliest
    new or withdrawn batch's day. Only the affected ids are rolled back, and their later changes are replayed against
    the revised state. ``target`` only needs the rows for the ids in ``batches``.
    """
    predicates = (
        f"(ds = DATE '{ds}' AND merged_in = {merged_in})" for ds, merged_in in withdrawn
    )
    is_withdrawn = expr(" OR ".join(["false", *predicates]))
    # A new batch sorts after existing batches of the same day, so replay starts on the next day.
    affected = batches.select("id", date_add("created_at", 1).alias("ds")).union(
        changes.filter(is_withdrawn).select("id", "ds")
    )
    later_changes = changes.join(
        affected.groupBy("id").agg(F.min("ds").alias("since")), "id"
    ).filter("ds >= since")
    rolled_back = revert_changes(target, later_changes)
    replayed = compute_merge_changes(
        rolled_back,
        batches.unionByName(_changes_to_batches(later_changes.filter(~is_withdrawn))),
    )
    return (
        replayed.unionByName(
            _build_compensating_changes(
                changes.filter(is_withdrawn), rolled_back, replayed
            )
        )
        if withdrawn
        else replayed
    )


def revert_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Roll ``table`` back to its state before ``changes``, which must be the most recent changes for their ids."""
    return table.join(changes, "id", "anti").unionByName(_get_before_images(changes))


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` to ``table`` idempotently. Each change row must include the ``version`` that published it."""
    return table.sparkSession.sql(
        apply_changes_sql("{table}", "{changes}", table.columns),
        table=table,
        changes=changes,
    )


def apply_changes_sql(table: str, changes: str, columns: Sequence[str]) -> str:
    """Return the SQL for :func:`apply_changes`, for use in a view.

    Uses a shuffle hash join, because broadcasting the changed ids would send them through the driver on every read.
    """
    column_list = ", ".join(columns)
    return f"""
        SELECT /*+ SHUFFLE_HASH(changed) */ {column_list} FROM {table} ANTI JOIN {changes} AS changed USING (id)
        UNION ALL
        SELECT {", ".join(name if name == "id" else f"last.{name}" for name in columns)}
        FROM (SELECT id, max(struct(version, ds, merged_in, action, {column_list})) AS last FROM {changes} GROUP BY id)
        WHERE last.action != 'delete'"""


def _value_columns(changes: DataFrame) -> list[str]:
    return [
        name
        for name in changes.columns
        if f"old_{name}" in changes.columns and name != "updated_at"
    ]


def _changes_to_batches(changes: DataFrame) -> DataFrame:
    return changes.select(
        "id", *_value_columns(changes), col("ds").alias("created_at"), "merged_in"
    )


def _build_compensating_changes(
    withdrawn: DataFrame, rolled_back: DataFrame, replayed: DataFrame
) -> DataFrame:
    """Turn each withdrawn row into a ``restore`` of its id's revised state at that point, or a ``delete`` if none."""
    value_cols = _value_columns(withdrawn)
    row_struct = struct(*value_cols, "created_at", "updated_at")
    states = replayed.select(*CHANGE_KEY, row_struct.alias("state")).unionByName(
        rolled_back.select("id", row_struct.alias("state")), True
    )
    history = withdrawn.select(*CHANGE_KEY, row_struct.alias("undone")).unionByName(
        states, True
    )
    latest_state = last("state", ignorenulls=True).over(
        Window.partitionBy("id").orderBy("ds", "merged_in")
    )
    return (
        history.withColumn("state", latest_state)
        .filter("undone IS NOT NULL")
        .selectExpr(
            *CHANGE_KEY,
            "if(state IS NULL, 'delete', 'restore') AS action",
            *(f"undone.{name} AS old_{name}" for name in (*value_cols, "updated_at")),
            "state.*",
        )
    )


def _get_before_images(changes: DataFrame) -> DataFrame:
    """Return each id's row as it was before its first change, omitting ids whose first change is an insert."""
    old_cols = [
        col(f"old_{name}").alias(name)
        for name in (*_value_columns(changes), "updated_at")
    ]
    first_change = F.min(
        struct(
            "ds",
            "merged_in",
            "action",
            struct(*old_cols[:-1], "created_at", old_cols[-1]).alias("row"),
        )
    )
    return (
        changes.groupBy("id")
        .agg(first_change.alias("first"))
        .filter("first.action = 'update'")
        .select("id", "first.row.*")
    )
