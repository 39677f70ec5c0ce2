"""Upserts into a table with one row per key and ``created_at`` and ``updated_at`` audit columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

_AUDIT_COLUMNS = ("created_at", "updated_at")


def merge_upsert(target: DataFrame, source: DataFrame, key: str = "id") -> DataFrame:
    """Upsert ``source``, which must have at most one row per key, into ``target``. No rows are deleted.

    Matched rows take the source's values, including nulls, keep their ``created_at`` and get the
    source's date as ``updated_at``, even if nothing changed. Unmatched source rows are inserted as is.
    The source is a single batch, or several combined by :func:`collapse_batches`.
    """
    in_target = f"old.{key} IS NOT NULL"
    in_source = f"new.{key} IS NOT NULL"
    joined = target.alias("old").join(
        _ensure_updated_at(source).alias("new"), expr(f"old.{key} = new.{key}"), "full"
    )
    return joined.selectExpr(
        f"coalesce(old.{key}, new.{key}) AS {key}",
        *(
            f"if({in_source}, new.{name}, old.{name}) AS {name}"
            for name in _value_columns(target, key)
        ),
        f"if({in_target}, old.created_at, new.created_at) AS created_at",
        f"""CASE WHEN {in_target} AND {in_source} THEN coalesce(new.updated_at, new.created_at)
                 ELSE coalesce(new.updated_at, old.updated_at) END AS updated_at""",
    )


def collapse_batches(batches: DataFrame, key: str = "id") -> DataFrame:
    """Reduce dated batches to one row per key, as if they were upserted into an empty table in date order.

    Merging the result once is equivalent to merging the batches one by one, so months of batches cost a
    single rewrite of the target. The operation is idempotent, commutative and associative, so the input
    may include duplicate batches and earlier results of this function.
    """
    value_columns = _value_columns(batches, key)
    version = struct(
        expr("coalesce(updated_at, created_at) AS sent_on"), *value_columns
    )
    grouped = _ensure_updated_at(batches).groupBy(key)
    return grouped.agg(
        F.min("created_at").alias("created_at"), F.max(version).alias("last")
    ).selectExpr(
        key,
        *(f"last.{name}" for name in value_columns),
        "created_at",
        "nullif(last.sent_on, created_at) AS updated_at",
    )


def upsert_rows(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing whole rows that match on ``keys``. Key comparison is null-safe."""
    join_condition = expr(" AND ".join(f"old.{key} <=> new.{key}" for key in keys))
    return (
        target.alias("old")
        .join(source.alias("new"), join_condition, "anti")
        .unionByName(source)
    )


def _value_columns(df: DataFrame, key: str) -> list[str]:
    return [name for name in df.columns if name not in (key, *_AUDIT_COLUMNS)]


def _ensure_updated_at(df: DataFrame) -> DataFrame:
    return (
        df
        if "updated_at" in df.columns
        else df.selectExpr("*", "date(NULL) AS updated_at")
    )
