"""Skew-resistant joins that stay parallel when a hot key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode,
    expr,
    when,
    xxhash64,
)

# Each salt maps to one bit of a 64-bit mask.
SALT_BUCKETS = 64


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast. Use it when both sides grow with the data.

    Spark estimates a side's size from its compressed bytes and ignores the rows added by ``explode``, so
    broadcasting a side estimated at a few megabytes can exhaust the driver's heap.
    """
    return df.hint("merge")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large ``df`` to a ``lookup_df`` that has few rows per key.

    Spark broadcasts the lookup table if it is small enough, unless :func:`hint_shuffle_join` was applied.
    Otherwise, adaptive query execution (AQE) splits skewed partitions, but only if both sides come directly
    from a shuffle, which an aggregated table does not. Adding the hash of the keys to the join keys forces
    that shuffle. Rows with a null key never match, so they are distributed by a hash of all their columns.
    """
    key_hash = xxhash64(*keys)
    has_null_key = array_contains(array(*(col(key).isNull() for key in keys)), True)
    hashed = df.withColumn(
        "_route", when(has_null_key, xxhash64(*df.columns)).otherwise(key_hash)
    )
    return hashed.join(
        lookup_df.withColumn("_route", key_hash), [*keys, "_route"], how
    ).drop("_route")


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Salted variant of :func:`lookup_join` for a lookup table that grows with the data.

    Hot keys are split regardless of the query plan. ``df`` is read twice. Each lookup row is replicated only to
    the salts that its key has in ``df``.
    """
    salted = df.withColumn("_salt", salt_bucket(salt_by))
    masks = salted.groupBy(*keys).agg(salt_mask("_salt").alias("_salts"))
    replicated = (
        masks.join(hint_shuffle_join(lookup_df), list(keys))
        .withColumn("_salt", explode_salt_mask("_salts"))
        .drop("_salts")
    )
    return salted.join(hint_shuffle_join(replicated), [*keys, "_salt"], how).drop(
        "_salt"
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    aggregates: dict[str, Column],
    having: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without shuffling a whole group to one task.

    Rows are salted by ``salt_by``. A group's aggregates are replicated only to the salts that the group
    uses, so a small group costs one row and a hot one is spread across many tasks. Groups that fail the
    SQL condition ``having`` or have a null key get no aggregates.
    """
    salted = df.withColumn("_salt", salt_bucket(salt_by))
    groups = salted.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        salt_mask("_salt").alias("_salts"),
    )
    if having is not None:
        groups = groups.filter(having)
    replicated = groups.select(
        *keys, *aggregates, explode_salt_mask("_salts").alias("_salt")
    )
    return salted.join(hint_shuffle_join(replicated), [*keys, "_salt"], how).drop(
        "_salt"
    )


def salt_bucket(salt_by: Sequence[str]) -> Column:
    return expr(f"pmod(hash({', '.join(salt_by)}), {SALT_BUCKETS})")


def salt_mask(salt_column: str) -> Column:
    """Aggregate the salts that a group uses into a bitmask."""
    return expr(f"bit_or(shiftleft(1L, {salt_column}))")


def explode_salt_mask(mask_column: str) -> Column:
    """Explode a :func:`salt_mask` into one row per salt, with a fast path for the common single-bit mask."""
    return explode(
        expr(
            f"""if(bit_count({mask_column}) = 1 AND {mask_column} > 0,
                   array(cast(bit_count({mask_column} - 1) AS int)),
                   filter(sequence(0, {SALT_BUCKETS - 1}), salt -> getbit({mask_column}, salt) = 1))"""
        )
    )
