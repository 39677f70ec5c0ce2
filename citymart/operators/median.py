"""Exact per-group median of integers, without sorting a whole group in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from citymart.scratch import materialize

# Each pass resolves this many bits of the middle values, so a window partition has at most 2^16 rows.
BITS_PER_PASS = 16


def exact_median(
    df: DataFrame, key: str, value: str, bits_per_pass: int = BITS_PER_PASS
) -> DataFrame:
    """Return the ``median`` of the non-null values per ``key``, averaging the middle two for an even count.

    Finds the two middle values by radix selection, most significant bits first: each pass counts the values per
    bucket, and only the bucket containing the target rank is refined in the next. Small values need one pass.
    """
    non_null = df.select(col(key).alias("key"), col(value).alias("value")).filter(
        "value IS NOT NULL"
    )
    histogram = materialize(non_null.groupBy("key", "value").agg(count("*").alias("n")))
    max_magnitude = (
        histogram.agg(F.max(expr("greatest(value, ~value)"))).first()[0] or 0
    )
    # The shifts cover one extra bit for the sign.
    shifts = range(
        max_magnitude.bit_length() // bits_per_pass * bits_per_pass, -1, -bits_per_pass
    )

    totals = histogram.groupBy("key").agg(F.sum("n").alias("total"))
    middle_ranks = "stack(2, 'lower', (total + 1) div 2, 'upper', total div 2 + 1) AS (middle, rank)"
    targets = totals.selectExpr("key", middle_ranks, "0L AS prefix")
    for shift in shifts:
        prefix = (
            "0L"
            if shift == shifts[0]
            else f"shiftright(value, {shift + bits_per_pass})"
        )
        buckets = histogram.selectExpr(
            "key", f"{prefix} AS prefix", f"shiftright(value, {shift}) AS part", "n"
        )
        targets = _narrow_prefixes(
            targets, buckets.groupBy("key", "prefix", "part").agg(F.sum("n").alias("n"))
        )
    return targets.groupBy(col("key").alias(key)).agg(avg("prefix").alias("median"))


def _narrow_prefixes(targets: DataFrame, buckets: DataFrame) -> DataFrame:
    """Extend each target's ``prefix`` to the bucket (``part``) containing its ``rank``, and re-rank within it."""
    condition = expr("t.key <=> r.key AND t.prefix = r.prefix")
    candidates = (
        targets.alias("t")
        .join(buckets.alias("r"), condition)
        .select("t.key", "middle", "rank", "part", "n")
    )
    cumulative_count = F.sum("n").over(
        Window.partitionBy("key", "middle").orderBy("part")
    )
    return (
        candidates.withColumn("up_to", cumulative_count)
        .filter("rank > up_to - n AND rank <= up_to")
        .selectExpr("key", "middle", "rank - (up_to - n) AS rank", "part AS prefix")
    )
