"""Data quality checks on the loaded tables: column profiling and reconciliation with the mart's totals."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import DataType, DoubleType, StructType

from citymart.frames import create_local_df
from citymart.operators.skew import lookup_join
from citymart.plans.mart.counts import members
from citymart.scratch import materialize
from citymart.sources.archive import read_repartitioned, read_tables


def reconcile(listings: DataFrame, companies: DataFrame) -> DataFrame:
    """Reconcile each source's row and id counts with the sum of its column in the mart."""
    combined = members(listings, companies)
    presence_flags = (
        bool_or(col("side") == side).alias(side) for side in ("listings", "companies")
    )
    cities = materialize(
        combined.filter("city IS NOT NULL").groupBy("city").agg(*presence_flags)
    )
    is_matched = col("listings") & col("companies")
    id_city_counts = combined.groupBy("side", "id", "city").count()
    id_stats = (
        lookup_join(
            id_city_counts,
            cities.filter(is_matched).select("city", lit(True).alias("is_matched")),
            ["city"],
        )
        .groupBy("side", "id")
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_pairs"),
            bool_or(col("city").isNull()).alias("lacks_city"),
            bool_or("is_matched").alias("is_matched"),
        )
    )
    id_totals = id_stats.groupBy("side").agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_ids"),
        F.sum("n_pairs").alias("mart_total"),
        count_if(col("n_pairs") > 1).alias("n_multi_city_ids"),
        count_if("lacks_city").alias("n_null_city_ids"),
        count_if("is_matched").alias("n_matched_ids"),
    )
    # A global aggregate returns a row even for empty input, so both sources always appear.
    side_structs = [
        struct(
            lit(side).alias("side"),
            count_if(side).alias("n_cities"),
            count_if(col(side) & ~is_matched).alias("n_unmatched_cities"),
        )
        for side in ("listings", "companies")
    ]
    city_totals = cities.agg(array(*side_structs).alias("sides")).select(
        inline("sides")
    )
    columns = [
        *id_totals.columns[:-1],
        "n_cities",
        "n_unmatched_cities",
        "n_matched_ids",
    ]
    return city_totals.join(id_totals, "side", "left").fillna(0).select(columns)


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute each column's row, null, blank and exact distinct counts, and its most frequent value's count.

    Each table is scanned once and unpivoted into (column, value) rows, which are pre-aggregated before the shuffle.
    """
    leaf_fields = [
        (table, path, data_type)
        for table, df in tables.items()
        for path, data_type in _get_leaf_fields(df.schema)
    ]

    def unpivot_table(table: str) -> DataFrame:
        structs = [
            f"struct({leaf_id} AS leaf, {_canonical_string_sql(path, data_type)} AS value)"
            for leaf_id, (source_table, path, data_type) in enumerate(leaf_fields)
            if source_table == table
        ]
        return tables[table].selectExpr(f"inline(array({', '.join(structs)}))")

    column_stats = (
        reduce(DataFrame.union, map(unpivot_table, tables))
        .groupBy("leaf", "value")
        .agg(count("*").alias("copies"))
        .groupBy("leaf")
        .agg(
            expr("sum(copies) AS n_rows"),
            expr("sum(copies) FILTER (WHERE value IS NULL) AS n_null"),
            expr("sum(copies) FILTER (WHERE trim(value) = '') AS n_blank"),
            expr("count(value) AS n_distinct"),
            expr("max(copies) FILTER (WHERE value IS NOT NULL) AS top_count"),
        )
    )
    metadata_rows = [
        {"leaf": leaf_id, "table_name": table, "column_name": path}
        for leaf_id, (table, path, _) in enumerate(leaf_fields)
    ]
    column_metadata = create_local_df(
        column_stats.sparkSession,
        "leaf int, table_name string, column_name string",
        metadata_rows,
    )
    return column_metadata.join(column_stats, "leaf", "left").drop("leaf").fillna(0)


def monitoring_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why mart totals differ from the source tables: multi-city ids, null-city ids and unmatched cities."""
    return reconcile(*read_tables(spark, data_dir, "listings", "companies"))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the listings and companies tables."""
    return profile_tables(
        {
            name: read_repartitioned(spark, data_dir, name)
            for name in ("listings", "companies")
        }
    )


def _get_leaf_fields(
    schema: StructType, prefix: str = ""
) -> list[tuple[str, DataType]]:
    leaf_fields = []
    for field in schema:
        if isinstance(field.dataType, StructType):
            leaf_fields += _get_leaf_fields(field.dataType, f"{prefix}{field.name}.")
        else:
            leaf_fields.append((prefix + field.name, field.dataType))
    return leaf_fields


def _canonical_string_sql(path: str, data_type: DataType) -> str:
    """Return SQL that casts a column to string while preserving equality. Adding zero normalizes -0.0 to 0.0."""
    return f"string({path} + 0D)" if data_type == DoubleType() else f"string({path})"
