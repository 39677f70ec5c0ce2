"""Helpers for building small inputs and comparing results."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citymart.sources.archive import TABLE_SCHEMAS, table_path

HEADER = "id,address,city,zip,created_at"


def day(number: int) -> date:
    return date(2024, 1, number)


def create_arrow_table(schema: StructType, records: list) -> pa.Table:
    """Create an Arrow table from tuples in schema order or from dicts, where missing columns become null."""
    row_dicts = [
        (
            record
            if isinstance(record, dict)
            else dict(zip(schema.names, record, strict=True))
        )
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema.toNullable()))


def create_df(
    spark: SparkSession, schema: StructType | str, records: list
) -> DataFrame:
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def write_archive(data_dir: Path, tables: dict[str, list]) -> str:
    """Write all archive tables to ``data_dir`` and return its path. Tables not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def write_company_file(
    inbox: Path, number: int, *records: str, header: str = HEADER
) -> None:
    """Write the company CSV for the given day of January 2024, replacing ``{ds}`` with that date."""
    text = "".join(f"{line}\n" for line in (header, *records)).replace(
        "{ds}", str(day(number))
    )
    (inbox / f"{day(number)}.csv").write_text(text, encoding="utf-8", newline="")


def make_listing_line(listing_id: int, city: str | None = "Paris", **fields) -> str:
    return json.dumps({"id": listing_id, "host_id": 1, "city": city, **fields})


def make_listing(
    listing_id: int, lon: float | None = None, lat: float | None = None, **fields
) -> dict:
    return {
        "id": listing_id,
        "host_id": 1,
        "coordinates": {"lon": lon, "lat": lat},
        **fields,
    }


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def multiset(*records: tuple) -> Counter:
    return Counter(records)


def haversine_km(lon_a: float, lat_a: float, lon_b: float, lat_b: float) -> float:
    lon_a, lat_a, lon_b, lat_b = map(math.radians, (lon_a, lat_a, lon_b, lat_b))
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match the DuckDB result, ignoring row order and with 1e-9 tolerance for doubles."""
    relation = connect(data_dir).sql(sql)
    assert df.columns == relation.columns
    actual, expected = (
        sorted(map(tuple, result), key=_sort_key)
        for result in (df.collect(), relation.fetchall())
    )
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(_values_match, *pair))
    ]
    assert (
        len(actual) == len(expected) and not mismatches
    ), f"{len(actual)} rows for {len(expected)}; {mismatches[:3]}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _sort_key(row: tuple) -> tuple:
    return tuple(
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    )


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(expected)
        )
    return found == expected and type(found) is type(expected)
