from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from citymart import schemas
from citymart.scratch import materialize, get_checkpoint_dir
from citymart.settings import Settings
from citymart.sinks.warehouse import Warehouse
from tests.support import multiset, configured, day, create_df, rows

COUNTS_SCHEMA = "city string, nb_listings long, nb_customers long"


def make_company(company_id: int, city: str = "Nice") -> tuple:
    return company_id, "a", city, "06000", day(1), None


def reopen_with_empty_catalog(warehouse: Warehouse, **overrides) -> Warehouse:
    """Simulate a restart with an empty catalog. The tables are external, so dropping them keeps their data files."""
    warehouse.ensure_tables()
    for namespace in (
        warehouse.settings.raw_namespace,
        warehouse.settings.mart_namespace,
    ):
        for object_type in ("VIEW", "TABLE"):
            for _, name, is_temporary in warehouse.spark.sql(
                f"SHOW {object_type}S IN {namespace}"
            ).collect():
                if not is_temporary:
                    warehouse.spark.sql(f"DROP {object_type} {namespace}.{name}")
    return Warehouse(warehouse.spark, replace(warehouse.settings, **overrides))


def test_creates_empty_tables_with_declared_schemas_and_configured_names(
    spark, new_warehouse
):
    warehouse = new_warehouse(table_names={"companies": "customers"})
    assert f"{warehouse.settings.raw_namespace}.customers" in warehouse.ensure_tables()
    for table, schema in (
        (warehouse.companies, schemas.COMPANIES),
        (warehouse.monitoring, schemas.MONITORING),
    ):
        assert table.read().schema.simpleString() == schema.simpleString()
        assert spark.sql(f"SELECT * FROM {table.name}").isEmpty()


def test_reopening_with_empty_catalog_recovers_rows_and_bucket_count(spark, warehouse):
    warehouse.companies.replace_snapshot(
        create_df(spark, schemas.COMPANIES, [make_company(1), make_company(2)]), "first"
    )
    warehouse.monitoring.overwrite_partition(
        create_df(spark, COUNTS_SCHEMA, [("NICE", 1, 2)]), day(2)
    )
    reopened = reopen_with_empty_catalog(warehouse, buckets=7)
    assert reopened.companies.buckets == 2
    assert rows(reopened.companies.read().filter("id = 2")) == multiset(make_company(2))
    assert rows(reopened.monitoring.read()) == multiset((day(2), "NICE", 1, 2))


def test_snapshot_supports_self_overwrite_and_survives_failed_write(spark, warehouse):
    table = warehouse.companies
    table.replace_snapshot(
        create_df(spark, schemas.COMPANIES, [make_company(1), make_company(2)]), "first"
    )
    table.replace_snapshot(table.read().withColumn("city", lit("Pau")), "second")
    failing_df = table.read().withColumn(
        "city", expr("if(id = 2, raise_error('lost'), 'Sète')")
    )
    with pytest.raises(PySparkException):
        table.replace_snapshot(failing_df, "broken", bucket_aligned=True)
    assert rows(table.read()) == multiset(
        make_company(1, "Pau"), make_company(2, "Pau")
    )

    table = reopen_with_empty_catalog(warehouse).companies
    assert rows(table.read()) == multiset(
        make_company(1, "Pau"), make_company(2, "Pau")
    )
    table.replace_snapshot(table.read().filter("id = 1"), "third")
    labels = [
        table.commits.version(version_number).label
        for version_number in range(table.current().number + 1)
    ]
    assert labels == ["empty", "first", "second", "third"]
    assert rows(table.read()) == multiset(make_company(1, "Pau"))


def test_overwrite_replaces_only_target_partition_even_with_empty_input(
    spark, warehouse
):
    mart = warehouse.monitoring
    mart.write_clustered(
        create_df(
            spark, schemas.MONITORING, [(day(n), "OLD", n, n) for n in (1, 2, 3)]
        ),
        [day(1), day(2), day(3)],
    )
    untouched_files = sorted(Path(mart.location).glob("*/ds=2024-01-01/*"))
    mart.overwrite_partition(
        create_df(spark, COUNTS_SCHEMA, [("NEW", 5, None)]), day(2)
    )
    mart.overwrite_partition(create_df(spark, COUNTS_SCHEMA, []), day(3))
    assert rows(mart.read()) == multiset(
        (day(1), "OLD", 1, 1), (day(2), "NEW", 5, None)
    )
    assert (
        sorted(Path(mart.location).glob("*/ds=2024-01-01/*")) == untouched_files != []
    )


def test_failed_overwrite_preserves_existing_partition(spark, warehouse):
    table = warehouse.daily_table("totals", "ds date, total long")
    table.overwrite_partition(create_df(spark, "total long", [(1,)]), day(2))
    with pytest.raises(PySparkException):
        table.overwrite_partition(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS total"),
            day(2),
        )
    assert rows(table.read()) == multiset((day(2), 1))


def test_partition_files_have_sorted_non_overlapping_city_ranges(spark, warehouse):
    counts_df = spark.range(400).selectExpr(
        "md5(string(id)) AS city", "id AS nb_listings", "id AS nb_customers"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        warehouse.monitoring.overwrite_partition(counts_df, day(2))
    files = Path(warehouse.monitoring.location).glob("*/ds=2024-01-02/*.parquet")
    cities_per_file = sorted(pq.read_table(path)["city"].to_pylist() for path in files)
    cities = [city for file_cities in cities_per_file for city in file_cities]
    assert len(cities_per_file) > 1 and len(cities) == 400 and cities == sorted(cities)


def test_settings_reject_invalid_table_identifiers():
    with pytest.raises(ValueError):
        Settings("somewhere", table_names={"companies": "a; DROP TABLE b"})


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in path


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
