"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

from pyspark.sql.functions import count, spark_partition_id

from citymart import queries, schemas
from citymart.operators import spatial
from citymart.operators.calendar import collect_distinct_days
from citymart.operators.merge import collapse_batches, merge_upsert
from citymart.operators.skew import lookup_join, salted_lookup_join
from citymart.plans.companies.states import (
    build_customer_ledger,
    build_ledger_from_changes,
)
from citymart.plans.mart.counts import build_city_mart
from citymart.plans.places.proximity import compute_catchments
from citymart.sources.archive import read_table, read_tables, table_path
from citymart.sources.export import ArchivedExport
from tests.support import configured, day, create_df, make_listing, get_executed_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


def extract_shuffle_keys(plan: str) -> list[str]:
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    ]


def test_mart_prunes_columns_and_never_shuffles_raw_rows_by_city_alone(spark, archives):
    plan = get_executed_plan(
        build_city_mart(
            *read_tables(spark, archives["sf0.001"], "listings", "companies")
        )
    )
    assert (
        re.findall(r"ReadSchema: (\S+)", plan) == ["struct<id:bigint,city:string>"] * 2
    )
    assert [keys.endswith(", id") for keys in extract_shuffle_keys(plan)] == [
        False,
        True,
        False,
        True,
    ]
    assert plan.count("partial_count(distinct") == 2


def test_country_and_date_filters_are_pushed_down_to_export_scan(spark, archives):
    export = ArchivedExport(table_path(archives["sf0.001"], "listing_exports"))
    with configured(spark, UNTRUNCATED_PLAN_CONF):
        pushed_filters = re.search(
            r"PushedFilters: \[.*",
            get_executed_plan(export.read(spark, [day(2), day(3)], "France")),
        )[0]
    assert "EqualTo(country,France)" in pushed_filters and "In(ds" in pushed_filters


def test_mart_read_prunes_date_partitions_and_pushes_down_city_filter(spark, warehouse):
    warehouse.monitoring.write_clustered(
        create_df(spark, schemas.MONITORING, [(day(n), "PAU", 1, 1) for n in (1, 2)]),
        [day(1), day(2)],
    )
    with configured(spark, UNTRUNCATED_PLAN_CONF):
        plan = get_executed_plan(
            warehouse.monitoring.read().filter("ds = '2024-01-02' AND city = 'PAU'")
        )
    assert (
        "ds=2024-01-02" in plan
        and "ds=2024-01-01" not in plan
        and "EqualTo(city,PAU)" in plan
    )


def test_upsert_and_ledger_do_not_shuffle_company_table(spark, archives, warehouse):
    table = warehouse.companies
    batches = read_table(spark, archives["sf0.001"], "company_batches")
    table.replace_snapshot(read_table(spark, archives["sf0.001"], "companies"), "start")
    with configured(spark, NO_BROADCAST_CONF):
        assert extract_shuffle_keys(
            get_executed_plan(
                merge_upsert(table.read(), collapse_batches(table.align(batches)))
            )
        ) == ["id"]
        assert (
            extract_shuffle_keys(
                get_executed_plan(
                    build_customer_ledger(table.read(), table.align(batches))
                )
            ).count("id")
            == 1
        )


def test_daily_job_ledger_scans_company_table_once(spark, archives, warehouse):
    table = warehouse.companies
    batches = read_table(spark, archives["sf0.001"], "company_batches")
    table.replace_snapshot(read_table(spark, archives["sf0.001"], "companies"), "start")
    table.merge(
        batches,
        dict.fromkeys(collect_distinct_days(batches, "created_at"), "file"),
        "merged",
    )
    with configured(spark, NO_BROADCAST_CONF | UNTRUNCATED_PLAN_CONF):
        plan = get_executed_plan(
            build_ledger_from_changes(table.read(), table.changes())
        )
    (join_to_base_scan,) = re.findall(
        r"Join.*?FileScan parquet \S+_base_\S+", plan, re.DOTALL
    )
    assert (
        plan.count("Join") == plan.count("_base_") == 1
        and "Exchange" not in join_to_base_scan
    )


def test_catchments_shuffle_listings_before_join_fan_out(spark, archives):
    keys = extract_shuffle_keys(
        get_executed_plan(queries.company_catchment(spark, archives["sf0.1"]))
    )
    assert "zip, host_id" in keys and [
        key for key in keys if "id" in key.split(", ")
    ] == ["id"]


def test_folded_mart_uses_no_python_udfs(spark, archives):
    assert "Python" not in get_executed_plan(
        queries.city_monitoring_folded(spark, archives["sf0.001"])
    )


def test_salted_lookup_join_distributes_hot_and_null_keys(spark):
    skewed_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    with configured(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_lookup_join(
            skewed_df,
            spark.range(5).selectExpr("id AS key", "id AS value"),
            ["key"],
            ["id"],
        )
        partition_counts = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), count("value"))
            .collect()
        )
    assert (
        max(size for _, size, _ in partition_counts) < 2000
        and sum(matches for *_, matches in partition_counts) == 3002
    )


def test_export_json_is_parsed_once_regardless_of_filters(spark, archives):
    optimized_plan = (
        queries.listing_export_violations(spark, archives["sf0.001"])
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert optimized_plan.toString().count("from_json(StructField(items") == 1


def test_top_hosts_applies_window_group_limit_before_shuffle(spark, archives):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(queries.city_top_hosts(spark, archives["sf0.001"])),
    )


def test_non_broadcast_lookup_join_splits_skewed_partition(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS padding"
    )
    joined_df = lookup_join(
        skewed_df, skewed_df.groupBy("key").agg(count("*").alias("n")), ["key"]
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, NO_BROADCAST_CONF | low_skew_thresholds):
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_located_mart_avoids_sorting_listings_and_aggregating_candidate_cities(
    spark, archives
):
    plan = get_executed_plan(
        queries.city_monitoring_located(spark, archives["sf0.001"])
    )
    assert (
        not re.search(r"Sort(Aggregate\(key=| )\[id#", plan)
        and "min(struct(distance_km" not in plan
    )


def test_catchment_partition_count_scales_with_listing_zip_pairs(spark, monkeypatch):
    monkeypatch.setattr(spatial, "TASK_PAIRS", 50)
    zip_codes = [f"6400{i}" for i in range(10)]
    companies = create_df(
        spark,
        schemas.COMPANIES,
        [{"id": i, "zip": code} for i, code in enumerate(zip_codes)],
    )
    postal_codes_df = create_df(
        spark,
        schemas.POSTAL_CODES,
        [(code, "Pau", "64", "R", 0.0, 43.0) for code in zip_codes],
    )
    listings = create_df(
        spark, schemas.LISTINGS, [make_listing(i, 0.0, 43.0) for i in range(100)]
    )
    catchments = compute_catchments(companies, postal_codes_df, listings)
    assert re.findall(
        r"hashpartitioning\(id#\w+, (\d+)\)", get_executed_plan(catchments)
    ) == ["20"]
    assert sorted(map(tuple, catchments.collect())) == [
        (code, 1, 100, 1) for code in zip_codes
    ]


def test_company_table_read_and_merge_do_not_broadcast_ids(spark, warehouse):
    table = warehouse.companies
    table.replace_snapshot(
        create_df(spark, schemas.COMPANIES, [(1, "a", "Pau", "64000", day(1), None)]),
        "start",
    )
    batch = create_df(
        spark,
        schemas.COMPANY_STAGING,
        [(key, "b", "Pau", "64000", day(2)) for key in (1, 2)],
    )
    version = table.merge(batch, {day(2): "file"}, "merged")
    merged_df = table.rows_of(batch, version)
    assert "Broadcast" not in get_executed_plan(table.read()) + get_executed_plan(
        merged_df
    )
    assert table.read().count() == merged_df.count() == 2
