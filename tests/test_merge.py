from random import Random

from citymart import schemas
from citymart.jobs.companies import apply_corrections, merge_batches
from citymart.jobs.quarantine import (
    validate_uploads,
    merge_valid_records,
    unpack_uploads,
)
from citymart.operators.merge import collapse_batches, merge_upsert
from citymart.plans.companies.merges import compute_rollback_corrections
from tests.support import HEADER, multiset, day, create_df, rows


def reference_merge(companies: list[tuple], batches: list[tuple]) -> list[tuple]:
    table = {row[0]: row for row in companies}
    for key, *attributes, ds in sorted(batches, key=lambda row: row[-1]):
        table[key] = (
            (key, *attributes, table[key][4], ds)
            if key in table
            else (key, *attributes, ds, None)
        )
    return list(table.values())


def generate_random_tables() -> tuple[list[tuple], list[tuple]]:
    rng = Random(3)

    def sample_attributes() -> list:
        return rng.choices([None, "", "x", "y"], k=3)

    companies = [
        (
            key,
            *sample_attributes(),
            day(rng.choice([1, 20])),
            rng.choice([None, day(25)]),
        )
        for key in range(20)
    ]
    batches = [
        (key, *sample_attributes(), day(n))
        for n in range(2, 8)
        for key in rng.sample(range(10, 50), 12)
    ]
    return companies, batches


def test_upsert_updates_matches_inserts_new_rows_and_keeps_unmatched_rows(spark):
    target = create_df(
        spark,
        schemas.COMPANIES,
        [(key, "old", "Pau", "1", day(1), day(2)) for key in (1, 2)],
    )
    source = create_df(
        spark,
        schemas.COMPANY_STAGING,
        [(key, "new", None, "2", day(3)) for key in (2, 3)],
    )
    assert rows(merge_upsert(target, source)) == multiset(
        (1, "old", "Pau", "1", day(1), day(2)),
        (2, "new", None, "2", day(1), day(3)),
        (3, "new", None, "2", day(3), None),
    )


def test_replayed_or_older_batch_overwrites_existing_row(spark):
    newer_batch, older_batch = (
        create_df(spark, schemas.COMPANY_STAGING, [(1, "a", city, "1", day(n))])
        for city, n in (("Pau", 5), ("Sète", 3))
    )
    merged_df = merge_upsert(create_df(spark, schemas.COMPANIES, []), newer_batch)
    assert rows(merge_upsert(merged_df, newer_batch)) == multiset(
        (1, "a", "Pau", "1", day(5), day(5))
    )
    assert rows(merge_upsert(merged_df, older_batch)) == multiset(
        (1, "a", "Sète", "1", day(5), day(3))
    )


def test_merging_collapsed_batches_matches_sequential_merges(spark):
    companies, batches = generate_random_tables()
    target = create_df(spark, schemas.COMPANIES, companies)
    source = create_df(spark, schemas.COMPANY_STAGING, batches)
    earlier_df = source.filter("day(created_at) < 5")
    later_df = source.filter("day(created_at) >= 5")
    expected = multiset(*reference_merge(companies, batches))
    assert rows(merge_upsert(target, collapse_batches(source))) == expected
    assert (
        rows(
            merge_upsert(
                merge_upsert(target, collapse_batches(earlier_df)),
                collapse_batches(later_df),
            )
        )
        == expected
    )
    recollapsed_df = collapse_batches(
        collapse_batches(later_df).unionByName(source, allowMissingColumns=True)
    )
    assert rows(merge_upsert(target, recollapsed_df)) == expected


def test_corrections_roll_back_batch(spark, warehouse):
    companies, batches = generate_random_tables()
    initial_df = create_df(spark, schemas.COMPANIES, companies)
    batches_df = create_df(spark, schemas.COMPANY_STAGING, batches)
    warehouse.companies.replace_snapshot(initial_df, "start")
    merge_batches(warehouse, batches_df)
    apply_corrections(
        warehouse,
        compute_rollback_corrections(
            warehouse.companies.read(), initial_df, batches_df, day(4)
        ),
    )
    assert rows(warehouse.companies.read()) == multiset(
        *reference_merge(companies, [row for row in batches if row[-1] != day(4)])
    )


def test_merges_valid_records_and_quarantines_invalid_records_unchanged(
    spark, warehouse
):
    raw_values = [
        ("1", "2024-01-02"),
        (" 2", "2024-01-02"),
        ("02", "2024-01-02"),
        ("x", "2024-01-02"),
        ("3", None),
    ]
    records = [
        (index, day(2), key, "NA", "Pau", "NA", raw_date)
        for index, (key, raw_date) in enumerate(raw_values)
    ]
    counts = merge_valid_records(
        warehouse, create_df(spark, schemas.COMPANY_RECORDS, records)
    )
    assert rows(counts) == multiset((day(2), 5, 4, 1, 0))
    assert rows(warehouse.companies.read()) == multiset(
        (1, None, "Pau", "NA", day(2), None)
    )
    reasons = ["duplicate_id", "duplicate_id", "invalid_id", "wrong_date"]
    quarantine = spark.table(f"{warehouse.settings.mart_namespace}.company_quarantine")
    assert rows(quarantine, *schemas.COMPANY_RECORDS.names, "reason") == multiset(
        *((*record, reason) for record, reason in zip(records[1:], reasons))
    )


def test_rejected_and_unreadable_uploads_are_quarantined_once_and_retained(
    spark, warehouse
):
    uploads = [
        (1, "2024-01-02.csv", HEADER),
        (2, "2024-01-02.csv", f'{HEADER}\n"'),
        (3, "notes.csv", f"{HEADER}\n1"),
    ]
    for batch in (uploads[:2], uploads[1:], uploads[2:]):
        validate_uploads(warehouse, create_df(spark, schemas.COMPANY_UPLOADS, batch))
        unpack_uploads(warehouse, create_df(spark, schemas.COMPANY_UPLOADS, batch))
    namespace = warehouse.settings.mart_namespace
    assert rows(spark.table(f"{namespace}.rejected_uploads")) == multiset(
        (*uploads[1], "malformed"), (*uploads[2], "bad_name")
    )
    assert rows(spark.table(f"{namespace}.unreadable_uploads")) == multiset(
        (2, "2024-01-02.csv", "malformed")
    )
