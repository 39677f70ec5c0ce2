import pytest
from pyspark.sql.functions import col

from citymart import schemas
from citymart.operators.checks import (
    check_batch_date,
    check_parsable,
    check_required,
    check_unique,
)
from tests.support import multiset, day, create_df, rows

# Synthetic, deliberately invalid records as (batch day, id, created_at).
RECORDS = [
    (2, " 7", "2024-01-02"),
    (2, "+007", "2024-01-02 "),
    (3, "7", "2024-01-03"),
    (3, None, "2024-02-30"),
    (3, "", None),
    (3, "N/A", "2024-01-03"),
    (3, "na", "2024-01-03"),
    (3, str(2**63), "2024-01-03"),
    (3, str(2**63 - 1), "2024-01-02"),
]


@pytest.fixture
def records(spark):
    data = [
        (record_id, day(ds), key, None, None, None, created_at)
        for record_id, (ds, key, created_at) in enumerate(RECORDS)
    ]
    return create_df(spark, schemas.COMPANY_RECORDS, data)


def collect_violations(violations_df):
    return rows(violations_df, "record_id", "rule", "value")


def test_check_required(records):
    violations_df = check_required(records, schemas.COMPANY_STAGING)
    assert collect_violations(violations_df) == multiset(
        (3, "missing_id", None), (4, "missing_id", ""), (5, "missing_id", "N/A")
    )


def test_check_parsable(records):
    violations_df = check_parsable(
        records.filter("record_id != 1"), schemas.COMPANY_STAGING
    )
    assert collect_violations(violations_df) == multiset(
        (3, "invalid_created_at", "2024-02-30"),
        (6, "invalid_id", "na"),
        (7, "invalid_id", str(2**63)),
    )


def test_check_unique(records):
    violations_df = check_unique(records, "id", within=["ds"], row_id="record_id")
    assert collect_violations(violations_df) == multiset(
        (0, "duplicate_id", " 7"), (1, "duplicate_id", "+007")
    )


def test_check_batch_date(records):
    violations_df = check_batch_date(records, "created_at", col("ds"))
    assert collect_violations(violations_df) == multiset(
        *((i, "wrong_date", RECORDS[i][2]) for i in (1, 3, 4, 8))
    )
