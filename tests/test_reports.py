"""Test the reports on small inputs against hand-computed results, covering ties, nulls and boundary values."""

from datetime import datetime

import pytest

from citymart import queries
from tests.support import day, make_listing, rows, write_archive


def make_company(
    company_id: int,
    city: str | None = None,
    zip_code: str | None = None,
    address="a",
    created=day(1),
    updated=None,
):
    return company_id, address, city, zip_code, created, updated


def make_batch_row(
    company_id: int, day_number: int, city: str | None, address: str = "a"
) -> tuple:
    return company_id, address, city, None, day(day_number)


def make_snapshot_rows(day_number: int, *ids: int, **fields) -> list[dict]:
    return [
        {"id": listing_id, "host_id": 1, "ds": day(day_number), **fields}
        for listing_id in ids
    ]


def make_zip_code_row(
    zip_code: str,
    city: str,
    department: str | None = "D",
    region: str = "R",
    lon=None,
    lat=None,
) -> tuple:
    return zip_code, city, department, region, lon, lat


CITY_TABLES = {
    "listings": [
        make_listing(1, city="Pau"),
        make_listing(1, city="PAU"),
        make_listing(2, city="pau", host_id=2),
        make_listing(2, city="Nice"),
        make_listing(3, city="Évry"),
        make_listing(4, city="EVRY "),
        make_listing(5),
        make_listing(6, city="Nice", host_id=3),
    ],
    "companies": [
        make_company(1, "Pau"),
        make_company(2, "Pau"),
        make_company(3),
        make_company(4, "-"),
        make_company(5, "evry"),
    ],
}
ZIP_TABLES = {
    "listings": [
        make_listing(1, city="Bourg"),
        make_listing(1, city="Ris"),
        make_listing(2),
    ],
    "companies": [
        make_company(1, None, "1 000"),
        make_company(2, " ", "91000"),
        make_company(3, "bourg ", "01000"),
        make_company(4, "Pau", "91000"),
        make_company(5, "", "99999"),
        make_company(6, "Pau", "123"),
        make_company(7, None, " "),
    ],
    "postal_codes": [
        make_zip_code_row("01000", "Bourg", "Ain"),
        make_zip_code_row("01000", "Bourg", "Ain"),
        make_zip_code_row("91000", "Ris", "Essonne"),
        make_zip_code_row("91000", "Evry", None),
    ],
}
BATCH_TABLES = {
    "companies": [make_company(1, "Pau", created=day(20), updated=day(25))],
    "company_batches": [
        make_batch_row(1, 2, "pau"),
        make_batch_row(2, 2, "Pau"),
        make_batch_row(1, 3, None),
        make_batch_row(2, 3, "Pau"),
        make_batch_row(1, 5, "Pau"),
    ],
    "company_files": [
        ("2024-01-02.csv", datetime(2024, 1, 9), "id"),
        ("2024-01-03.csv", datetime(2024, 1, 4), "id"),
        ("2024-01-05.CSV", datetime(2024, 1, 6), "id"),
    ],
}
SNAPSHOT_TABLES = {
    "listing_snapshots": [
        *make_snapshot_rows(1, 1, 1, 2),
        *make_snapshot_rows(4, 1, number_of_reviews=5),
        *make_snapshot_rows(4, 3),
        *make_snapshot_rows(9, 1),
        *make_snapshot_rows(9, 1, name="new"),
        *make_snapshot_rows(9, 2),
    ]
}


def test_table_profile_counts_nulls_blanks_and_equal_numeric_values(spark, tmp_path):
    values = zip(
        (0.0, -0.0, float("nan"), float("nan"), float("nan")), ("", " ", "a", "A", None)
    )
    tables = {
        "listings": [
            make_listing(1, reviews_per_month=review_rate, name=name)
            for review_rate, name in values
        ]
    }
    profile = {
        row[:2]: row[2:]
        for row in rows(queries.table_profile(spark, write_archive(tmp_path, tables)))
    }
    assert len(profile) == 23
    assert profile["listings", "name"] == (5, 1, 2, 4, 1)
    assert profile["listings", "reviews_per_month"] == (5, 0, 0, 2, 3)
    assert profile["listings", "coordinates.lon"] == (5, 5, 0, 0, 0)
    assert profile["companies", "id"] == (0, 0, 0, 0, 0)
