"""Mart lineage: which company files each partition reflects, and which partitions are stale due to late files.

For each day, the mart stores the company table version it was computed from, and each version records its merged
files. A day is stale if a later version merged or withdrew a batch dated on or before that day.

A day before the table's horizon is *closed*. The table has since been replaced and cannot be reconstructed as of that
day, so recomputing the day would include companies from later days. Closed days are never restated.
"""

from datetime import date

from pyspark.sql import DataFrame

from citymart.frames import create_local_df
from citymart.sinks.commits import Version
from citymart.sinks.warehouse import Warehouse

MART_LINEAGE_SCHEMA = "ds date, companies_version int, n_files int, last_file date, missed_files array<date>, is_closed boolean"


def days_changed_after(
    warehouse: Warehouse, version_number: int, version: Version
) -> list[date]:
    """Return the days whose batches were merged or withdrawn after ``version_number`` of the company table."""
    return sorted(
        {
            ds
            for merge in warehouse.companies.merges(version, version_number)
            for ds in merge.days
        }
    )


def find_stale_days(
    warehouse: Warehouse, mart_version: Version, companies_version: Version
) -> list[date]:
    """Return the open mart days that do not reflect every company batch change dated on or before them."""
    table = warehouse.companies
    changes = sorted(
        (ds, merge.version)
        for merge in table.merges(companies_version)
        for ds in merge.days
    )
    stale_days, required_version = [], 0
    for ds, source_version in sorted(
        warehouse.monitoring.lineage(mart_version).items()
    ):
        while changes and changes[0][0] <= ds:
            required_version = max(required_version, changes.pop(0)[1])
        if source_version < required_version and ds >= table.horizon(companies_version):
            stale_days.append(ds)
    return stale_days


def mart_lineage(warehouse: Warehouse) -> DataFrame:
    """Report the included and missed files for each day written by the daily job, and whether the day is closed."""
    table, rows = warehouse.companies, []
    current_version = table.current()
    for ds, version_number in warehouse.monitoring.lineage(
        warehouse.monitoring.current()
    ).items():
        file_dates = [
            day
            for day in table.merged_files(table.commits.version(version_number))
            if day <= ds
        ]
        rows.append(
            {
                "ds": ds,
                "companies_version": version_number,
                "n_files": len(file_dates),
                "last_file": max(file_dates, default=None),
                "missed_files": [
                    day
                    for day in days_changed_after(
                        warehouse, version_number, current_version
                    )
                    if day <= ds
                ],
                "is_closed": ds < table.horizon(current_version),
            }
        )
    return create_local_df(warehouse.spark, MART_LINEAGE_SCHEMA, rows)
