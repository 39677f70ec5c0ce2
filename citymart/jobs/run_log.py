"""The daily job's run log: each day's load outcomes and end-of-day table row counts.

The log has one row per day regardless of table size, so it is read and rewritten in full.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from citymart.frames import create_local_df
from citymart.jobs import companies, listings
from citymart.jobs.deliveries import LoadOutcome
from citymart.sinks.commits import Version
from citymart.sinks.warehouse import Warehouse

# Listings status for deployments that have no export and populate the table some other way.
STATUS_KEPT = "kept"

# Each run log version is labelled with the company table version that it reflects.
_LABEL_PREFIX = "companies-v"


@dataclass(frozen=True)
class DayResult:
    ds: date
    listings: LoadOutcome
    companies: LoadOutcome

    @property
    def has_listings(self) -> bool:
        return self.listings.status in (listings.LOADED, STATUS_KEPT)

    @property
    def has_companies(self) -> bool:
        return self.companies.status in (companies.MERGED, companies.NO_FILE)

    @property
    def is_complete(self) -> bool:
        return self.has_listings and self.has_companies


@dataclass(frozen=True)
class RunLog:
    """A snapshot of the run log at ``version``, with ``rows`` keyed by day."""

    version: Version
    rows: Mapping[date, dict]

    @classmethod
    def read(cls, warehouse: Warehouse) -> "RunLog":
        version = warehouse.run_log.current()
        rows = warehouse.run_log.read(version).collect() if version.number else []
        return cls(version, {row.ds: row.asDict() for row in rows})

    @property
    def companies_version(self) -> int:
        """The company table version that all logged row counts are based on."""
        return (
            int(self.version.label.removeprefix(_LABEL_PREFIX))
            if self.version.number
            else 0
        )

    def day(self, ds: date) -> DayResult | None:
        if not (row := self.rows.get(ds)):
            return None
        row_count = (
            row["listing_rows"] if row["listings_status"] == listings.LOADED else None
        )
        listings_outcome = LoadOutcome(
            ds, row["listings_status"], row["listings_reason"], row_count
        )
        return DayResult(
            ds,
            listings_outcome,
            LoadOutcome(ds, row["companies_status"], row["companies_reason"]),
        )

    def record(
        self,
        warehouse: Warehouse,
        results: Iterable[DayResult],
        row_counts: Mapping[date, dict],
        companies_version: int,
    ) -> "RunLog":
        """Publish a new log version with ``results`` and updated ``row_counts``, which may also cover other days."""
        rows = {
            **self.rows,
            **{result.ds: _status_fields(result) for result in results},
        }
        rows = {ds: row | row_counts.get(ds, {}) for ds, row in sorted(rows.items())}
        _forward_fill_listing_counts(warehouse, rows)
        table = warehouse.run_log
        df = create_local_df(
            warehouse.spark, table.schema, list(rows.values())
        ).coalesce(1)
        return RunLog(
            table.replace_snapshot(
                df, f"{_LABEL_PREFIX}{companies_version}", after=self.version
            ),
            rows,
        )


def _status_fields(result: DayResult) -> dict:
    return {
        "ds": result.ds,
        "listings_status": result.listings.status,
        "listings_reason": result.listings.reason,
        "companies_status": result.companies.status,
        "companies_reason": result.companies.reason,
        "mart_written": result.is_complete,
        "listing_rows": result.listings.rows,
    }


def _forward_fill_listing_counts(warehouse: Warehouse, rows: dict[date, dict]) -> None:
    """Fill listing counts in place. A failed extract inherits the previous day's count, which a late retry can change."""
    table_count, previous_count = None, None
    for ds, row in rows.items():
        if row["listings_status"] == STATUS_KEPT and row["listing_rows"] is None:
            row["listing_rows"] = table_count = (
                warehouse.listings.read().count()
                if table_count is None
                else table_count
            )
        elif (
            row["listings_status"] not in (listings.LOADED, STATUS_KEPT)
            and previous_count is not None
        ):
            row["listing_rows"] = previous_count
        elif row["listing_rows"] is None:
            row["listing_rows"] = listings.read_listings_before(warehouse, ds).count()
        previous_count = row["listing_rows"]
