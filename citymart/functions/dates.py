"""Date helpers for file names, folder names and partition filters."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import concat, date_format, expr, lit, regexp_extract
from pyspark.sql.types import DateType

from citymart.functions.casts import safe_cast


def format_date(ds: Column) -> Column:
    return date_format(ds, "yyyy-MM-dd")


def date_keys(ds: Column) -> tuple[Column, Column]:
    """Return the company file name (``file_key``) and landing folder name (``folder_key``) for a date."""
    return (
        concat(format_date(ds), lit(".csv")).alias("file_key"),
        date_format(ds, "yyyyMMdd").alias("folder_key"),
    )


def parse_file_date(name: Column) -> Column:
    """Parse the date from a file named exactly ``yyyy-MM-dd.csv``; return null for any other name."""
    return safe_cast(regexp_extract(name, r"^(.{10})\.csv\z", 1), DateType())


def date_array(days: Iterable[date]) -> Column:
    return expr(f"CAST(array({_literals(days)}) AS array<date>)")


def ds_in(days: Iterable[date]) -> Column:
    """Build a ``ds IN (...)`` predicate that is pushed down to the scan for partition pruning."""
    literals = _literals(days)
    return expr(f"ds IN ({literals})" if literals else "false")


def file_name(ds: date) -> str:
    return f"{ds.isoformat()}.csv"


def folder_name(ds: date) -> str:
    return ds.isoformat().replace("-", "")


def date_range(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def _literals(days: Iterable[date]) -> str:
    return ", ".join(f"DATE '{ds}'" for ds in days)
