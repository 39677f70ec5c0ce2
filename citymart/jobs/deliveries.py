"""Staging and validation of daily input batches before they are published to their target tables.

Inputs are parsed once. The typed rows are written to a draft folder along with any rejection reason,
validation runs against that draft, and a valid draft is moved into its table.
"""

from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from citymart.sinks.warehouse import Warehouse

UNREACHABLE = "unreachable"


@dataclass(frozen=True)
class ValidatedBatch:
    """A batch staged in ``folder`` (None if it has no rows), with its valid row count and error counts by reason."""

    folder: str | None = None
    rows: int = 0
    faults: dict[str, int] = field(default_factory=dict)

    @property
    def reason(self) -> str | None:
        """The rejection reason, or None if the batch is valid."""
        return (
            ", ".join(
                f"{error} ({count})" for error, count in sorted(self.faults.items())
            )
            or None
        )


@dataclass(frozen=True)
class LoadOutcome:
    """The result of loading one input for one day.

    ``rows`` is the row count of a loaded extract. ``skipped`` means the outcome comes from a previous attempt.
    """

    ds: date
    status: str
    reason: str | None = None
    rows: int | None = None
    skipped: bool = field(default=False, compare=False)

    def __str__(self) -> str:
        summary = f"{self.status}, {self.reason}" if self.reason else self.status
        return f"{summary} (earlier)" if self.skipped else summary


def stage_and_validate_batches(
    warehouse: Warehouse, parsed_df: DataFrame, unique: str | None = None
) -> dict[date, ValidatedBatch]:
    """Write rows to a draft folder partitioned by ``ds`` and validate each day independently.

    ``parsed_df`` needs ``ds`` and ``reason`` columns. ``unique`` names a column that must be unique within a day.
    """
    folder = warehouse.draft_folder()
    parsed_df.write.partitionBy("ds").parquet(folder)
    staged_df = warehouse.spark.read.schema(parsed_df.schema).parquet(folder)
    counts_df = staged_df.groupBy("ds", "reason").count()
    if unique:
        duplicates_df = (
            staged_df.groupBy("ds", unique)
            .agg(F.count(unique).alias("copies"))
            .filter("copies > 1")
        )
        counts_df = counts_df.union(
            duplicates_df.groupBy("ds", lit(f"duplicate_{unique}")).agg(F.sum("copies"))
        )
    counts = defaultdict(dict)
    for ds, reason, count in counts_df.collect():
        counts[ds][reason] = count
    return {
        ds: ValidatedBatch(f"{folder}/ds={ds}", by_reason.pop(None, 0), by_reason)
        for ds, by_reason in counts.items()
    }
