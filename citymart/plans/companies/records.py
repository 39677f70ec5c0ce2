"""Validation rules and type casting for the records of daily company files."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import LongType, StructType

from citymart import schemas
from citymart.functions.casts import safe_cast
from citymart.functions.columns import first_matching_reason
from citymart.operators import checks
from citymart.operators.conform import apply_null_markers, conform_schema
from citymart.schemas import COMPANY_FILE_COLUMNS
from citymart.sources.archive import read_table

# Zip codes are exempt from null markers because a value such as 'NA' may be valid.
VERBATIM_COLUMNS = ("zip",)


def record_rejection_reason() -> Column:
    """Return the first row-level validation rule that a record violates, or null if it passes them all."""
    return first_matching_reason(
        {
            "missing_id": checks.is_missing(col("id")),
            "invalid_id": safe_cast(col("id"), LongType()).isNull(),
            "wrong_date": checks.is_date_mismatch(col("created_at"), col("ds")),
        }
    )


def to_staging_rows(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep`` and the typed staging columns, replacing empty fields and null markers with null."""
    cleaned = apply_null_markers(
        records, COMPANY_FILE_COLUMNS, verbatim=VERBATIM_COLUMNS
    )
    return conform_schema(cleaned, schemas.COMPANY_STAGING, keep)


def parse_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Validate and cast CSV records, returning ``keep``, ``ds``, the rejection ``reason`` and the staging columns."""
    reason = coalesce("fault", record_rejection_reason())
    return to_staging_rows(
        records.withColumn("reason", reason), keep=[*keep, "ds", "reason"]
    )


def find_record_violations(records: DataFrame) -> DataFrame:
    """Return one row per record and violated validation rule, with the raw value of the offending field."""
    id_schema = StructType([schemas.COMPANY_STAGING["id"]])
    violations = [
        checks.check_required(records, id_schema),
        checks.check_parsable(records, id_schema),
        checks.check_unique(records, "id", within=["ds"], row_id="record_id"),
        checks.check_batch_date(records, "created_at", col("ds")),
    ]
    return reduce(DataFrame.unionByName, violations).select(
        "record_id", "rule", "ds", "value"
    )


def company_file_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all violations that the sender must fix before the archived company files can be loaded."""
    return find_record_violations(read_table(spark, data_dir, "company_records"))
