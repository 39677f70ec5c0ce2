"""Parsing and validation of uploaded company files. Each row holds a whole file, so no shuffle is needed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    exists,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
)
from pyspark.sql.types import LongType

from citymart.functions.casts import safe_cast
from citymart.functions.columns import first_matching_reason
from citymart.functions.dates import parse_file_date
from citymart.operators.checks import is_date_mismatch
from citymart.operators.conform import apply_null_markers
from citymart.plans.companies.records import VERBATIM_COLUMNS
from citymart.schemas import COMPANY_FILE_COLUMNS
from citymart.sources.csv_text import parse_csv_files


def read_uploads(uploads: DataFrame) -> DataFrame:
    """Explode uploads into one row per record, numbered in file order, with string fields and missing values as null.

    An upload without records produces a single row with a null ``record_no``, and with ``fault`` set if
    it cannot be parsed.
    """
    records = parse_csv_files(uploads, COMPANY_FILE_COLUMNS).select(
        "upload_id",
        "file_name",
        "fault",
        posexplode_outer("records").alias("index", "record"),
    )
    numbered = records.select(
        "upload_id",
        "file_name",
        "fault",
        (col("index") + 1).cast("long").alias("record_no"),
        "record.*",
    )
    return apply_null_markers(numbered, COMPANY_FILE_COLUMNS, verbatim=VERBATIM_COLUMNS)


def judge_uploads(uploads: DataFrame) -> DataFrame:
    """Validate each upload, adding ``ds`` from the file name, a ``verdict``, and ``n_records`` if it is readable.

    The verdict is ``accepted`` or the first failed check among ``bad_name``, ``empty``, ``malformed``,
    ``missing_column``, ``invalid_id``, ``duplicate_id`` and ``wrong_date``.
    """
    parsed = parse_csv_files(uploads, COMPANY_FILE_COLUMNS).withColumns(
        {
            "ds": parse_file_date(col("file_name")),
            "ids": transform(
                "records", lambda record: safe_cast(record["id"], LongType())
            ),
        }
    )
    record_error = first_matching_reason(
        {
            "invalid_id": exists("ids", lambda value: value.isNull()),
            "duplicate_id": size(array_distinct("ids")) < size("ids"),
            "wrong_date": exists(
                "records",
                lambda record: is_date_mismatch(record["created_at"], col("ds")),
            ),
        }
    )
    file_error = when(col("ds").isNull(), "bad_name").otherwise(col("fault"))
    return parsed.select(
        *uploads.columns,
        "ds",
        coalesce(file_error, record_error, lit("accepted")).alias("verdict"),
        when(file_error.isNull(), size("records")).cast("long").alias("n_records"),
    )
