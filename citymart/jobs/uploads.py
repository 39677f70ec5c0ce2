"""Ingestion of uploaded company files from raw bytes, with strict validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from citymart.functions.dates import parse_file_date
from citymart.operators.merge import merge_upsert
from citymart.plans.companies.records import parse_records
from citymart.schemas import COMPANY_DETAIL_COLUMNS, COMPANY_FILE_COLUMNS
from citymart.scratch import workspace
from citymart.sinks.warehouse import Warehouse
from citymart.sources.csv_text import explode_csv_records


def ingest_uploads(warehouse: Warehouse, uploads: DataFrame) -> DataFrame:
    """Merge the accepted ``uploads`` (``upload_id``, ``file_name``, ``content`` as bytes) into the company table.

    Each file is validated as a whole, using its own header, before anything is merged. Files are applied in order
    of file name date, then ``upload_id``. Returns the ``rejected_uploads`` table, with a reason for each rejection.
    """
    dated_uploads = uploads.withColumn("ds", parse_file_date(col("file_name")))
    with workspace(warehouse.spark, "uploads") as store:
        records = explode_csv_records(
            dated_uploads.filter("ds IS NOT NULL"),
            COMPANY_FILE_COLUMNS,
            keep=["upload_id", "ds"],
        )
        parsed = store(parse_records(records, keep=["upload_id"]))
        id_checks = parsed.groupBy("upload_id", "id").agg(
            F.min("reason").alias("reason"), count("id").alias("copies")
        )
        upload_checks = id_checks.groupBy("upload_id").agg(
            F.min("reason").alias("fault"), F.max("copies").alias("copies")
        )
        reason = expr(
            "if(ds IS NULL, 'bad_name', coalesce(fault, if(copies > 1, 'duplicate_id', NULL)))"
        )
        validated = dated_uploads.join(upload_checks, "upload_id", "left").select(
            "upload_id", "file_name", reason.alias("reason")
        )
        rejected = warehouse.publish(
            "rejected_uploads", validated.filter("reason IS NOT NULL")
        )
        table = warehouse.companies
        changes = _deduplicate_companies(
            table.align(parsed.join(rejected, "upload_id", "anti"))
        )
        table.replace_snapshot(
            merge_upsert(table.read(), changes), "uploads", bucket_aligned=True
        )
    return rejected


def _deduplicate_companies(records: DataFrame) -> DataFrame:
    """Return one row per company with its latest details. Any second file counts as an update, even on the same day."""
    latest = F.max(struct("created_at", "upload_id", *COMPANY_DETAIL_COLUMNS)).alias(
        "last"
    )
    grouped = records.groupBy("id").agg(
        latest, F.min("created_at").alias("created_at"), count("*").alias("files")
    )
    detail_columns = (f"last.{name}" for name in COMPANY_DETAIL_COLUMNS)
    return grouped.selectExpr(
        "id",
        *detail_columns,
        "created_at",
        "if(files > 1, last.created_at, NULL) AS updated_at",
    )
