"""Recreate job inputs from archived rows, in the formats the jobs expect and with values unchanged."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from citymart.functions.dates import file_name
from citymart.schemas import COMPANY_FILE_COLUMNS
from citymart.scratch import new_scratch_path
from citymart.sinks.warehouse import Warehouse
from citymart.sources.archive import read_table
from citymart.sources.company_files import CSV_DIALECT
from citymart.sources.export import RemoteExport
from citymart.sources.files import FileSystem
from citymart.sources.lines import write_lines


def write_daily_files(records: DataFrame) -> dict[date, str]:
    """Write each day's records as CSV to a scratch directory outside the inbox, and return the paths by day."""
    output_dir = new_scratch_path(records.sparkSession, "company-files")
    writer = records.select("ds", *COMPANY_FILE_COLUMNS).write.partitionBy("ds")
    writer.options(**CSV_DIALECT, quoteAll=True).csv(output_dir)
    partitions = FileSystem(records.sparkSession, output_dir).entries(output_dir)
    return {
        date.fromisoformat(entry.name.removeprefix("ds=")): entry.path
        for entry in partitions
    }


def create_empty_inbox(spark: SparkSession) -> str:
    inbox = new_scratch_path(spark, "inbox")
    FileSystem(spark, inbox).make_folder(inbox)
    return inbox


def deliver_daily_files(
    spark: SparkSession, paths_by_day: dict[date, str], inbox: str
) -> None:
    """Move the daily files into ``inbox``, naming each by its date."""
    filesystem = FileSystem(spark, inbox)
    for ds, path in paths_by_day.items():
        filesystem.move(path, f"{inbox}/{file_name(ds)}")


def create_export_mirror(exports: DataFrame) -> RemoteExport:
    """Write archived export lines as a mirror of the export service, partitioned by day and country."""
    mirror_dir = new_scratch_path(exports.sparkSession, "export-mirror")
    write_lines(exports, mirror_dir, ["ds", "country"])
    return RemoteExport((mirror_dir + "/ds={ds}/country={country}",))


def create_company_warehouse(
    spark: SparkSession, data_dir: str, **settings
) -> Warehouse:
    """Create a scratch warehouse seeded with the archived company table."""
    warehouse = Warehouse.scratch(spark, **settings)
    warehouse.companies.replace_snapshot(
        read_table(spark, data_dir, "companies"), "archive"
    )
    return warehouse


def create_company_inbox(spark: SparkSession, data_dir: str) -> tuple[str, list[date]]:
    """Write the archived company records to a new inbox as daily files, and return its path and the file dates."""
    paths_by_day = write_daily_files(read_table(spark, data_dir, "company_records"))
    inbox = create_empty_inbox(spark)
    deliver_daily_files(spark, paths_by_day, inbox)
    return inbox, sorted(paths_by_day)
