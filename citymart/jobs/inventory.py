"""Incrementally maintained inventory of the company file inbox."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from citymart.frames import create_local_df
from citymart.sinks.warehouse import Warehouse
from citymart.sources.company_files import list_company_files
from citymart.sources.files import FileSystem

INVENTORY_SCHEMA = "file_name string, arrived_at timestamp_ntz, header string, missing_parts int, listed_as string"


def refresh_inventory(warehouse: Warehouse) -> DataFrame:
    """Sync the ``company_inventory`` table with the inbox folder and return it. Raises if the folder is missing.

    The inbox is listed non-recursively. ``listed_as`` is the cursor: each entry's last seen size and modification
    time. Parts are listed and headers read only for changed entries and for folders that were still missing
    parts, because not every file system updates a folder's modification time when a part is added.
    """
    spark = warehouse.spark
    root = warehouse.settings.inbox
    fingerprints = {
        entry: f"{entry.size}@{entry.modified_millis}"
        for entry in FileSystem(spark, root).entries(root)
    }
    table = warehouse.snapshot_table("company_inventory", INVENTORY_SCHEMA)
    existing_df = table.read()
    cursor = dict(
        existing_df.selectExpr(
            "file_name", "if(missing_parts = 0 AND header != '', listed_as, NULL)"
        ).collect()
    )
    changed_entries = [
        entry
        for entry, fingerprint in fingerprints.items()
        if cursor.get(entry.name) != fingerprint
    ]
    if stale_names := cursor.keys() - {entry.name for entry in fingerprints} | {
        entry.name for entry in changed_entries
    }:
        cursor_rows = [
            {"file_name": entry.name, "listed_as": fingerprints[entry]}
            for entry in changed_entries
        ]
        updates_df = list_company_files(spark, root, changed_entries).join(
            create_local_df(spark, "file_name string, listed_as string", cursor_rows),
            "file_name",
        )
        table.replace_snapshot(
            existing_df.filter(~col("file_name").isin(stale_names)).unionByName(
                updates_df
            ),
            "listed",
        )
    return table.read()
