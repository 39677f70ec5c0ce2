"""Read uploaded company files, each stored as the only file in an ``upload_id=<id>`` directory."""

import os
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode_outer, lit, regexp_extract, udf

from citymart.sources.files import FileSystem

# Run several tasks per core so that a few large uploads do not leave the other cores idle.
TASKS_PER_CORE = 2


def read_uploads(receipts_df: DataFrame, base_dir: str) -> DataFrame:
    """Add each upload's file bytes to ``receipts_df`` (one row per ``upload_id``) as ``content``.

    Upload directories must be direct children of ``base_dir``. Spark's file scan skips zero-byte files, so the
    receipts are the source of truth for which uploads exist. An upload whose file is empty or missing gets empty
    content, so that it is rejected rather than silently dropped.
    """
    spark = receipts_df.sparkSession
    fs = FileSystem(spark, base_dir)
    scheme, _, path = fs.qualified(base_dir).partition(":")
    if scheme == "file" and fs.exists(base_dir):
        return _read_mounted_uploads(receipts_df, path)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(base_dir)
    )
    upload_id = (
        regexp_extract("path", r"/upload_id=(-?\d+)/[^/]*\z", 1)
        .try_cast("long")
        .alias("upload_id")
    )
    joined_df = receipts_df.join(
        files_df.select(upload_id, "content"), "upload_id", "left"
    )
    return joined_df.withColumn("content", coalesce("content", lit(b"")))


def _read_mounted_uploads(receipts_df: DataFrame, base_dir: str) -> DataFrame:
    """List and read upload files on the executors, from a directory that is mounted on every node.

    Spark's file scan would collect every file status on the driver and launch a task for every few dozen files.
    Listing and reading are separate UDFs, so no file is opened when ``content`` is pruned from the plan. Neither
    uses Arrow, whose batches would hold thousands of whole files in memory at once.
    """

    def is_data_file(entry: os.DirEntry) -> bool:
        is_hidden = entry.name.startswith(("_", ".")) or entry.name.endswith(
            "._COPYING_"
        )
        return not is_hidden and entry.is_file() and entry.stat().st_size > 0

    @udf("array<string>", useArrow=False)
    def list_upload_files(upload_id):
        if upload_id is None:
            return []
        try:
            with os.scandir(f"{base_dir}/upload_id={upload_id}") as entries:
                return [entry.path for entry in entries if is_data_file(entry)]
        except (FileNotFoundError, NotADirectoryError):
            # Fail if this node lacks the mount, rather than reporting every upload as empty.
            if not os.path.exists(base_dir):
                raise
            return []

    @udf("binary", useArrow=False)
    def read_file_bytes(path):
        return Path(path).read_bytes() if path else b""

    num_partitions = (
        TASKS_PER_CORE * receipts_df.sparkSession.sparkContext.defaultParallelism
    )
    path_col = explode_outer(list_upload_files(col("upload_id").cast("long")))
    paths_df = receipts_df.repartition(num_partitions, "upload_id").withColumn(
        "_path", path_col
    )
    return paths_df.withColumn("content", read_file_bytes("_path")).drop("_path")
