"""Landing zone that stores each day's raw export in a folder named ``yyyyMMdd``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from citymart.functions.dates import folder_name
from citymart.scratch import unique_name
from citymart.sources.files import FileSystem
from citymart.sources.lines import read_lines, write_lines

_PENDING_REPLACEMENT_DIR = "_replacing"


def attempts_folder(root: str) -> str:
    return f"{root}/_attempts"


def land_ndjson(
    lines_df: DataFrame, root: str, days: Sequence[date]
) -> dict[date, str]:
    """Write the ``line`` values of each ``ds`` in ``days``, and return the folder of each non-empty day.

    A single job stages all days under ``root/_attempts``. They are moved into place only after it succeeds, so a
    failed fetch publishes nothing. A day's existing folder is kept if the new fetch has no lines for it, and is
    otherwise archived in the attempt's ``replaced`` folder. During the swap it is held in ``root/_replacing``, so
    the next call can restore it if this one is interrupted before the new folder is in place.
    """
    filesystem = FileSystem(lines_df.sparkSession, root)
    attempt_dir = f"{attempts_folder(root)}/{unique_name()}"
    _recover_pending_replacements(filesystem, root, f"{attempt_dir}/interrupted")
    write_lines(lines_df, f"{attempt_dir}/fetched", ["ds"])
    landed_dirs = {}
    for ds in days:
        target_dir = f"{root}/{folder_name(ds)}"
        staging_dir = f"{attempt_dir}/fetched/ds={ds}"
        if filesystem.exists(staging_dir):
            if filesystem.exists(target_dir):
                filesystem.move(
                    target_dir, f"{root}/{_PENDING_REPLACEMENT_DIR}/{folder_name(ds)}"
                )
            filesystem.move(staging_dir, target_dir)
            landed_dirs[ds] = target_dir
    _recover_pending_replacements(filesystem, root, f"{attempt_dir}/replaced")
    return landed_dirs


def landing_folder_name(path: Column) -> Column:
    """Extract the daily folder name from the path of a landed file."""
    return substring_index(substring_index(path, "/", -2), "/", 1)


def read_landed_lines(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read the landing ``folders`` into a DataFrame with ``folder`` (the folder name) and ``line`` columns."""
    return read_lines(spark, folders).select(
        landing_folder_name(col("path")).alias("folder"), "line"
    )


def _recover_pending_replacements(
    filesystem: FileSystem, root: str, archive_dir: str
) -> None:
    """Move each folder pending replacement to ``archive_dir`` if its replacement exists, otherwise restore it."""
    for name in filesystem.names(f"{root}/{_PENDING_REPLACEMENT_DIR}"):
        parent_dir = archive_dir if filesystem.exists(f"{root}/{name}") else root
        filesystem.move(
            f"{root}/{_PENDING_REPLACEMENT_DIR}/{name}", f"{parent_dir}/{name}"
        )
