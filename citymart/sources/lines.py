"""Write and read directories of text lines that round-trip exactly.

Hadoop's line reader strips a byte-order mark (BOM) from the start of a file, so the result for a line that
starts with one would depend on partitioning. Such lines are written to separate files and read with ``wholetext``.
A line cannot contain CR or LF, so these are replaced with spaces. Where that would mask an invalid JSON string,
a copy of the line is written to a hidden directory to keep a record of the error.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit, replace, split, when

from citymart.sources.files import FileSystem

_PLAIN = "plain"
_MARKED = "marked"
_BROKEN = "_broken_strings"
_JSON_STRING_PREFIX_PATTERN = r'"(?:[^"\\\r\n]++|\\[^\r\n])*+'
_NEWLINE_IN_STRING_PATTERN = rf'\A(?:[^"]++|{_JSON_STRING_PREFIX_PATTERN}")*+{_JSON_STRING_PREFIX_PATTERN}\\?[\r\n]'


def replace_line_breaks(text: Column | str) -> Column:
    """Replace CR and LF with spaces so that ``text`` stays on one line in a text file."""
    return replace(replace(text, lit("\r"), lit(" ")), lit("\n"), lit(" "))


def write_lines(
    lines_df: DataFrame, directory: str, partition_by: Sequence[str]
) -> None:
    """Write the ``line`` column to a new ``directory``, partitioned by the ``partition_by`` columns."""
    line = col("line")
    kind = when(line.startswith("\ufeff"), _MARKED).otherwise(_PLAIN)
    has_multiline_string = (line.contains("\n") | line.contains("\r")) & line.rlike(
        _NEWLINE_IN_STRING_PATTERN
    )
    kinds = when(has_multiline_string, array(kind, lit(_BROKEN))).otherwise(array(kind))
    classified_df = lines_df.select(
        *partition_by, explode(kinds).alias("kind"), replace_line_breaks(line)
    )
    classified_df.write.partitionBy(*partition_by, "kind").text(directory)
    filesystem, partition_dirs = FileSystem(lines_df.sparkSession, directory), [
        directory
    ]
    for _ in partition_by:
        partition_dirs = [
            entry.path
            for partition_dir in partition_dirs
            for entry in filesystem.entries(partition_dir)
        ]
    for partition_dir in partition_dirs:
        _merge_output_folders(filesystem, partition_dir)


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the given files and directories as ``path`` and ``line`` rows. Lines end with LF or CRLF."""
    path = col("_metadata.file_path").alias("path")
    lines_df = spark.read.option("lineSep", "\n").text(list(paths))
    dfs = [
        lines_df.filter(~col("_metadata.file_name").startswith(f"{_MARKED}-")).select(
            path, "value"
        )
    ]
    if bom_files := [
        file
        for directory in paths
        for file in FileSystem(spark, directory).starting_with(directory, f"{_MARKED}-")
    ]:
        whole_text_df = spark.read.text(bom_files, wholetext=True)
        dfs.append(
            whole_text_df.select(
                path, explode(split("value", "\n")).alias("value")
            ).filter("value != ''")
        )
    line = expr("if(endswith(value, '\\r'), left(value, length(value) - 1), value)")
    return reduce(DataFrame.union, dfs).select("path", line.alias("line"))


def count_lines_with_multiline_strings(spark: SparkSession, directory: str) -> int:
    """Count the lines written to ``directory`` that had a line break inside a JSON string."""
    files = FileSystem(spark, directory).starting_with(
        f"{directory}/{_BROKEN}", "part-"
    )
    return spark.read.text(files).count() if files else 0


def _merge_output_folders(filesystem: FileSystem, partition_dir: str) -> None:
    """Flatten the ``kind=`` subdirectories into ``partition_dir``, usually without renaming individual files."""
    kinds = {name.removeprefix("kind=") for name in filesystem.names(partition_dir)}
    staging_dir = f"{partition_dir.rpartition('/')[0]}/_written-{partition_dir.rpartition('/')[2].replace('=', '-')}"
    filesystem.move(partition_dir, staging_dir)
    if _PLAIN in kinds:
        filesystem.move(f"{staging_dir}/kind={_PLAIN}", partition_dir)
    if _MARKED in kinds:
        for entry in filesystem.entries(f"{staging_dir}/kind={_MARKED}"):
            filesystem.move(entry.path, f"{partition_dir}/{_MARKED}-{entry.name}")
    if _BROKEN in kinds:
        filesystem.move(f"{staging_dir}/kind={_BROKEN}", f"{partition_dir}/{_BROKEN}")
