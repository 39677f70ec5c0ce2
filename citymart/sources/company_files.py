"""Discover and read daily company files, which land in a directory as ``yyyy-MM-dd.csv``.

A daily file is either a single file of any size or a directory of part files, each with its own header. Parts that
arrive separately include the total in their name, as in ``part-2-of-5.csv``, and the day is not ready until all have
arrived. Zero-byte parts count as missing. Files are parsed strictly from raw bytes; see
:mod:`citymart.sources.csv_splits`.
"""

import hashlib
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regexp_extract, struct, substring_index

from citymart import schemas
from citymart.frames import create_local_df
from citymart.functions.dates import parse_file_date, file_name
from citymart.schemas import COMPANY_FILE_COLUMNS
from citymart.scratch import Store, materialize
from citymart.sources.csv_splits import read_csv_files, scan_lines
from citymart.sources.files import FileStatus, FileSystem

# Spark CSV writer options for producing files in this format.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    # Defaults to NUL, which would drop NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_DAILY_FILE_GLOB = "????-??-??.csv"
_PART_NUMBER_PATTERN = re.compile(r"([0-9]+)-of-([0-9]+)")


@dataclass(frozen=True)
class CompanyFile:
    """A daily file and the non-empty ``parts`` received so far. A regular file counts as a single part."""

    ds: date
    parts: tuple[FileStatus, ...]

    @property
    def missing_parts(self) -> int:
        return count_missing_parts(self.parts)

    @property
    def fingerprint(self) -> str:
        """Hash of the parts' metadata, which changes when a part is added or rewritten."""
        part_metadata = sorted(
            (part.name, part.size, part.modified_millis) for part in self.parts
        )
        return hashlib.sha256(repr(part_metadata).encode()).hexdigest()[:16]


def find_daily_files(
    spark: SparkSession, root: str, days: Collection[date] | None = None
) -> list[CompanyFile]:
    """Return the files for ``days`` (default: all), skipping days without one. Raises if ``root`` is missing."""
    filesystem = FileSystem(spark, root)
    return [
        CompanyFile(ds, _list_parts(filesystem, entry))
        for ds, entry in _list_daily_entries(filesystem, root)
        if days is None or ds in days
    ]


def find_zero_byte_files(spark: SparkSession, root: str) -> list[CompanyFile]:
    """Return the daily files that are zero-byte regular files, without listing any part directories."""
    entries = _list_daily_entries(FileSystem(spark, root), root)
    return [
        CompanyFile(ds, ())
        for ds, entry in entries
        if not (entry.is_folder or entry.size)
    ]


def count_missing_parts(parts: Sequence[FileStatus]) -> int:
    """Count the parts still missing, based on the ``N-of-M`` numbering in the file names."""
    numbered = [
        (int(match[1]), int(match[2]))
        for part in parts
        if (match := _PART_NUMBER_PATTERN.search(part.name))
    ]
    return max(
        0,
        max((total for _, total in numbered), default=0)
        - len({number for number, _ in numbered}),
    )


def list_company_files(
    spark: SparkSession, root: str, entries: Sequence[FileStatus] | None = None
) -> DataFrame:
    """Return ``file_name``, ``arrived_at`` (UTC), ``header`` and ``missing_parts`` for ``entries`` (default: all).

    The header is the first non-empty line and is read on the executors. A directory's arrival time is that of its
    latest part. Raises if ``root`` is missing.
    """
    filesystem = FileSystem(spark, root)
    rows = []
    first_parts = []
    for entry in filesystem.entries(root) if entries is None else entries:
        parts = _list_parts(filesystem, entry)
        first_parts += parts[:1]
        rows.append(
            {
                "file_name": entry.name,
                "arrived_at": max(part.modified_utc for part in parts or [entry]),
                "missing_parts": count_missing_parts(parts),
                "path": parts[0].path if parts else None,
            }
        )
    files_df = create_local_df(
        spark,
        "file_name string, arrived_at timestamp_ntz, missing_parts int, path string",
        rows,
    )
    with_header_df = files_df.join(
        _read_header_lines(spark, first_parts), "path", "left"
    ).fillna({"header": ""})
    return with_header_df.select(*schemas.COMPANY_FILES.names, "missing_parts")


def read_daily_csv(
    spark: SparkSession, files: Sequence[CompanyFile], store: Store = materialize
) -> DataFrame:
    """Read each record's ``ds``, string fields and ``fault``. An unreadable part yields one row with its fault."""
    records_df = read_csv_files(
        spark,
        [part for file in files for part in file.parts],
        COMPANY_FILE_COLUMNS,
        store,
    )
    end_indices = accumulate(len(file.parts) for file in files)
    when_clauses = " ".join(
        f"WHEN file < {end} THEN DATE '{file.ds}'"
        for file, end in zip(files, end_indices)
    )
    return records_df.selectExpr(
        f"CASE {when_clauses} END AS ds", *COMPANY_FILE_COLUMNS, "fault"
    )


def stream_file_parts(spark: SparkSession, root: str) -> DataFrame:
    """Stream each new daily file or part as ``ds`` and a ``part`` struct of its :class:`FileStatus` fields."""
    if not FileSystem(spark, root).exists(root):
        raise FileNotFoundError(f"no such folder: {root}")
    stream_df = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(f"{root}/{_DAILY_FILE_GLOB}")
    )
    part = expr(
        "struct(substring_index(path, '/', -1), path, false, length, unix_millis(modificationTime))"
    )
    return stream_df.select(
        _extract_day_from_path(col("path")).alias("ds"), part.alias("part")
    ).filter("ds IS NOT NULL")


def _extract_day_from_path(path: Column) -> Column:
    """Parse the date from the file name, or from the parent directory name for a part file."""
    last_two_segments = substring_index(path, "/", -2)
    return parse_file_date(
        regexp_extract(last_two_segments, r"(?:^|/)([0-9-]{10}\.csv)(?:/|\z)", 1)
    )


def _list_daily_entries(
    filesystem: FileSystem, root: str
) -> list[tuple[date, FileStatus]]:
    return [
        (ds, entry)
        for entry in filesystem.entries(root)
        if (ds := _parse_file_date(entry.name))
    ]


def _parse_file_date(name: str) -> date | None:
    try:
        ds = date.fromisoformat(name.removesuffix(".csv"))
    except ValueError:
        return None
    return ds if file_name(ds) == name else None


def _list_parts(filesystem: FileSystem, entry: FileStatus) -> tuple[FileStatus, ...]:
    parts = filesystem.entries(entry.path) if entry.is_folder else [entry]
    return tuple(part for part in parts if part.size and not part.is_folder)


def _read_header_lines(spark: SparkSession, files: Sequence[FileStatus]) -> DataFrame:
    if not files:
        return create_local_df(spark, "path string, header string", [])
    lines_df = scan_lines(spark, files).selectExpr(
        "uri", "split", "monotonically_increasing_id() AS line", "text"
    )
    first_lines_df = (
        lines_df.filter("string(text) NOT IN ('', '\\r')")
        .groupBy("uri")
        .agg(F.min(struct("split", "line", "text")).alias("first"))
    )
    return first_lines_df.selectExpr(
        "url_decode(replace(uri, '+', '%2B')) AS path",
        r"regexp_replace(make_valid_utf8(string(first.text)), '\r\\z', '') AS header",
    )
