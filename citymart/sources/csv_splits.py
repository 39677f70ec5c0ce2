"""Strict CSV reader that parses files of any size in parallel across input splits.

A line break inside quotes does not end a record, so a task that starts mid-file cannot determine record boundaries
on its own. However, a split can start in only two states, outside or inside a quoted field:

1. Each task tracks the quote state from both initial states, recording where each line's record would have started.
2. Each split then defines a transition from its start state to its end state. A prefix scan over these transitions
   gives the actual start state of every split.
3. Single-line records are parsed without a shuffle. Only multiline records are shuffled for reassembly.

A task holds one batch of lines at a time, so only a single record has to fit in memory. The driver collects one
summary per split and one header per file. See :mod:`citymart.sources.csv_text` for the CSV dialect.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)

from citymart.frames import create_local_df
from citymart.scratch import Store, materialize
from citymart.sources.csv_text import bind_fields, with_header_layout
from citymart.sources.files import FileStatus
from citymart.workers import add_package_to_worker_path

# Match lines that end with no open quote, when starting outside and inside a quoted field respectively.
_REST_OF_QUOTED = r'(?:[^"]|"")*"(?:[^,"][^,]*)?'
_FIELD = rf'(?:"{_REST_OF_QUOTED}|[^,"][^,]*|)'
_CLOSED_LINE_PATTERNS = (
    rf"\A{_FIELD}(?:,{_FIELD})*\z",
    rf"\A{_REST_OF_QUOTED}(?:,{_FIELD})*\z",
)

_QUOTE_STATE_SCHEMA = (
    "file int, split long, line long, text binary, "
    "began_if_outside long, open_if_outside boolean, began_if_inside long, open_if_inside boolean"
)
_POSITION_TYPE = "struct<split: long, line: long>"
_SPLIT_SCHEMA = f"file int, split long, starts_inside boolean, continued {_POSITION_TYPE}, header {_POSITION_TYPE}, unended_line long"
_BOM_LENGTH = 3


def read_csv_files(
    spark: SparkSession,
    files: Sequence[FileStatus],
    columns: Sequence[str],
    store: Store = materialize,
) -> DataFrame:
    """Return one row per record: ``file`` (its index in ``files``), ``columns`` as strings, and ``fault``.

    Rows and faults match those of :func:`explode_csv_records`, regardless of ``spark.sql.files.maxPartitionBytes``.
    Each file is read once and its lines are materialized with ``store``, because two scans may be split differently.
    """
    lines_df = store(_read_lines_with_quote_state(spark, files))
    splits, faults = [], dict.fromkeys(range(len(files)), "empty")
    for file_index, summaries in groupby(
        sorted(_summarize_splits(lines_df).collect()), lambda summary: summary.file
    ):
        faults[file_index], file_splits = _scan_splits(
            list(summaries), files[file_index].size
        )
        splits += file_splits
    layouts = _get_header_layouts(lines_df, splits, columns)
    faults |= {
        file_index: "missing_column"
        for file_index, layout in layouts.items()
        if -1 in layout["_places"]
    }

    valid_splits = [
        split | layouts[split["file"]] for split in splits if not faults[split["file"]]
    ]
    body_df = _assign_lines_to_records(
        lines_df, valid_splits, f"{_SPLIT_SCHEMA}, _places array<int>, _width int"
    ).filter("record != header")
    keep = ["file", "_places", "_width"]
    single_line_df = body_df.filter("is_whole AND text != ''").select(
        *keep, col("text").alias("_record")
    )
    records_df = single_line_df.union(
        _assemble_records(body_df.filter("NOT is_whole"), keep)
    ).withColumn("fault", lit(None).cast("string"))
    fault_rows = [
        {"file": file_index, "fault": fault}
        for file_index, fault in faults.items()
        if fault
    ]
    return bind_fields(records_df, columns, ["file"]).unionByName(
        create_local_df(spark, "file int, fault string", fault_rows),
        allowMissingColumns=True,
    )


def scan_lines(spark: SparkSession, files: Sequence[FileStatus]) -> DataFrame:
    """Read LF-delimited lines as binary ``text``, with the file ``uri`` and the start offset of their ``split``."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path) for file in files]
    return (
        spark.read.option("lineSep", "\n")
        .text(escaped_paths)
        .selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS split",
            "binary(value) AS text",
        )
    )


def _read_lines_with_quote_state(
    spark: SparkSession, files: Sequence[FileStatus]
) -> DataFrame:
    add_package_to_worker_path(spark)
    index_by_path = {file.path: index for index, file in enumerate(files)}
    quote_state_df = scan_lines(spark, files).mapInArrow(
        partial(_track_quote_state, index_by_path), _QUOTE_STATE_SCHEMA
    )
    return quote_state_df.withColumn("text", col("text").cast("string")).selectExpr(
        "*",
        "is_valid_utf8(text) AS is_utf8",
        "text IN ('', '\\r') AS is_blank",
        "octet_length(text) + 1 AS size",
    )


@dataclass
class _QuoteState:
    """Parser state for one assumed initial state: whether a quote is open, and the current record's first line."""

    is_open: bool
    began: int = -1

    def follow(
        self,
        line_numbers: np.ndarray,
        open_if_outside: np.ndarray,
        open_if_inside: np.ndarray,
    ) -> list[np.ndarray]:
        """Advance the state and return ``began`` and ``is_open`` for each line.

        The input flags say whether each line leaves a quote open when it starts outside or inside a quoted field.
        A line preserves, toggles or resets the state, so only the toggles since the last reset matter.
        """
        toggled = np.logical_xor.accumulate(open_if_outside & ~open_if_inside)
        last_reset = np.maximum.accumulate(
            np.where(
                open_if_outside == open_if_inside, np.arange(len(line_numbers)), -1
            )
        )
        is_open = (
            np.where(
                last_reset >= 0, (open_if_outside ^ toggled)[last_reset], self.is_open
            )
            ^ toggled
        )
        record_starts = np.maximum.accumulate(
            np.where(np.append(self.is_open, is_open[:-1]), self.began, line_numbers)
        )
        self.is_open, self.began = is_open[-1], record_starts[-1]
        return [record_starts, is_open]


def _track_quote_state(
    numbers: dict[str, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_names = [field.split()[0] for field in _QUOTE_STATE_SCHEMA.split(",")]
    for (uri, split), split_batches in groupby(
        _slice_batches_by_split(batches),
        lambda batch: (batch["uri"][0].as_py(), batch["split"][0].as_py()),
    ):
        states, n_lines = (_QuoteState(is_open=False), _QuoteState(is_open=True)), 0
        for batch in split_batches:
            line_numbers = np.arange(n_lines, n_lines := n_lines + len(batch))
            leaves_open = [
                ~np.array(pc.match_substring_regex(batch["text"], pattern))
                for pattern in _CLOSED_LINE_PATTERNS
            ]
            state_columns = [
                values
                for state in states
                for values in state.follow(line_numbers, *leaves_open)
            ]
            file_indices = np.full(len(batch), numbers[unquote(uri)], np.int32)
            yield pa.record_batch(
                [
                    file_indices,
                    batch["split"],
                    line_numbers,
                    batch["text"],
                    *state_columns,
                ],
                column_names,
            )


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Slice batches at split boundaries so that each slice belongs to a single split."""
    for batch in batches:
        run_ends = np.union1d(
            *(pc.run_end_encode(batch[name]).run_ends for name in ("uri", "split"))
        )
        yield from (batch[start:stop] for start, stop in pairwise([0, *run_ends]))


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    end_state_exprs = [
        f"struct(max_by(open_if_{state}, line) AS is_open, max(began_if_{state}) AS began) AS if_{state}"
        for state in ("outside", "inside")
    ]
    stats_exprs = (
        "min(line) FILTER (WHERE NOT is_blank) AS first_line",
        "max(line) AS last_line",
        "bool_and(is_utf8) AS is_utf8",
        "sum(size) AS size",
    )
    return lines_df.groupBy("file", "split").agg(
        *map(expr, (*end_state_exprs, *stats_exprs))
    )


def _scan_splits(summaries: list[Row], file_size: int) -> tuple[str | None, list[dict]]:
    """Return a file's fault, or the start state of each split. ``continued`` is where an open record started."""
    header = next(
        (
            {"split": row.split, "line": row.first_line}
            for row in summaries
            if row.first_line is not None
        ),
        {},
    )
    splits = []
    state = {"starts_inside": False, "continued": None, "header": header}
    for summary in summaries:
        splits.append({"file": summary.file, "split": summary.split, **state})
        end_state = summary.if_inside if state["starts_inside"] else summary.if_outside
        state["starts_inside"] = end_state.is_open
        if end_state.began >= 0:
            state["continued"] = {"split": summary.split, "line": end_state.began}
    if not all(summary.is_utf8 for summary in summaries):
        return "bad_encoding", []
    if state["starts_inside"] or not header:
        return "malformed" if header else "empty", []
    # Line sizes assume a trailing LF. If the last line has none, a trailing CR is data rather than a terminator.
    if file_size + 1 - sum(summary.size for summary in summaries) in (0, _BOM_LENGTH):
        splits[-1]["unended_line"] = summaries[-1].last_line
    return None, splits


def _assign_lines_to_records(
    lines_df: DataFrame, splits: list[dict], schema: str
) -> DataFrame:
    """Tag each line in ``splits`` with the start position of its ``record``, and strip the record terminator."""
    resolved_df = lines_df.join(
        broadcast(create_local_df(lines_df.sparkSession, schema, splits)),
        ["file", "split"],
    ).withColumns(
        {
            name: expr(f"if(starts_inside, {name}_if_inside, {name}_if_outside)")
            for name in ("began", "open")
        }
    )
    ends_in_crlf = (
        "NOT open AND endswith(text, '\\r') AND line IS DISTINCT FROM unended_line"
    )
    return resolved_df.withColumns(
        {
            "record": expr("if(began < 0, continued, struct(split, began AS line))"),
            "is_whole": expr("began = line AND NOT open"),
            "text": expr(f"if({ends_in_crlf}, left(text, length(text) - 1), text)"),
        }
    )


def _assemble_records(lines_df: DataFrame, keep: list[str]) -> DataFrame:
    sorted_lines = sort_array(collect_list(struct("split", "line", "text")))["text"]
    return (
        lines_df.groupBy(*keep, "record")
        .agg(array_join(sorted_lines, "\n").alias("_record"))
        .drop("record")
    )


def _get_header_layouts(
    lines_df: DataFrame, splits: list[dict], columns: Sequence[str]
) -> dict[int, dict]:
    """Map each file index to the positions of ``columns`` in its header and the header's field count."""
    header_splits = [
        split
        for split in splits
        if split["split"] == split["header"]["split"]
        or split["continued"] == split["header"]
    ]
    leading_lines_df = lines_df.filter(
        col("split") <= max((split["split"] for split in header_splits), default=0)
    )
    headers_df = _assemble_records(
        _assign_lines_to_records(leading_lines_df, header_splits, _SPLIT_SCHEMA).filter(
            "record = header"
        ),
        ["file"],
    )
    layouts_df = with_header_layout(headers_df, col("_record"), columns).select(
        "file", "_places", "_width"
    )
    return {layout.file: layout.asDict() for layout in layouts_df.collect()}
