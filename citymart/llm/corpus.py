"""Corpus table readers and helpers for passing text to NumPy as size-bounded Arrow batches."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from citymart.sources.archive import table_path
from citymart.workers import add_package_to_worker_path

# Bytes of text processed at a time. A larger document gets its own slice and is not split.
SLICE_BYTES = 4 * 1024 * 1024
# Capped because the tokenizer file is shipped to every executor.
MAX_TOKENIZER_BYTES = 64 * 1024 * 1024

type Columns = dict[str, object]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> bytes:
    """Read the tokenizer file so it can be shipped with tasks; executors do not need access to the path."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    return Path(path).read_bytes()


def column(name: str) -> Column:
    """Return the column with this exact name, quoted so that dots are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def slice_text_batches(
    batches: Iterator[pa.RecordBatch],
    text_col: str = "text",
    limit: int = SLICE_BYTES,
    row_bytes: int = 0,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``limit`` bytes of text, counting ``row_bytes`` of overhead per row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[text_col]).fill_null(0).to_numpy().astype(np.int64)
        )
        for start, stop in chunk_by_size(sizes + row_bytes, limit):
            yield batch.slice(start, stop - start)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` for consecutive chunks of total size at most ``limit``, or of one oversized item."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
        )
        yield start, stop
        start = stop


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of arrays."""
    add_package_to_worker_path(df.sparkSession)
    schema = _to_struct_type(schema)
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(columns: Columns) -> pa.RecordBatch:
        return pa.record_batch(
            [
                _to_arrow_array(columns[field.name], field.type)
                for field in arrow_schema
            ],
            arrow_schema,
        )

    def process_partition(batches):
        _release_memory()
        yield from map(to_record_batch, func(batches))
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each size-bounded slice of ``df``, which must have a ``text`` column."""
    return map_batches(
        df, lambda batches: map(func, slice_text_batches(batches)), schema
    )


def make_group_udf(
    spark: SparkSession, func: Callable[..., Columns], schema: str
) -> Callable:
    """Wrap ``func(table)``, which returns a dict of arrays, for use with a grouped ``applyInArrow``."""
    add_package_to_worker_path(spark)
    arrow_schema = to_arrow_schema(_to_struct_type(schema))
    return lambda table: to_arrow_table(func(table), arrow_schema)


def map_groups(
    func: Callable[..., Columns], schema: str, keys: Sequence[str], *dfs: DataFrame
) -> DataFrame:
    """Apply ``func`` to each group of one DataFrame, or to each cogroup of two, grouped by ``keys``.

    Intended for groups that are compute-heavy for their size, so the explicit repartition prevents AQE coalescing.
    """
    spark = dfs[0].sparkSession
    add_package_to_worker_path(spark)
    arrow_schema = to_arrow_schema(_to_struct_type(schema))
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    first, *rest = (df.repartition(n_partitions, *keys).groupBy(*keys) for df in dfs)
    if rest:
        return first.cogroup(*rest).applyInArrow(
            lambda left, right: to_arrow_table(func(left, right), arrow_schema), schema
        )
    return first.applyInArrow(
        lambda table: to_arrow_table(func(table), arrow_schema), schema
    )


def to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return pa.table(
        [_to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def derive_columns(
    df: DataFrame,
    text_col: str,
    func: Callable[[pa.Array], Columns],
    schema: str,
    keep_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``keep_cols`` (default: all columns) followed by the columns that ``func`` derives from each slice's texts.

    A derived column replaces an input column of the same name.
    """
    derived_schema = _to_struct_type(schema)
    derived_names = {name.lower() for name in derived_schema.names}
    passthrough_cols = [
        name
        for name in (df.columns if keep_cols is None else keep_cols)
        if name.lower() not in derived_names
    ]
    aliases = [
        "text" if name == text_col else f"carried_{i}"
        for i, name in enumerate(passthrough_cols)
    ]
    input_df = df.select(
        *(
            column(name).alias(alias)
            for name, alias in {
                text_col: "text",
                **dict(zip(passthrough_cols, aliases)),
            }.items()
        )
    )
    fields = [StructField(alias, input_df.schema[alias].dataType) for alias in aliases]
    fields += [
        StructField(f"derived_{field.name}", field.dataType) for field in derived_schema
    ]

    def process_slice(batch: pa.RecordBatch) -> Columns:
        results = {
            f"derived_{name}": values for name, values in func(batch["text"]).items()
        }
        return {alias: batch[alias] for alias in aliases} | results

    return map_slices(input_df, process_slice, StructType(fields)).toDF(
        *passthrough_cols, *derived_schema.names
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` as an Arrow binary array without copying, with one value between each pair of consecutive ``offsets``."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def from_binary_array(
    values: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values and their offsets, inverting :func:`to_binary_array`. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return data, (offsets - offsets[0]) // data.itemsize


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def _release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise hold their peak allocation."""
    pa.default_memory_pool().release_unused()
    # The system pool uses the same allocator as NumPy.
    pa.system_memory_pool().release_unused()


def _to_struct_type(schema: StructType | str) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def _to_arrow_array(values: object, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
