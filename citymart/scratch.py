"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written there instead of being cached on executors, so losing an executor
only requires retrying its tasks.
"""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from citymart.sources.files import FileSystem

type Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_ref_counts: Counter = Counter()
_cleanup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session in one process may leave it unset."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _create_local_temp_dir()


def unique_name() -> str:
    return uuid.uuid4().hex[:16]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/citymart/{purpose}-{unique_name()}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back.

    This truncates the lineage and lets the optimizer plan later joins using the actual data size. The files
    are kept because the caller reads them later; for intermediate results within a job, use :func:`workspace`.
    """
    return _materialize_to_parquet(new_scratch_path(df.sparkSession, "step"), df)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose files are deleted when the context exits."""
    folder = new_scratch_path(spark, purpose)
    with FileSystem(spark, folder).own_folder(folder):
        yield partial(_materialize_in_subdir, folder)


def _materialize_in_subdir(folder: str, df: DataFrame) -> DataFrame:
    return _materialize_to_parquet(f"{folder}/{unique_name()}", df)


def _materialize_to_parquet(folder: str, df: DataFrame) -> DataFrame:
    with _eager_shuffle_cleanup(df.sparkSession):
        df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection.

    Does nothing if the session already sets the option explicitly.
    """
    with _cleanup_lock:
        manages_conf = (
            _cleanup_ref_counts[spark] > 0
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
        )
        if manages_conf:
            _cleanup_ref_counts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if manages_conf:
            with _cleanup_lock:
                _cleanup_ref_counts[spark] -= 1
                if not _cleanup_ref_counts[spark]:
                    del _cleanup_ref_counts[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


@cache
def _create_local_temp_dir() -> str:
    return "file://" + tempfile.mkdtemp(prefix="citymart-")
