"""Make this package importable on the Python workers that run Arrow functions."""

import os
from pathlib import Path

from pyspark.sql import SparkSession


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the project root to the workers' ``PYTHONPATH`` so that a source checkout works in local mode.

    On a cluster, install the package on the executors or pass it with ``--py-files``.
    """
    worker_env = spark.sparkContext.environment
    project_root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if project_root not in paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*paths, project_root])
