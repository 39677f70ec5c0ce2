from pathlib import Path

import pytest

from citymart.scratch import materialize, workspace


def list_input_files(df) -> list[Path]:
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def test_workspace_cleans_up_only_its_own_files_on_error(spark):
    with pytest.raises(ZeroDivisionError), workspace(spark, "test") as checkpoint:
        intermediate_df = checkpoint(spark.range(3))
        files = list_input_files(intermediate_df)
        result_df = materialize(intermediate_df)
        assert files and all(file.exists() for file in files)
        raise ZeroDivisionError
    assert not any(file.exists() for file in files) and result_df.count() == 3


def test_materialize_preserves_session_config_and_checkpoint_dir(spark):
    initial_state = spark.conf.getAll, spark.sparkContext.getCheckpointDir()
    materialize(spark.range(3).repartition(2))
    assert (spark.conf.getAll, spark.sparkContext.getCheckpointDir()) == initial_state
