from types import SimpleNamespace

import pytest

from shoptrail.storage import (
    CHECKPOINT_SETTING,
    Location,
    materialize,
    shared_folder,
    temporary_steps,
)


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    """Return a minimal SparkSession stub for testing `shared_folder`."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        shared_folder(
            make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///checkpoints/"})
        )
        == "hdfs:///checkpoints"
    )


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(make_stub_session("yarn", {}))


def test_local_session_creates_and_reuses_checkpoint_dir():
    session = make_stub_session("local[2]", {})
    assert (
        shared_folder(session)
        == shared_folder(session)
        == session.sparkContext.getCheckpointDir()
    )


def test_materialized_dataframe_is_read_from_shared_folder(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_temporary_steps_cleans_up_only_its_own_files_even_on_error(spark):
    def materialize_step() -> Location:
        return Location(spark, materialize(spark.range(1)).inputFiles()[0])

    existing_file = materialize_step()
    with temporary_steps():
        outer_file = materialize_step()
        with pytest.raises(InterruptedError), temporary_steps():
            inner_file = materialize_step()
            raise InterruptedError
        assert outer_file.is_file() and not inner_file.is_file()
    assert existing_file.is_file() and not outer_file.is_file()
