from unittest.mock import Mock

import pytest

from landfall.session import (
    materialize,
    run_concurrently,
    new_scratch_path,
    get_checkpoint_dir,
)


def session_without_folder(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_scratch_paths_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark).startswith(checkpoint_dir)
    assert new_scratch_path(spark) != new_scratch_path(spark)
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_only_local_session_falls_back_to_temp_dir():
    local_session = session_without_folder("local[2]")
    checkpoint_dir = get_checkpoint_dir(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session_without_folder("yarn"))


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
