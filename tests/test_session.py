from pathlib import Path
from types import SimpleNamespace

import pytest

from starmart import scratch, session
from tests.helpers import rows


def test_materialize_writes_to_checkpoint_dir(spark):
    df = scratch.materialize(spark.range(3))
    assert rows(df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_failed_job_cleans_up_only_its_own_intermediates(spark):
    existing_df = scratch.materialize(spark.range(1))
    scratch_dir = Path(scratch.shared_folder(spark))
    existing_paths = set(scratch_dir.iterdir())
    with pytest.raises(InterruptedError), scratch.discarding_intermediates():
        assert rows(scratch.materialize(existing_df)) == [(0,)]
        raise InterruptedError
    assert set(scratch_dir.iterdir()) == existing_paths
    assert rows(existing_df) == [(0,)]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    actions = [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, actions)
    assert results == [3]
