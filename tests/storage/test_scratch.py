"""Tests that intermediate results are written to the cluster's shared checkpoint directory."""

from unittest.mock import Mock

import pytest

from tillhouse.storage.scratch import materialize, scratch_path


def session_without_checkpoint_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(session_without_checkpoint_dir(master), "anything")
