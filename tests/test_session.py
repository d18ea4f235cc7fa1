from unittest.mock import Mock

import pytest

from tillbook.session import (
    tune_task_sizes,
    get_checkpoint_dir,
    task_size_settings,
    temporary_settings,
)


def cluster_session(checkpoint_dir):
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf = {"spark.checkpoint.dir": checkpoint_dir}
    return session


def test_checkpoint_dir_is_read_from_cluster_config():
    assert get_checkpoint_dir(cluster_session("hdfs:///scratch/")) == "hdfs:///scratch"


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session(None))


def test_temporary_settings_are_reverted_after_error(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.minPartitionNum": "3",
    }
    with pytest.raises(KeyError), temporary_settings(spark, settings):
        assert [spark.conf.get(key) for key in settings] == ["3", "3"]
        raise KeyError
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]


@pytest.mark.parametrize(
    "megabytes, before, after",
    [
        (16, ["128MB", "4m", "67108864b", "1"], ["128MB", "4m", "67108864b", "1"]),
        (
            4000,
            ["128MB", "4m", "67108864b", "200"],
            ["16777216", "524288", "33554432", "500"],
        ),
        (4000, ["1m", "64k", "16k", "900"], ["1m", "64k", "16k", "900"]),
    ],
)
def test_tuning_adds_parallelism_for_large_inputs_and_never_increases_task_size(
    spark, megabytes, before, after
):
    keys = [*task_size_settings(), "spark.sql.shuffle.partitions"]
    with temporary_settings(spark, dict(zip(keys, before))):
        tune_task_sizes(spark, megabytes * 2**20)
        assert [spark.conf.get(key) for key in keys] == after
