from unittest.mock import Mock

import pytest

from tallyspan.session import new_temp_path, ensure_checkpoint_dir, unless_configured


def make_mock_session(master, checkpoint_dir=None):
    """Return a mock SparkSession, since a process can have only one real master."""
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_temp_path_uses_configured_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///scratch/")
    assert new_temp_path(spark, "counts").startswith("hdfs:///scratch/counts-")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch/")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(make_mock_session(master))


def test_local_session_uses_default_checkpoint_dir():
    spark = make_mock_session("local[4]")
    spark.sparkContext.setCheckpointDir.assert_called_once_with(
        ensure_checkpoint_dir(spark)
    )


def test_defaults_preserve_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with unless_configured(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None
