"""Tests for configuration handling on an externally created SparkSession."""

from types import SimpleNamespace

import pytest

from tallymill.schemas import AUDIT_ARRIVAL_ORDER
from tallymill.scratch import CHECKPOINT_DIR_SETTING, get_shared_root
from tallymill.sources.feeds import replay

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def make_fake_cluster_session(conf, checkpoint_dirs):
    """Return a fake YARN session that records `setCheckpointDir` calls in `checkpoint_dirs`."""
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    assert (
        get_shared_root(
            make_fake_cluster_session(
                {CHECKPOINT_DIR_SETTING: "hdfs:///work"}, checkpoint_dirs
            )
        )
        == "hdfs:///work"
    )
    assert checkpoint_dirs == ["hdfs:///work"]


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_shared_root(make_fake_cluster_session({}, []))


@pytest.mark.parametrize("chosen", [None, "300"])
def test_replay_lowers_shuffle_partitions_only_when_unset(spark, awkward_dir, chosen):
    session = spark.newSession()
    session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    if chosen:
        session.conf.set(SHUFFLE_PARTITIONS_KEY, chosen)
    fallback_partitions = str(min(200, spark.sparkContext.defaultParallelism))
    with replay(session, awkward_dir, "usage_events", AUDIT_ARRIVAL_ORDER):
        assert session.conf.get(SHUFFLE_PARTITIONS_KEY) == (
            chosen or fallback_partitions
        )
    assert session.conf.get(SHUFFLE_PARTITIONS_KEY, None) == chosen
