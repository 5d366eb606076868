"""Tests for session configuration and scratch directory selection."""

from types import SimpleNamespace

import pytest

from tallyhouse.session import broadcast_threshold, defaulting_to
from tallyhouse.sources import scratch
from tests.compare import local_path


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = local_path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = scratch.checkpoint(spark.range(3))
    assert (
        len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
        and df.count() == 3
    )
    assert all(
        str(checkpoint_dir) in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=stub_context, conf={}))


@pytest.mark.parametrize(
    ("setting", "n_bytes"), [("-1", -1), ("900b", 900), ("2MB", 2 * 1024**2)]
)
def test_broadcast_threshold_is_read_from_session_config(
    spark, settings, setting, n_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": setting})
    assert broadcast_threshold(spark) == n_bytes


def test_defaults_do_not_override_user_config_and_are_unset_on_exit(spark):
    user_set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with defaulting_to(spark, {user_set_key: "3", unset_key: "5"}):
        assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(user_set_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
