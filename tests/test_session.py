"""Test Spark session configuration and shared scratch paths."""

from types import SimpleNamespace

import pytest

from tillhouse.session import build_session, new_scratch_path


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "stage")
    second = new_scratch_path(spark, "stage")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, getLocalProperty={}.get
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "stage")


def test_build_session_preserves_existing_tuning_config(spark):
    config_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    default = spark.conf.get(config_key)
    spark.conf.set(config_key, "1m")
    try:
        assert (default, build_session().conf.get(config_key)) == ("64m", "1m")
    finally:
        spark.conf.set(config_key, default)
