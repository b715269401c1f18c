"""Test that partition and broadcast sizes stay bounded as tables grow."""

import re

import pytest
from pyspark.sql.functions import format_string

from tests.support import plan_of, values
from tillhouse.audits import columns
from tillhouse.operators.broadcasting import BROADCAST_LIMIT_KEY
from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import rank_descending
from tillhouse.operators.sizing import (
    TARGET_TASK_BYTES,
    partition_by_size,
    create_sized_session,
)
from tillhouse.operators.upsert import get_matched_rows
from tillhouse.plans.catalogue import get_jobs

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def capture_return_values(monkeypatch, module, name: str) -> list:
    """Patch the named module function and return a list that collects its return values."""
    original, results = getattr(module, name), []

    def wrapper(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(module, name, wrapper)
    return results


def test_sized_session_scales_partitions_with_input_and_preserves_caller_config(spark):
    caller = spark.newSession()
    caller.conf.set(MAX_PARTITION_BYTES_KEY, "1m")
    caller.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    original_config = caller.conf.getAll
    sessions = [create_sized_session(caller, size) for size in (0, 2**30, 6 * 2**30)]
    assert [session.conf.get(SHUFFLE_PARTITIONS_KEY) for session in sessions] == [
        "8",
        "256",
        "1536",
    ]
    assert int(sessions[0].conf.get(MAX_PARTITION_BYTES_KEY)) == 2**20
    assert int(sessions[0].conf.get(ADVISORY_PARTITION_SIZE_KEY)) == TARGET_TASK_BYTES
    assert values(sessions[0].sql("SELECT current_timezone() AS zone")) == [
        "Asia/Tokyo"
    ]
    assert caller.conf.getAll == original_config


@pytest.mark.parametrize(("count", "is_broadcast"), [(5_000, True), (20_000, False)])
def test_keys_small_on_disk_but_large_in_memory_are_not_broadcast(
    spark, count, is_broadcast
):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, 2**20)
    key = format_string("T%012d", "id").alias("key")
    facts = session.range(10**9).select(key)
    keys = materialize(session.range(count).select(key))
    for joined in (lookup(facts, keys, "key"), get_matched_rows(facts, keys, ["key"])):
        assert ("Broadcast" in plan_of(joined)) == is_broadcast
    sample = session.range(count - 7, count + 7).select(key)
    assert (
        lookup(sample, keys, "key").count()
        == get_matched_rows(sample, keys, ["key"]).count()
        == 7
    )


def test_ranked_rows_are_never_the_broadcast_side(spark):
    ranked = rank_descending(spark.range(3), "id", "rank")
    assert "BuildLeft" not in plan_of(ranked)
    assert values(ranked) == [(0, 3), (1, 2), (2, 1)]


def test_partition_count_scales_with_source_size_above_session_default(spread_spark):
    small = spread_spark.range(10**5)
    unknown_size = spread_spark.createDataFrame([(1,)], "id bigint")
    large = spread_spark.range(2**27)
    joined = small.crossJoin(small.toDF("other"))
    for df, num_partitions in ((large, 256), (joined, 3), (unknown_size, 3)):
        assert f", {num_partitions}), REPARTITION_BY_NUM" in plan_of(
            partition_by_size(df, "id")
        )


def test_column_profile_uses_target_partition_size(spark, odd_dir, monkeypatch):
    profiles = capture_return_values(monkeypatch, columns, "column_profile")
    assert get_jobs()["bronze_column_profile"](spark, odd_dir).sparkSession is spark
    for config_key in (MAX_PARTITION_BYTES_KEY, ADVISORY_PARTITION_SIZE_KEY):
        assert [
            int(profile.sparkSession.conf.get(config_key)) for profile in profiles
        ] == [TARGET_TASK_BYTES] * 3
