"""Test physical plan properties that only matter at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    repeat,
    sequence,
    size,
    spark_partition_id,
    when,
)

from tests.support import plan_of, sample_dir, values
from tillhouse.entities import ORDER
from tillhouse.marts.publishing import MARTS
from tillhouse.models.recommendations import Recommender
from tillhouse.operators.broadcasting import BROADCAST_LIMIT_KEY
from tillhouse.operators.frames import spread
from tillhouse.operators.itemsets import explode_first_items
from tillhouse.operators.joins import (
    lookup,
    aggregate_and_lookup,
    key_frequencies_from_counts,
)
from tillhouse.operators.periods import last_days
from tillhouse.plans.catalogue import get_jobs
from tillhouse.session import run_in_parallel
from tillhouse.sources.tables import get_bronze_path, read_bronze, stream_bronze
from tillhouse.streaming.feed import consume_available
from tillhouse.warehouse.tables import KeyedTable


@pytest.fixture(scope="module")
def mart_plans(spread_spark, odd_dir) -> dict[str, str]:
    marts = run_in_parallel(
        spread_spark, lambda name: get_jobs()[name](spread_spark, odd_dir), MARTS
    )
    return dict(zip(MARTS, map(plan_of, marts)))


def test_marts_require_no_broadcasts_cross_joins_or_python_udfs(mart_plans):
    expensive_operators = re.compile("Broadcast|Cartesian|Python|InPandas|InArrow")
    assert [
        name for name, plan in mart_plans.items() if expensive_operators.search(plan)
    ] == []


@pytest.mark.parametrize(("name_length", "is_broadcast"), [(10, True), (10_000, False)])
def test_dimension_broadcast_depends_on_measured_size(spark, name_length, is_broadcast):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    session.conf.set(BROADCAST_LIMIT_KEY, "50000")
    dimension = session.range(100).withColumn("name", repeat(lit("x"), name_length))
    joined = lookup(session.range(1000), dimension, "id", "left")
    assert ("Broadcast" in plan_of(joined)) == is_broadcast
    assert joined.agg(F.count("*"), F.count("name")).first() == (1000, 100)


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_skew_join_applies_when_dimension_is_grouped_by_join_key(spark, key_type):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_LIMIT_KEY, "0")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "50")
    row_id = col("id")
    facts = session.range(0, 60_000, numPartitions=8).withColumn(
        "key", when(row_id % 3 == 0, 0).otherwise(row_id).cast(key_type)
    )
    dimension = (
        session.range(60_000).groupBy(F.abs(row_id).cast(key_type).alias("key")).count()
    )
    joined = lookup(facts, dimension, "key").agg(F.sum(row_id * col("count")))
    assert joined.collect()[0][0] == sum(range(60_000))
    assert "skew=true" in plan_of(joined)


def test_hot_key_is_aggregated_across_tasks_and_key_frequencies_do_not_affect_results(
    spread_spark,
):
    def aggregate(df):
        return df.groupBy("key", "day").count()

    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 7 > 0, row_id % 50)
    facts = spread_spark.range(3000).select(
        key.alias("key"), (row_id % 31).alias("day")
    )
    dimension = spread_spark.range(40).select(
        row_id.alias("key"), (-row_id).alias("label")
    )
    expected = values(lookup(aggregate(facts), dimension, "key"))
    for key_frequencies in (facts.limit(0), facts.where("key = 5"), None):
        joined = aggregate_and_lookup(
            facts, aggregate, dimension, "key", key_frequencies
        )
        assert values(joined) == expected

    def aggregate_with_partition_id(df):
        return aggregate(df).withColumn("task", spark_partition_id())

    key_partitions = values(
        aggregate_and_lookup(facts, aggregate_with_partition_id, dimension, "key"),
        "key",
        "task",
    )
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) == 3


def test_key_frequencies_from_counts_identify_hot_keys(spread_spark):
    def aggregate_with_partition_id(df):
        return df.groupBy("key", "day").count().withColumn("task", spark_partition_id())

    row_id = col("id")
    facts = spread_spark.range(3000).select(
        (row_id % 10).alias("key"), (row_id % 31).alias("day")
    )
    counts = spread_spark.range(10).select(
        row_id.alias("key"), (row_id * 10**6).alias("rows")
    )
    key_frequencies = key_frequencies_from_counts(counts, "key", "rows")
    joined = aggregate_and_lookup(
        facts, aggregate_with_partition_id, counts, "key", key_frequencies
    )
    tasks_per_key = joined.groupBy("key").agg(count_distinct("task"), F.sum("count"))
    assert values(tasks_per_key) == [
        (key, 3 if key >= 8 else 1, 300) for key in range(10)
    ]


def test_bucketed_base_is_not_shuffled_on_merge_or_read(spread_spark, tmp_path):
    schema, base_size = {"id": "bigint"}, 800
    table = KeyedTable(spread_spark, str(tmp_path), schema, ["id"], buckets=8)
    table.merge(spread_spark.range(base_size), 0)
    table.merge(spread_spark.range(base_size - 2, base_size + 3), 1)
    for df, expected_count in [
        (table.read(), base_size + 3),
        (spread_spark.sql(table.as_sql(["id"])), base_size + 3),
        (table.replaced(1), 2),
    ]:
        plan = plan_of(df)
        assert plan.count("Bucketed: true") == 1
        assert plan.count("Exchange") == plan.count(
            "Join"
        ), "only the small side of each join"
        assert df.count() == expected_count


def test_last_days_filter_is_pushed_down_to_order_scan(spark, odd_dir):
    recent = last_days(read_bronze(spark, odd_dir, ORDER), 30)
    recent.collect()
    assert "GreaterThanOrEqual(transaction_date," in plan_of(recent, "formatted")


def test_spread_uses_all_cores_and_scales_partitions_with_input(spark):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    for row_count, num_partitions in ((10, cores), (10**12, 5000)):
        assert f", {num_partitions}), REPARTITION_BY_NUM" in plan_of(
            spread(session.range(row_count), "id")
        )


def test_batch_handlers_keep_adaptive_execution(spark, odd_dir, tmp_path):
    plans = []
    stream = stream_bronze(spark, get_bronze_path(odd_dir, ORDER), ORDER)
    consume_available(
        stream,
        str(tmp_path),
        lambda batch_df, _: plans.append(plan_of(batch_df.distinct())),
    )
    assert ["AdaptiveSparkPlan" in plan for plan in plans] == [True]


def test_large_basket_is_exploded_across_tasks(spark):
    sizes = when(col("id") == 0, 1500).otherwise(60)
    baskets = spark.range(100).select(
        col("id").alias("owner"),
        lit(0).alias("basket"),
        sequence(lit(1), sizes).alias("rest"),
    )
    exploded = explode_first_items(baskets, pairs_per_stripe=1000).withColumn(
        "task", spark_partition_id()
    )
    pairs_per_task = [
        count
        for _, count in exploded.groupBy("task").agg(F.sum(size("rest"))).collect()
    ]
    assert sum(pairs_per_task) == 1500 * 1499 / 2 + 99 * 60 * 59 / 2
    assert max(pairs_per_task) < 1.5 * sum(pairs_per_task) / len(pairs_per_task)


def test_recommender_broadcasts_top_ranked_products(spread_spark, tmp_path):
    model = Recommender(spread_spark, str(tmp_path), tastes=2, passes=0)
    cut_off = date(2024, 1, 1)
    history = model.summarize(read_bronze(spread_spark, sample_dir("sf0.001"), ORDER))
    model.train(history, cut_off)
    assert plan_of(model.predict(history, cut_off)).count("BroadcastHashJoin") == 1
