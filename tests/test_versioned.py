"""Tests for as-of joins of orders to dimension versions: correctness and shuffle size."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrame

from tests.support import (
    assert_matches_sql,
    bronze,
    make_bronze_records,
    make_df,
    plan_of,
    values,
    write_tables,
)
from tillhouse.audits.history import build_scd2_history
from tillhouse.entities import CUSTOMER, ORDER, PRODUCT
from tillhouse.operators import asof
from tillhouse.plans.layers import versioned_star_schema


@pytest.fixture
def join_sides(spark, monkeypatch) -> list[tuple[DataFrame, DataFrame]]:
    """Capture the left and right DataFrames of every join in a test."""
    captured, df_class = [], type(spark.range(0))
    original_join = df_class.join

    def capture_join(left, right, *args):
        captured.append((left, right))
        return original_join(left, right, *args)

    monkeypatch.setattr(df_class, "join", capture_join)
    return captured


def test_hot_and_null_keys_are_bucketed_without_replicating_all_versions(
    spark, tmp_path, join_sides
):
    customers = [{"ingestion_timestamp": datetime(2020, 1, 1)}] * 999 + [{}]
    orders = [
        {
            "customer_id": customer_id,
            "transaction_date": date(2020, 1, 1) + timedelta(i),
        }
        for i in range(1, 1001)
        for customer_id in (i, 1, None)
    ]
    data_dir = write_tables(
        tmp_path,
        raw_customer=make_bronze_records(CUSTOMER, customers),
        raw_order=make_bronze_records(ORDER, orders),
    )
    assert_matches_sql(
        versioned_star_schema(spark, data_dir), "versioned_star_schema", data_dir
    )
    facts_df, versions_df = join_sides[0]
    assert versions_df.count() < 1.5 * len(customers)
    for skewed_key_filter in ("customer_id = 1", "customer_id IS NULL"):
        assert (
            len(set(values(facts_df.filter(skewed_key_filter), "_fact_bucket")))
            >= 1000 // 128
        )


def test_as_of_join_handles_null_duplicate_and_same_day_rows(spread_spark, tmp_path):
    load_times = [
        datetime(2022, 5, 1, 8),
        datetime(2022, 5, 1, 9),
        datetime(2023, 5, 1, 23),
    ]
    customers = [
        {"customer_id": customer_id, "country": country, "ingestion_timestamp": ts}
        for customer_id in (1, 2, 3)
        for country, ts in zip([None, "Peru", None], load_times[customer_id - 1 :])
    ]
    product_with_nulls = {
        "product_id": 1,
        "category": None,
        "price": None,
        "is_active": None,
    }
    products = [product_with_nulls | {"ingestion_timestamp": ts} for ts in load_times]
    days = [
        ts.date() + timedelta(offset) for ts in load_times[1:] for offset in (-1, 0, 1)
    ]
    orders = [
        {"customer_id": key, "product_id": key, "transaction_date": day}
        for key in (None, 1, 2, 3, 9)
        for day in (None, date.min, *days, date.max)
    ]
    data_dir = write_tables(
        tmp_path,
        raw_customer=make_bronze_records(CUSTOMER, [*customers, {"customer_id": None}])
        * 2,
        raw_product=make_bronze_records(PRODUCT, [*products, {"product_id": None}]) * 2,
        raw_order=make_bronze_records(ORDER, orders) * 2,
    )
    result_df = versioned_star_schema(spread_spark, data_dir)
    assert_matches_sql(result_df, "versioned_star_schema", data_dir)


@pytest.mark.parametrize(
    ("hot_keys", "max_long_keys", "cut_keys"),
    [(None, 1, [1, 2, 3]), ([], 1, [3]), ([1, 9], 1, [1, 3]), ([], 0, [1, 2, 3])],
)
def test_bucketing_fewer_keys_preserves_matches_and_bounds_comparisons(
    spread_spark, monkeypatch, join_sides, hot_keys, max_long_keys, cut_keys
):
    monkeypatch.setattr(asof, "_MAX_LONG_KEYS", max_long_keys)
    days = [date(1969, 12, 15) + timedelta(offset) for offset in range(40)]
    changes = {1: days[5:6], 2: days[3:30:4], 3: days[10:30]}
    versions = [(key, day, day) for key in changes for day in changes[key]]
    facts = [(key, day) for key in (1, 2, 3, 9, None) for day in days]
    joined_df = asof.join_as_of(
        make_df(spread_spark, facts, key="bigint", day="date"),
        make_df(spread_spark, versions, key="bigint", since="date", version="date"),
        "key",
        "day",
        "since",
        bucket_days=7,
        how="left",
        hot_keys=hot_keys,
    )
    assert values(joined_df) == [
        (
            key,
            day,
            max(
                (since for since in changes.get(key, []) if since <= day), default=None
            ),
        )
        for key, day in facts
    ]
    bucket_sizes_df = join_sides[0][1].groupBy("_key", "_bucket").count()
    assert max(values(bucket_sizes_df, "count")) <= 7
    assert (
        values(bucket_sizes_df.groupBy("_key").count().filter("count > 1"), "_key")
        == cut_keys
    )


def test_scd2_history_does_not_shuffle_attributes_twice(spark):
    plan = plan_of(build_scd2_history(bronze(spark, PRODUCT, [{}]), PRODUCT))
    assert "struct(" not in plan[plan.index("Exchange") :]
