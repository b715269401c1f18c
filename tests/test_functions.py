"""Test cleansing rules, strict parsing and exact monetary arithmetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tests.odd_tables import INFINITY, NAN
from tests.support import make_df
from tillhouse.functions import cleansing, money
from tillhouse.functions.parsing import parse_as


def apply(spark, column_fn, dtype: str, inputs: list) -> list:
    df = make_df(spark, list(enumerate(inputs)), place="bigint", value=dtype)
    return [
        result
        for _, result in sorted(df.select("place", column_fn(df.value)).collect())
    ]


@pytest.mark.parametrize(
    ("rule", "kind", "cases"),
    [
        (
            cleansing.standardize_customer_type,
            "string",
            {
                " reg ": "Regular",
                "p": "Premium",
                "\tP": "Unknown",
                "": "Unknown",
                None: "Unknown",
            },
        ),
        (
            cleansing.standardize_gender,
            "string",
            {
                "m": "Male",
                "Female ": "Female",
                "F\xa0": "Other",
                "x": "Other",
                None: "Other",
            },
        ),
        (
            cleansing.validate_age,
            "bigint",
            {17: None, 18: 18, 120: 120, 121: None, None: None},
        ),
        (cleansing.floor_count, "bigint", {-1: 0, None: 0, 3: 3}),
        (cleansing.floor_price, "double", {-1.0: 0, None: None, 3.0: 3}),
        (
            cleansing.validate_rating,
            "double",
            {-1.0: 0, 5.0: 5, 5.1: 0, NAN: 0, None: 0},
        ),
        (
            cleansing.is_positive_amount,
            "double",
            {
                0.01: True,
                0.0: False,
                -1.0: False,
                NAN: False,
                INFINITY: False,
                None: False,
            },
        ),
    ],
)
def test_cleansing_rule(spark, rule, kind, cases):
    assert apply(spark, rule, kind, list(cases)) == list(cases.values())


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        (
            "bigint",
            {"-7": -7, "007": 7, str(2**63 - 1): 2**63 - 1},
            ["2.5", "1\n", str(2**63)],
        ),
        (
            "double",
            {"1.5": 1.5, "-2": -2, "1e3": 1000},
            ["1,5", "1d", "NaN", "Infinity", "1e999"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2020", "2020-1-2", "1/2/2020"],
        ),
        ("boolean", {"true": True, "false": False}, ["y", "1", "maybe"]),
    ],
)
def test_parses_valid_strings_and_returns_null_for_invalid(
    spark, kind, accepted, refused
):
    parsed = apply(
        spark, lambda col: parse_as(col, kind), "string", [*accepted, *refused, ""]
    )
    assert parsed == [*accepted.values(), *[None] * (len(refused) + 1)]


def test_to_cents_rounds_decimal_representation_half_up(spark):
    rng = Random(1)
    amounts = [1.005, 2.675, 0.004, 0.005, 1e-9, 1e15, 123456789012.345]
    amounts += [rng.randrange(10 ** rng.randint(1, 14)) / 1000 for _ in range(5000)]
    expected = [
        int((Decimal(repr(a)) * 100).quantize(1, ROUND_HALF_UP)) for a in amounts
    ]
    assert apply(spark, money.to_cents, "double", amounts) == expected


@pytest.mark.parametrize("amounts", [[1e17], [1e300, 5.0], [9e16, 9e16]])
def test_aggregates_cents_beyond_int64_range(spark, amounts):
    orders_df = make_df(spark, [(amount,) for amount in amounts], total_amount="double")
    metrics_df = orders_df.agg(
        money.sum_revenue_cents(), count("*").alias("orders")
    ).select(
        money.cents_to_amount("cents"),
        money.rounded_mean("cents", "orders"),
        money.rounded_percent(F.col("cents") / 4, "cents"),
    )
    assert metrics_df.first() == pytest.approx(
        (sum(amounts), sum(amounts) / len(amounts), 25), 1e-15
    )


def test_large_revenue_sum_preserves_cent_precision(spark):
    orders_df = make_df(
        spark, [(7e13,)] + [(0.01,)] * 1001, total_amount="double"
    ).repartition(5)
    assert orders_df.agg(money.sum_revenue_cents()).first().cents == 7 * 10**15 + 1001


def test_percentages_round_half_up_without_overflow(spark):
    rows = [(1, 800), (1, 3), (2**62, 2**63 - 1), (5, 0)]
    percent_df = make_df(spark, rows, part="bigint", whole="bigint").select(
        money.rounded_percent("part", "whole")
    )
    assert [percent for (percent,) in percent_df.collect()] == [0.13, 33.33, 50.0, None]


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    fractions = [
        (10**17 + 1, 10**17),
        (10**17 + 2, 10**17 + 1),
        (1, 1),
        (2, 6),
        (1, 3),
        (7, 2),
    ]
    keyed_df = make_df(spark, fractions, a="bigint", b="bigint").withColumn(
        "key", money.fraction_sort_key("a", "b")
    )
    sorted_fractions = [
        Fraction(row.a, row.b) for row in keyed_df.orderBy("key").collect()
    ]
    assert sorted_fractions == sorted(Fraction(*pair) for pair in fractions)
    assert keyed_df.agg(count_distinct("key")).first()[0] == len(set(sorted_fractions))
