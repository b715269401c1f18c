"""Hand-computed cases for business rules that the reference SQL and marts could both get wrong."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from tests.support import bronze, make_df, values
from tillhouse.entities import CUSTOMER, ORDER, PRODUCT
from tillhouse.marts import customers, growth, products, retention, rfm, sales
from tillhouse.marts.totals import month_totals, product_totals
from tillhouse.operators.periods import last_days
from tillhouse.warehouse.gold import build_dim_date
from tillhouse.warehouse.recent import recent_orders

LATEST_ORDER_DATE = date(2023, 12, 31)


def make_order_days_ago(days: int | None, **fields) -> dict:
    """Build an order dated `days` days before LATEST_ORDER_DATE, or with a null date if None."""
    return {
        "transaction_date": (
            None if days is None else LATEST_ORDER_DATE - timedelta(days)
        ),
        **fields,
    }


def make_product_totals(spark, *revenues: float):
    """Build product totals where product n is named "P<n>" and has the nth revenue."""
    product_revenues = list(enumerate(revenues, start=1))
    orders = [
        {"product_id": product_id, "total_amount": revenue}
        for product_id, revenue in product_revenues
    ]
    catalogue = [{"name": f"P{product_id}"} for product_id, _ in product_revenues]
    return product_totals(
        bronze(spark, ORDER, orders), bronze(spark, PRODUCT, catalogue)
    )


def test_dim_date_covers_four_years_with_iso_weeks(spark):
    days = values(build_dim_date(spark))
    assert (len(days), days[0][0], days[-1][0]) == (
        1461,
        date(2020, 1, 1),
        LATEST_ORDER_DATE,
    )
    assert days[366] == (date(2021, 1, 1), 2021, 1, 1, "Jan", 53, 1)


def test_unit_price_is_null_when_net_quantity_is_zero(spark):
    orders = bronze(spark, ORDER, [{"quantity": 1}, {"quantity": -1}])
    daily = sales.daily_sales_analysis(
        orders, bronze(spark, CUSTOMER, [{}]), bronze(spark, PRODUCT, [{}])
    )
    assert values(daily, "avg_price_per_unit", "avg_transaction_value") == [
        (None, 10.0)
    ]


def test_only_calendar_overview_drops_null_and_out_of_range_dates(spark):
    overview = sales.sales_overview(
        bronze(
            spark,
            ORDER,
            [
                make_order_days_ago(None),
                make_order_days_ago(-1),
                make_order_days_ago(0),
            ],
        )
    )
    assert overview.count() == 3
    calendar_overview = sales.sales_overview_calendar(overview, build_dim_date(spark))
    assert values(calendar_overview, "transaction_date") == [LATEST_ORDER_DATE]


def test_seasonality_averages_each_month_over_years_with_sales(spark):
    amounts = {
        date(2021, 1, 5): 10.0,
        date(2022, 1, 5): 30.0,
        date(2022, 2, 5): 20.0,
        LATEST_ORDER_DATE: 10.0,
    }
    orders = [
        {"transaction_date": day, "total_amount": amount}
        for day, amount in amounts.items()
    ]
    assert values(
        sales.sales_monthly_seasonality(month_totals(bronze(spark, ORDER, orders)))
    ) == [
        ("Dec", 10.0, 20.0, 3),
        ("Feb", 20.0, 40.0, 1),
        ("Jan", 20.0, 40.0, 1),
    ]


def test_null_age_falls_into_oldest_bracket(spark):
    expected = [(24, "18-24"), (25, "25-34"), (54, "45-54"), (55, "55+"), (None, "55+")]
    ages = make_df(spark, expected, age="bigint")
    assert (
        values(ages.withColumn("bracket", customers.age_bracket(ages.age))) == expected
    )


def test_rfm_assigns_remainder_to_first_quintiles(spread_spark):
    orders = [
        {"customer_id": customer_id, "total_amount": 8.0 - customer_id}
        for customer_id in range(1, 8)
    ]
    scored = rfm.rfm_segmentation(bronze(spread_spark, ORDER, orders))
    assert values(scored, "customer_id", "f_score", "m_score") == list(
        zip(range(1, 8), [1, 1, 2, 2, 3, 4, 5], [5, 4, 3, 2, 2, 1, 1])
    )


def test_null_customer_id_counts_toward_rfm_quintiles(spark):
    spend = {1: 1.0, 2: 2.0, None: 2.0, 3: 3.0}
    orders = [
        {"customer_id": customer_id, "total_amount": amount}
        for customer_id, amount in spend.items()
    ]
    scored = rfm.rfm_segmentation(bronze(spark, ORDER, orders))
    assert values(scored, "customer_id", "rfm_code") == [
        (1, "111"),
        (2, "222"),
        (3, "334"),
    ]


def test_classify_segment_uses_first_matching_rule(spark):
    expected = {
        "555": "Champions",
        "551": "Loyal Customers",
        "515": "New Customers",
        "155": "Big Spenders",
        "151": "At Risk",
        "111": "Lost Customers",
        "333": "Regular Customers",
    }
    segments = [
        rfm.classify_segment(*map(lit, map(int, code))).alias(code) for code in expected
    ]
    assert spark.range(1).select(*segments).first().asDict() == expected


def test_inactivity_starts_on_day_91_and_requires_an_order(spark):
    orders = [
        make_order_days_ago(days, customer_id=customer_id)
        for customer_id, days in {9: 0, 1: 90, 2: 91, 3: None}.items()
    ]
    inactive = retention.inactive_customers(
        bronze(spark, ORDER, orders), bronze(spark, CUSTOMER, [{}] * 4)
    )
    assert values(inactive, "customer_id") == [2, 3]


def test_retention_cohort_skips_empty_months_and_keeps_ties(spark):
    customer_months = [(1, 1), (1, 2), (2, 1), (2, 4), (3, 6)]
    orders = [
        {"customer_id": c, "transaction_date": date(2023, month, 9)}
        for c, month in customer_months
    ]
    cohorts = retention.customer_retention_cohort(
        bronze(spark, ORDER, orders), horizon=3
    )
    assert values(cohorts) == [
        (date(2023, 1, 1), 100.0, 50.0, None, 50.0, 50.0, 1, 50.0),
        (date(2023, 1, 1), 100.0, 50.0, None, 50.0, 50.0, 3, 50.0),
        (date(2023, 6, 1), 100.0, *[None] * 6),
    ]


def test_activity_trend_uses_exact_period_boundaries_and_does_not_join_null_customers(
    spark,
):
    orders = [make_order_days_ago(days) for days in (30, 31, 60, 61)]
    orders += [make_order_days_ago(days, customer_id=None) for days in (0, 40)]
    assert values(retention.customer_activity_trend(bronze(spark, ORDER, orders))) == [
        (1, 1, 2, -1, "Active"),
        (None, 0, 1, -1, "Churned"),
        (None, 1, 0, 1, "Active"),
    ]


def test_top_three_products_include_ties(spark):
    top_products = products.top_products_by_category(
        make_product_totals(spark, 9.0, 8.0, 7.0, 7.0, 6.0)
    )
    assert values(top_products, "category_rank") == [1, 2, 3, 3]


def test_tied_revenues_have_equal_cumulative_share_in_contribution_but_not_pareto(
    spread_spark,
):
    totals = make_product_totals(spread_spark, 60.0, 20.0, 20.0)
    contribution = products.product_revenue_contribution(totals)
    assert values(contribution, "cumulative_share") == [60.0, 100.0, 100.0]
    pareto = products.category_pareto_analysis(totals)
    assert values(pareto, "product_id", "cumulative_share", "pareto_segment") == [
        (1, 60.0, "Top 80% Revenue Drivers"),
        (2, 80.0, "Top 80% Revenue Drivers"),
        (3, 100.0, "Long Tail"),
    ]


def test_growth_labels_compare_exact_cents(spark):
    amounts_by_status = {
        "Newly Selling": ([], [5.0]),
        "Discontinued": ([5.0], []),
        "Growing": ([5.0], [6.0]),
        "Declining": ([6.0], [5.0]),
        "Flat": ([0.1, 0.2], [0.3]),
    }
    orders = [
        make_order_days_ago(days, product_id=product_id, total_amount=amount)
        for product_id, period_amounts in enumerate(amounts_by_status.values(), start=1)
        for days, amounts in zip((45, 0), period_amounts)
        for amount in amounts
    ]
    trend = growth.product_revenue_growth(
        bronze(spark, ORDER, orders), bronze(spark, PRODUCT, [{}] * 5)
    )
    assert values(trend, "product_id", "product_status") == list(
        enumerate(amounts_by_status, start=1)
    )


@pytest.mark.parametrize("days_ahead", [0, 3, 7, 8, 4000])
def test_recent_orders_ignore_superseded_dates(spark, days_ahead):
    def ingested_in(month: int) -> dict:
        return {"ingestion_timestamp": datetime(2023, month, 28)}

    history = [
        make_order_days_ago(30, product_id=1, **ingested_in(1)),
        make_order_days_ago(31, product_id=2, **ingested_in(2)),
        make_order_days_ago(
            5, product_id=3, transaction_id="moved out", **ingested_in(3)
        ),
        make_order_days_ago(0, product_id=4, **ingested_in(4)),
        make_order_days_ago(
            -days_ahead, product_id=5, transaction_id="typo", **ingested_in(5)
        ),
        make_order_days_ago(
            300, product_id=6, transaction_id="moved out", **ingested_in(6)
        ),
        make_order_days_ago(10, product_id=7, transaction_id="typo", **ingested_in(7)),
    ]
    recent = last_days(recent_orders(bronze(spark, ORDER, history), 30), 30)
    assert values(recent, "product_id") == [1, 4, 7]


@pytest.mark.parametrize(
    "correction",
    [{"total_amount": 0.0}, make_order_days_ago(None), make_order_days_ago(400)],
)
def test_far_future_dates_do_not_widen_recent_orders_window(spark, correction):
    early_ingestion = {"ingestion_timestamp": datetime(2023, 1, 1)}
    future_order = make_order_days_ago(-4000, transaction_id="typo", product_id=4)
    first_version = future_order | {"total_amount": correction.get("total_amount", 1.0)}
    history = [
        make_order_days_ago(days, product_id=n, **early_ingestion)
        for n, days in enumerate([0, 30, 31], start=1)
    ]
    recent = recent_orders(
        bronze(spark, ORDER, [*history, first_version, future_order | correction]), 30
    )
    assert values(recent, "product_id") == [1, 2]
