"""Customer retention: cohorts, inactivity, churn and repurchase intervals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_compact,
    array_contains,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode_outer,
    get,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from tillhouse.functions.dates import days_between, month_start
from tillhouse.functions.money import (
    basis_points,
    divide_half_up,
    rounded_percent,
    cents_to_amount,
)
from tillhouse.operators.broadcasting import shuffle_if_large
from tillhouse.operators.frames import materialize
from tillhouse.operators.ordering import rank_top_n
from tillhouse.operators.periods import compare_periods, latest_date

ACTIVITY_DAYS = 30
LIFECYCLE_DAYS = 60
INACTIVE_DAYS = 90


def is_inactive(last_order: Column, cutoff_date: Column) -> Column:
    """Check whether a buyer last ordered before ``cutoff_date`` or has only undated orders."""
    return last_order.isNull() | (last_order < cutoff_date)


def last_order_date() -> Column:
    """Return an aggregate expression for the latest order date, aliased as ``last``."""
    return F.max("transaction_date").alias("last")


def inactive_customers(
    orders: DataFrame,
    customers: DataFrame,
    days: int = INACTIVE_DAYS,
    buyers: DataFrame | None = None,
    latest: Column | None = None,
) -> DataFrame:
    """Return customers who have ordered, but not within ``days`` of the latest order date.

    Pass ``buyers`` to reuse a materialized :func:`last_order_date` per customer id.
    """
    if buyers is None:
        buyers = materialize(orders.groupBy("customer_id").agg(last_order_date()))
    inactive = buyers.filter(
        is_inactive(col("last"), latest_date(buyers, "last", days, latest))
    )
    inactive = shuffle_if_large(inactive.select("customer_id"), ["customer_id"])
    return customers.join(inactive, "customer_id", "left_semi").select(
        "customer_id", col("name").alias("customer_name")
    )


def customer_retention_cohort(orders: DataFrame, horizon: int = 12) -> DataFrame:
    """Compute monthly retention rates for each first-purchase cohort.

    Months with no returning customers are null and excluded from the average. A cohort has
    one row for each month tied for its highest retention rate.
    """
    offsets = range(horizon + 1)
    # collect_set stays small: a buyer has few distinct months, regardless of order count.
    buyers = (
        orders.dropna(subset=["customer_id", "transaction_date"])
        .groupBy("customer_id")
        .agg(collect_set(month_start()).alias("months"))
        .withColumn("cohort_month", array_min("months"))
    )
    active_counts = [
        count_if(array_contains("months", add_months("cohort_month", k)))
        for k in offsets
    ]
    cohorts = buyers.groupBy("cohort_month").agg(array(*active_counts).alias("active"))
    rates = transform(
        "active", lambda n: when(n > 0, basis_points(n, col("active")[0]))
    )
    cohort_rates = cohorts.withColumn("rates", rates).withColumn(
        "later", array_compact(F.slice("rates", 2, horizon))
    )
    best_rate = array_max("later")
    rate_sum = aggregate("later", lit(0).cast("bigint"), lambda acc, rate: acc + rate)
    best_months = F.filter(
        sequence(lit(1), lit(horizon)), lambda k: col("rates")[k] == best_rate
    )
    return cohort_rates.select(
        "cohort_month",
        *((col("rates")[k] / 100.0).alias(f"month_{k}") for k in offsets),
        (divide_half_up(rate_sum, size("later")) / 100.0).alias(
            f"avg_retention_1_{horizon}"
        ),
        explode_outer(best_months.cast("array<bigint>")).alias("best_month"),
        (best_rate / 100.0).alias("best_retention"),
    )


def customer_activity_trend(
    orders: DataFrame, days: int = ACTIVITY_DAYS, latest: Column | None = None
) -> DataFrame:
    """Compare each recent buyer's order count in the latest and previous periods.

    Column names always use the default period, so changing ``days`` does not break dashboards.
    """
    orders_last = col("orders_last")
    orders_prev = col("orders_prev")
    return compare_periods(orders, "customer_id", days, latest).select(
        "customer_id",
        orders_last.alias("num_orders_last_30"),
        orders_prev.alias("num_orders_prev_30"),
        (orders_last - orders_prev).alias("diff_prev_last_orders"),
        when(orders_last == 0, "Churned").otherwise("Active").alias("customer_status"),
    )


def _classify_lifecycle_status(
    orders: DataFrame, days: int, latest: Column | None = None
) -> DataFrame:
    status = (
        when(col("orders_last") == 0, "Churned")
        .when(col("orders_prev") == 0, "New")
        .otherwise("Active")
    )
    period_totals = compare_periods(orders, "customer_id", days, latest)
    return period_totals.withColumn("customer_status", status)


def customer_lifecycle_snapshot(
    orders: DataFrame, days: int = LIFECYCLE_DAYS, latest: Column | None = None
) -> DataFrame:
    """Return each recent buyer's spend in the last two periods, labelled Active, Churned or New."""
    return _classify_lifecycle_status(orders, days, latest).select(
        "customer_id",
        cents_to_amount("cents_last").alias("spend_last_60"),
        cents_to_amount("cents_prev").alias("spend_prev_60"),
        col("orders_last").alias("orders_last_60"),
        col("orders_prev").alias("orders_prev_60"),
        cents_to_amount(col("cents_prev") - col("cents_last")).alias("spend_drop"),
        "customer_status",
    )


def count_customers_by_status(
    orders: DataFrame, customers: DataFrame, days: int = LIFECYCLE_DAYS
) -> DataFrame:
    """Count buyers and sum spend by country and status. Unmatched buyers have a null country."""
    status_counts = (
        _classify_lifecycle_status(orders, days)
        .filter(col("customer_id").isNotNull())
        .join(customers, "customer_id", "left")
        .groupBy("country", "customer_status")
        .agg(
            count("*").alias("customers"),
            cents_to_amount(F.sum("cents_last")).alias("spend_last_60"),
            cents_to_amount(F.sum("cents_prev")).alias("spend_prev_60"),
        )
    )
    country_total = F.sum("customers").over(Window.partitionBy("country"))
    return status_counts.withColumn(
        "customer_pct", rounded_percent("customers", country_total)
    )


def rank_customers_by_frequency_drop(
    orders: DataFrame, customers: DataFrame, days: int = ACTIVITY_DAYS, top_n: int = 10
) -> DataFrame:
    """Return the buyers with the largest drop in order count between the last two periods.

    Buyers missing from ``customers`` are included.
    """
    order_drops = (
        compare_periods(orders, "customer_id", days)
        .withColumn("order_drop", col("orders_prev") - col("orders_last"))
        .filter(col("customer_id").isNotNull() & (col("order_drop") > 0))
    )
    top_drops = materialize(
        rank_top_n(order_drops, [desc("order_drop"), "customer_id"], top_n)
    )
    matched_customers = customers.join(top_drops, "customer_id", "left_semi")
    return top_drops.join(matched_customers, "customer_id", "left").select(
        "place",
        "customer_id",
        col("name").alias("customer_name"),
        col("orders_last").alias("num_orders_last_30"),
        col("orders_prev").alias("num_orders_prev_30"),
        "order_drop",
    )


def compute_repurchase_intervals(orders: DataFrame) -> DataFrame:
    """Summarize the gaps between each repeat buyer's purchase dates and flag overdue buyers.

    A buyer is overdue when the time since their last purchase exceeds their longest gap. Their
    distinct dates fit in one row because the array is bounded by the date range, not order count.
    """
    dates, gaps = col("days"), col("gaps")
    gap_count = size(gaps)
    date_diffs = transform(
        F.slice(dates, 2, size(dates)),
        lambda day, index: days_between(dates[index], day),
    )
    middle_sum = get(gaps, shiftright(gap_count - 1, 1)) + get(
        gaps, shiftright(gap_count, 1)
    )
    buyers = materialize(
        orders.groupBy("customer_id")
        .agg(sort_array(collect_set("transaction_date")).alias("days"))
        .withColumn("gaps", sort_array(date_diffs))
        .select(
            "customer_id",
            size(dates).cast("bigint").alias("purchase_days"),
            try_divide(
                days_between(array_min(dates), array_max(dates)), gap_count
            ).alias("mean_gap_days"),
            (middle_sum / 2).alias("median_gap_days"),
            array_max(gaps).alias("max_gap_days"),
            array_max(dates).alias("last"),
        )
    )
    return (
        buyers.filter(col("customer_id").isNotNull() & (col("purchase_days") >= 2))
        .withColumn(
            "days_since_last", days_between("last", latest_date(buyers, "last"))
        )
        .withColumn("is_overdue", col("days_since_last") > col("max_gap_days"))
        .drop("last")
    )
