"""Inventory metrics: stock cover, price realization and sales lost to stock-outs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    greatest,
    least,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from tillhouse.functions.cleansing import is_positive_amount
from tillhouse.functions.dates import days_between, load_date, month_start
from tillhouse.functions.money import (
    percent,
    sum_revenue_cents,
    scale_half_up,
    cents_to_amount,
    to_cents,
)
from tillhouse.operators.asof import join_as_of
from tillhouse.operators.frames import materialize, materialize_with_metrics
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.latest import get_latest_records
from tillhouse.operators.periods import last_days

COVER_DAYS = 30
BASELINE_DAYS = 30


def compute_stock_cover(
    orders: DataFrame, products: DataFrame, days: int = COVER_DAYS
) -> DataFrame:
    """Compute each active product's days of cover at its recent sales rate, or null if unsold."""
    units_sold = (
        last_days(orders, days)
        .filter(col("quantity") > 0)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    stock = col("stock_quantity")
    return (
        products.filter(col("is_active") & col("product_id").isNotNull())
        .join(units_sold, "product_id", "left")
        .select(
            "product_id",
            "category",
            stock,
            (stock * col("price")).alias("stock_value"),
            coalesce("units", lit(0)).alias("units_last_30"),
            (stock * (days + 1.0) / col("units")).alias("days_of_cover"),
        )
    )


def compute_price_realization(
    orders: DataFrame, bronze_products: DataFrame
) -> DataFrame:
    """Compare amounts paid with list prices as of the order date, per month and category.

    The latest product update of each day applies to that whole day. Orders without a positive
    quantity, or whose product had no valid price at the time, are excluded.
    """
    updates = bronze_products.filter(col("product_id").isNotNull()).withColumn(
        "day", load_date()
    )
    price_history = get_latest_records(updates, "product_id", "day").select(
        "product_id", "day", "category", "price"
    )
    sales = orders.filter(col("quantity") > 0).select(
        "product_id", "transaction_date", "quantity", to_cents().alias("paid")
    )
    priced_sales = (
        join_as_of(sales, price_history, "product_id", "transaction_date", "day")
        .filter(is_positive_amount(col("price")))
        .withColumn("listed", col("quantity") * to_cents("price"))
    )
    paid_cents = F.sum("paid")
    list_cents = F.sum("listed")
    return priced_sales.groupBy(month_start().alias("month_start"), "category").agg(
        count("*").alias("order_count"),
        count_if(col("paid") < col("listed")).alias("discounted_orders"),
        cents_to_amount(list_cents).alias("list_value"),
        cents_to_amount(paid_cents).alias("revenue"),
        percent(paid_cents, list_cents).alias("realization_pct"),
    )


def estimate_stock_out_lost_sales(
    episodes: DataFrame, orders: DataFrame, days: int = BASELINE_DAYS
) -> DataFrame:
    """Estimate the revenue lost in each stock-out as expected minus actual revenue.

    Expected revenue uses the sales rate over the ``days`` before the stock-out. An episode excludes
    its end date and is capped at the latest order date. Periods are deduplicated before the join to
    daily sales, so the date range bounds the rows per product on both sides.
    """
    daily_sales = orders.groupBy(col("product_id").alias("sold"), "transaction_date")
    daily_sales, metrics = materialize_with_metrics(
        daily_sales.agg(sum_revenue_cents()),
        latest=F.max(unix_date("transaction_date")),
    )
    start = col("start_date")
    latest = date_from_unix_date(lit(metrics["latest"]).cast("int"))
    max_duration = zeroifnull(days_between(start, latest) + 1)
    duration = least(days_between(start, col("ended_at").cast("date")), max_duration)
    period_keys = ["product_id", "start_date", "days_out"]
    episodes = materialize(
        episodes.withColumn("start_date", col("started_at").cast("date")).select(
            "product_id",
            "episode_number",
            start,
            greatest(duration, lit(0)).alias("days_out"),
        )
    )
    day_offset = days_between(start, "transaction_date")
    cents = col("cents")
    in_period = (
        (col("sold") == col("product_id"))
        & (day_offset >= -days)
        & (day_offset < col("days_out"))
    )
    period_revenue = (
        episodes.select(*period_keys)
        .distinct()
        .join(daily_sales, in_period)
        .groupBy(*period_keys)
        .agg(
            F.sum(when(day_offset < 0, cents)).alias("before"),
            F.sum(when(day_offset >= 0, cents)).alias("during"),
        )
    )
    baseline_cents = zeroifnull("before")
    actual_cents = zeroifnull("during")
    lost_cents = (
        scale_half_up(baseline_cents, col("days_out"), lit(days)) - actual_cents
    )
    return join_null_safe(episodes, period_revenue, period_keys, "left").select(
        *episodes.columns,
        cents_to_amount(baseline_cents).alias("revenue_before"),
        cents_to_amount(actual_cents).alias("revenue_during"),
        cents_to_amount(greatest(lost_cents, lit(0))).alias("lost_revenue"),
    )
