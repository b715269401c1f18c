"""Product and category rankings and revenue concentration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, monthname, rank, when

from tillhouse.functions.dates import month_start, year_of
from tillhouse.functions.money import (
    fraction_sort_key,
    integer_divide,
    sum_revenue_cents,
    rounded_mean,
    rounded_percent,
    cents_to_amount,
)
from tillhouse.marts import totals
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import (
    grand_total,
    rank_descending,
    add_running_totals,
    add_descending_totals,
)
from tillhouse.operators.periods import last_days

VALUE_DAYS = 60
PARETO_PERCENT = 80


def product_value_performance(
    orders: DataFrame,
    products: DataFrame,
    days: int = VALUE_DAYS,
    latest: Column | None = None,
) -> DataFrame:
    """Rank every recently sold product by its exact mean transaction value."""
    recent_totals = totals.product_totals(
        last_days(orders, days, latest), products
    ).withColumn("mean", fraction_sort_key("cents", "orders"))
    return rank_descending(recent_totals, "mean", "value_rank").select(
        "product_id",
        col("name").alias("product_name"),
        "category",
        "brand",
        col("orders").alias("total_transactions"),
        cents_to_amount("cents").alias("total_revenue"),
        rounded_mean("cents", "orders").alias("avg_transaction_value"),
        col("units").alias("total_units_sold"),
        "value_rank",
    )


def monthly_top_revenue_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return the category with the highest revenue in each month, including ties."""
    return (
        lookup(
            totals.filter_dated_orders(orders),
            products.select("product_id", "category"),
            "product_id",
        )
        .groupBy(month_start().alias("month"), "category")
        .agg(sum_revenue_cents())
        .withColumn(
            "rank", rank().over(Window.partitionBy("month").orderBy(desc("cents")))
        )
        .filter(col("rank") == 1)
        .select(
            year_of("month").alias("year"),
            monthname("month").alias("month_name"),
            "category",
            cents_to_amount("cents").alias("revenue"),
        )
    )


def top_products_by_category(product_totals: DataFrame, top: int = 3) -> DataFrame:
    """Return the top product names by revenue in each category, including ties.

    Products with the same name are aggregated together. Spark applies the rank limit before the
    shuffle, so a large category sends only each task's top rows to its reducer.
    """
    rank_window = Window.partitionBy("category").orderBy(desc("cents"))
    return (
        product_totals.groupBy("category", col("name").alias("product_name"))
        .agg(*totals.sum_columns("cents"))
        .withColumn("rank", rank().over(rank_window))
        .filter(col("rank") <= top)
        .select(
            "category",
            "product_name",
            cents_to_amount("cents").alias("revenue"),
            col("rank").cast("bigint").alias("category_rank"),
        )
    )


def category_revenue_share(product_totals: DataFrame) -> DataFrame:
    """Compute each category's revenue and its share of the total."""
    category_totals = product_totals.groupBy("category").agg(
        *totals.sum_columns("cents")
    )
    return category_totals.select(
        "category",
        cents_to_amount("cents").alias("revenue"),
        rounded_percent("cents", grand_total("cents")).alias(
            "revenue_share_percentage"
        ),
    )


def product_revenue_contribution(product_totals: DataFrame) -> DataFrame:
    """Compute each product's revenue and the cumulative share of products earning as much or more."""
    ranked = add_descending_totals(product_totals, "cents", col("cents"))
    cumulative_cents = col("weight_above") + col("weight_tied")
    return ranked.select(
        "product_id",
        "name",
        "category",
        cents_to_amount("cents").alias("revenue"),
        rounded_percent(cumulative_cents, "total_weight").alias("cumulative_share"),
    )


def _compute_pareto_curve(product_totals: DataFrame) -> DataFrame:
    running_totals = add_running_totals(
        product_totals,
        order_by=[desc("cents"), "product_id"],
        weights={"cents": col("cents"), "products": lit(1)},
        partition_by=["category"],
    )
    return running_totals.withColumn(
        "cumulative_share", rounded_percent("running_cents", "total_cents")
    )


def category_pareto_analysis(
    product_totals: DataFrame, threshold: int = PARETO_PERCENT
) -> DataFrame:
    """Classify each category's products as revenue drivers or long tail.

    Drivers have a cumulative revenue share of at most ``threshold`` percent, so the product that
    crosses the threshold belongs to the long tail. Revenue ties are broken by product id.
    """
    is_driver = col("cumulative_share") <= threshold
    return _compute_pareto_curve(product_totals).select(
        "category",
        "product_id",
        "name",
        cents_to_amount("cents").alias("revenue"),
        "cumulative_share",
        when(is_driver, f"Top {threshold}% Revenue Drivers")
        .otherwise("Long Tail")
        .alias("pareto_segment"),
    )


def category_pareto_summary(
    product_totals: DataFrame, threshold: int = PARETO_PERCENT
) -> DataFrame:
    """Check whether each category's top 20% of products reach ``threshold`` percent of revenue."""
    top_quintile_size = integer_divide(col("total_products") + 4, 5)
    share = col("cumulative_share")
    return (
        _compute_pareto_curve(product_totals)
        .groupBy("category")
        .agg(
            count("*").alias("products"),
            count_if(share <= threshold).alias("driver_products"),
            F.max(top_quintile_size).alias("top_fifth_products"),
            F.max(when(col("running_products") == top_quintile_size, share)).alias(
                "top_fifth_revenue_pct"
            ),
        )
        .withColumn("rule_holds", col("top_fifth_revenue_pct") >= threshold)
    )
