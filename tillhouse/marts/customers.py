"""Customer marts: spend by customer type, age, demographics, product and channel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    lower,
    sort_array,
    trim,
    when,
)

from tillhouse.functions.dates import days_between, month_start
from tillhouse.functions.money import (
    divide_half_up,
    integer_divide,
    sum_revenue_cents,
    rounded_mean,
    cents_to_amount,
)
from tillhouse.marts.totals import summarize_and_enrich_purchases, sum_columns

# Inclusive upper bound of each age bracket.
AGE_BRACKETS = {"18-24": 24, "25-34": 34, "35-44": 44, "45-54": 54}
OLDEST_BRACKET = "55+"


def age_bracket(age: Column) -> Column:
    """Map a cleaned age to its bracket. Null ages fall into the oldest bracket."""
    cases = [when(age <= max_age, label) for label, max_age in AGE_BRACKETS.items()]
    return coalesce(*cases, lit(OLDEST_BRACKET))


def customer_product_affinity(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Aggregate purchase frequency and spend by customer, product and month.

    For ``traffic``, see :func:`summarize_and_enrich_purchases`.
    """

    def aggregate_monthly(df: DataFrame) -> DataFrame:
        return df.groupBy(
            "customer_id", "product_id", month_start().alias("purchase_month")
        ).agg(
            count("*").alias("purchase_count"),
            F.sum("quantity").alias("total_quantity"),
            sum_revenue_cents(),
            days_between(F.min("transaction_date"), F.max("transaction_date")).alias(
                "days"
            ),
        )

    total_spent = cents_to_amount("cents")
    return summarize_and_enrich_purchases(
        orders, aggregate_monthly, customers, products, traffic
    ).select(
        "customer_id",
        "customer_type",
        "product_id",
        "product_name",
        "product_category",
        "purchase_month",
        "purchase_count",
        "total_quantity",
        total_spent.alias("total_spent"),
        (total_spent / col("purchase_count")).alias("avg_purchase_amount"),
        col("days").alias("days_between_first_last_purchase"),
    )


def customer_segment_performance(customer_totals: DataFrame) -> DataFrame:
    """Aggregate sales by customer type, including average order value and revenue per customer."""
    by_segment = customer_totals.groupBy("customer_type")
    return by_segment.agg(
        count("*").alias("buyers"), *sum_columns("orders", "cents")
    ).select(
        col("customer_type").alias("customer_segment"),
        col("orders").alias("total_transactions"),
        col("buyers").alias("unique_customers"),
        rounded_mean("cents", "orders").alias("avg_order_value"),
        cents_to_amount("cents").alias("total_revenue"),
        rounded_mean("cents", "buyers").alias("revenue_per_customer"),
    )


def age_group_spending(customer_totals: DataFrame) -> DataFrame:
    """Compute total spend and average spend per order for each age bracket."""
    bracket = age_bracket(col("age")).alias("customer_age_bracket")
    return (
        customer_totals.groupBy(bracket)
        .agg(*sum_columns("orders", "cents"))
        .select(
            "customer_age_bracket",
            cents_to_amount("cents").alias("total_spend"),
            rounded_mean("cents", "orders").alias("avg_spend"),
        )
    )


def demographic_sales_drivers(customers: DataFrame) -> DataFrame:
    """Compute customer count and average lifetime purchase count by country, gender and type."""
    n_customers = count("*")
    purchases = F.sum(col("total_purchases").cast("decimal(19,0)"))
    # The source count has no upper bound, so scale only the remainder before dividing to avoid
    # overflow.
    avg_hundredths = integer_divide(purchases, n_customers) * 100.0 + divide_half_up(
        purchases % n_customers * 100, n_customers
    )
    return customers.groupBy("country", "gender", "customer_type").agg(
        n_customers.alias("total_customers"),
        (avg_hundredths / 100).alias("avg_total_purchases"),
    )


def cross_channel_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate customers and revenue by country and channel mix, such as ``kiosk+online``."""
    channel = lower(trim("store_type"))
    customer_totals = (
        orders.filter(trim("store_type") != "")
        .groupBy("customer_id")
        .agg(
            array_join(sort_array(collect_set(channel)), "+").alias("channel_mix"),
            count("*").alias("orders"),
            sum_revenue_cents(),
        )
    )
    revenue_cents = F.sum("cents")
    return (
        customer_totals.join(customers, "customer_id")
        .groupBy("country", "channel_mix")
        .agg(
            count("*").alias("customers"),
            F.sum("orders").alias("order_count"),
            cents_to_amount(revenue_cents).alias("revenue"),
            rounded_mean(revenue_cents, count("*")).alias("revenue_per_customer"),
        )
    )
