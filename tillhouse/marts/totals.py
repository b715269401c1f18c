"""Order totals by month, customer and product, shared by several marts.

Aggregating before the join reduces the fact table to one row per id, which avoids join skew.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import sum_revenue_cents
from tillhouse.operators.broadcasting import shuffle_if_large
from tillhouse.operators.joins import lookup, aggregate_and_lookup


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null transaction date."""
    return orders.filter(col("transaction_date").isNotNull())


def order_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``orders``, ``units`` and ``cents``."""
    return [
        count("*").alias("orders"),
        F.sum("quantity").alias("units"),
        sum_revenue_cents(),
    ]


def aggregate_order_totals(orders: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute :func:`order_aggregates` per group, from order rows or finer-grained totals."""
    total_cols = ("orders", "units", "cents")
    is_aggregated = all(name in orders.columns for name in total_cols)
    return orders.groupBy(*group_cols).agg(
        *(sum_columns(*total_cols) if is_aggregated else order_aggregates())
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in columns]


def month_totals(orders: DataFrame) -> DataFrame:
    """Compute order totals for each ``month`` that has dated orders."""
    return aggregate_order_totals(
        filter_dated_orders(orders), month_start().alias("month")
    )


def customer_totals(
    orders: DataFrame, customers: DataFrame, buyers: DataFrame | None = None
) -> DataFrame:
    """Compute order totals for each known buyer, with their country, type and age.

    Pass precomputed totals per customer id as ``buyers`` to skip the aggregation.
    """
    attributes = customers.select("customer_id", "country", "customer_type", "age")
    attributes = shuffle_if_large(attributes, ["customer_id"])
    if buyers is None:
        return aggregate_order_totals(orders, "customer_id").join(
            attributes, "customer_id"
        )
    stored_totals = buyers.select("customer_id", "orders", "units", "cents")
    return shuffle_if_large(stored_totals, ["customer_id"]).join(
        attributes, "customer_id"
    )


def product_totals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute order totals for each known product sold, with its name, category and brand."""
    attributes = products.select("product_id", "name", "category", "brand")
    attributes = shuffle_if_large(attributes, ["product_id"])
    return aggregate_order_totals(orders, "product_id").join(attributes, "product_id")


def summarize_and_enrich_purchases(
    orders: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    customers: DataFrame,
    products: DataFrame,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Summarize orders and add ``customer_type``, ``product_name`` and ``product_category``.

    ``summarize`` must group by both customer id and product id.

    Hot customer keys are detected from ``traffic``, which defaults to the orders. If the orders
    are derived rather than stored, pass the bronze rows, which need only a single-column scan.
    """
    product_attributes = products.select(
        "product_id",
        col("name").alias("product_name"),
        col("category").alias("product_category"),
    )
    customer_types = customers.select("customer_id", "customer_type")
    summary = aggregate_and_lookup(
        orders, summarize, customer_types, "customer_id", traffic
    )
    return lookup(summary, product_attributes, "product_id")
