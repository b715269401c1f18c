"""Customer 360 profiles and identity resolution for marketing and model building."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    min_by,
    struct,
    trim,
    when,
    zeroifnull,
)

from tillhouse.functions.money import sum_revenue_cents, cents_to_amount
from tillhouse.marts.retention import (
    INACTIVE_DAYS,
    customer_lifecycle_snapshot,
    is_inactive,
)
from tillhouse.marts.rfm import rfm_segmentation
from tillhouse.marts.totals import sum_columns
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import lookup
from tillhouse.operators.periods import latest_date

PLACEHOLDER_DOMAIN = ".invalid"


def _summarize_purchase_history(orders: DataFrame, products: DataFrame) -> DataFrame:
    by_product = (
        orders.filter(col("customer_id").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(
            count("*").alias("orders"),
            sum_revenue_cents(),
            F.min("transaction_date").alias("first_order_date"),
            F.max("transaction_date").alias("last_order_date"),
        )
    )
    rollup_aggs = [
        *sum_columns("orders", "cents"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    ]
    by_category = (
        lookup(
            by_product, products.select("product_id", "category"), "product_id", "left"
        )
        .groupBy("customer_id", "category")
        .agg(count("product_id").alias("products"), *rollup_aggs)
    )
    sort_key = when(col("category").isNotNull(), struct(-col("cents"), "category"))
    return by_category.groupBy("customer_id").agg(
        F.sum("products").alias("products"),
        min_by("category", sort_key).alias("top_category"),
        *rollup_aggs,
    )


def build_customer_360(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return totals, top category, segment and status for all customers, including non-buyers."""
    orders = materialize(
        orders.select("customer_id", "product_id", "transaction_date", "total_amount")
    )
    segments = rfm_segmentation(orders).select("customer_id", "customer_segment")
    statuses = customer_lifecycle_snapshot(orders).select(
        "customer_id", "customer_status"
    )
    inactive = is_inactive(
        col("last_order_date"), latest_date(orders, minus_days=INACTIVE_DAYS)
    )
    return (
        customers.join(
            _summarize_purchase_history(orders, products), "customer_id", "left"
        )
        .join(segments, "customer_id", "left")
        .join(statuses, "customer_id", "left")
        .select(
            "customer_id",
            "country",
            "customer_type",
            zeroifnull("orders").alias("order_count"),
            cents_to_amount(zeroifnull("cents")).alias("total_spent"),
            zeroifnull("products").alias("distinct_products"),
            "first_order_date",
            "last_order_date",
            "top_category",
            col("customer_segment").alias("rfm_segment"),
            col("customer_status").alias("lifecycle_status"),
            (col("orders").isNotNull() & inactive).alias("is_inactive"),
        )
    )


def resolve_customer_identities(bronze_customers: DataFrame) -> DataFrame:
    """Group accounts that have ever shared an email address, directly or transitively.

    The smallest id in each group is its master customer id. Malformed and placeholder emails are
    ignored. Each account is linked only to the smallest id with the same email, so the edge count
    is linear rather than quadratic in the number of accounts sharing an email.
    """
    email = lower(trim("email"))
    is_valid_email = email.contains("@") & ~email.endswith(PLACEHOLDER_DOMAIN)
    accounts = bronze_customers.filter(col("customer_id").isNotNull())
    account_emails = accounts.filter(is_valid_email).select(
        "customer_id", email.alias("address")
    )
    shared_emails = (
        account_emails.groupBy("address")
        .agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last"))
        .filter(col("first") < col("last"))
    )
    edges = lookup(account_emails, shared_emails, "address").select(
        "customer_id", "first"
    )
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    return (
        accounts.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("component", "customer_id").alias("master_customer_id"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )
