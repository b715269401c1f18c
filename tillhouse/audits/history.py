"""History rebuilt from bronze: point-in-time snapshots, corrections and revenue restatements."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from tillhouse.entities import CUSTOMER, LINEAGE_FIELDS, ORDER, PRODUCT, Entity
from tillhouse.functions.dates import load_date, loaded_before, month_start
from tillhouse.functions.money import cents_to_amount, to_cents
from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import lookup
from tillhouse.operators.latest import get_latest_records, load_position
from tillhouse.warehouse.silver import clean, get_latest_valid_records

# Changes to these columns create a new version. Product stock and rating change too often to track.
_VERSIONED_COLUMNS = {
    CUSTOMER: [name for name in CUSTOMER.fields if name != CUSTOMER.key],
    PRODUCT: ["name", "category", "brand", "price", "is_active"],
}


def get_snapshot_as_of(
    bronze_df: DataFrame, entity: Entity, as_of: datetime
) -> DataFrame:
    """Return the latest valid records loaded strictly before ``as_of``."""
    return get_latest_valid_records(bronze_df.filter(loaded_before(as_of)), entity)


def enrich_orders(
    orders_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Left join customer country, customer type and product category onto each order."""
    customer_attrs_df = customers_df.select("customer_id", "country", "customer_type")
    facts_df = orders_df.select(
        "transaction_id",
        "transaction_date",
        "customer_id",
        "product_id",
        "quantity",
        "total_amount",
    )
    facts_df = lookup(facts_df, customer_attrs_df, "customer_id", "left")
    return lookup(
        facts_df, products_df.select("product_id", "category"), "product_id", "left"
    )


def find_order_corrections(bronze_orders_df: DataFrame) -> DataFrame:
    """Return orders that changed after first ingestion, with the lineage of the current record.

    Unchanged duplicates and corrections rejected by the quality rules do not count as changes.
    """
    valid_df = clean(bronze_orders_df, ORDER)
    # Most orders appear once. Find duplicate keys first to avoid sorting the other wide rows below.
    duplicate_keys_df = (
        valid_df.groupBy(ORDER.key).count().filter(col("count") > 1).select(ORDER.key)
    )
    version_struct = struct(
        load_position().alias("position"), to_cents().alias("cents")
    )
    changed_df = (
        lookup(valid_df, materialize(duplicate_keys_df), ORDER.key, "left_semi")
        .groupBy(ORDER.key, *(name for name in ORDER.fields if name != ORDER.key))
        .agg(F.min(version_struct).alias("first"), F.max(version_struct).alias("last"))
        .groupBy(ORDER.key)
        .agg(
            count("*").alias("versions"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .filter(col("versions") > 1)
    )
    return changed_df.select(
        ORDER.key,
        "versions",
        cents_to_amount("first.cents").alias("first_amount"),
        cents_to_amount("last.cents").alias("current_amount"),
        cents_to_amount(col("last.cents") - col("first.cents")).alias("amount_change"),
        col("first.position.ingestion_timestamp").alias("first_ingested"),
        *(f"last.position.{name}" for name in LINEAGE_FIELDS),
    )


def revenue_restatement(bronze_orders_df: DataFrame, grace_days: int = 1) -> DataFrame:
    """Compare each month's revenue as reported at month-end close with its current value.

    A month closes ``grace_days`` after it ends. Orders are first deduplicated to the latest
    version between consecutive closes, leaving at most one row per order and month. A version
    counts as reported if it was loaded, and not yet superseded, by its transaction month's close.
    """
    close_month = month_start(date_sub(load_date(), grace_days))
    versions_df = get_latest_records(
        clean(bronze_orders_df, ORDER).withColumn("seen_at", close_month),
        ORDER.key,
        "seen_at",
    )
    replaced_at = lead("seen_at").over(Window.partitionBy(ORDER.key).orderBy("seen_at"))
    validity_df = versions_df.select(
        month_start().alias("month_start"),
        to_cents().alias("cents"),
        "seen_at",
        replaced_at.alias("replaced_at"),
    )
    month = col("month_start")
    is_current = col("replaced_at").isNull()
    was_reported = (col("seen_at") <= month) & (
        is_current | (col("replaced_at") > month)
    )
    reported_cents = F.sum(when(was_reported, col("cents")).otherwise(0))
    current_cents = F.sum(when(is_current, col("cents")).otherwise(0))
    return (
        validity_df.filter(month.isNotNull() & (was_reported | is_current))
        .groupBy(month)
        .agg(
            count_if(was_reported).alias("reported_orders"),
            cents_to_amount(reported_cents).alias("reported_revenue"),
            count_if(is_current).alias("current_orders"),
            cents_to_amount(current_cents).alias("current_revenue"),
            cents_to_amount(current_cents - reported_cents).alias("revenue_change"),
        )
    )


def build_scd2_history(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Build an SCD Type 2 history of each key's tracked attributes, with validity periods.

    Rows are first deduplicated to one per key and load, so each window partition has at most
    one row per load, no matter how often a key was resent.
    """
    valid_df = clean(bronze_df, entity).filter(col(entity.key).isNotNull())
    key_window = Window.partitionBy(entity.key).orderBy("ingestion_timestamp")
    attributes = _VERSIONED_COLUMNS[entity]
    # Lag each column separately: lagging a single struct would shuffle the attributes twice.
    previous = struct(*(lag(name).over(key_window).alias(name) for name in attributes))
    is_unchanged = (row_number().over(key_window) > 1) & struct(*attributes).eqNullSafe(
        previous
    )
    return (
        get_latest_records(valid_df, entity.key, "ingestion_timestamp")
        .withColumn("unchanged", is_unchanged)
        .filter(~col("unchanged"))
        .select(
            entity.key,
            row_number().over(key_window).cast("bigint").alias("version_number"),
            *attributes,
            col("ingestion_timestamp").alias("valid_from"),
            lead("ingestion_timestamp").over(key_window).alias("valid_to"),
        )
    )
