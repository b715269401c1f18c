"""Reconciliation of row counts and revenue from bronze to the marts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    format_string,
    inline,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tillhouse.entities import CUSTOMER, ORDER, PRODUCT, Entity
from tillhouse.functions.dates import days_between, load_date, month_start
from tillhouse.functions.money import percent, cents_to_amount, to_cents
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import join_null_safe, lookup
from tillhouse.operators.latest import load_position
from tillhouse.warehouse.silver import (
    get_latest_valid_records,
    is_valid,
    get_merge_message_template,
)

# Orders are loaded the morning after they are placed; anything slower is late.
ON_TIME_DAYS = 1


def reconcile_layers(
    bronze_orders_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return monthly excluded, superseded and current row counts, with mart revenue coverage.

    Marts that join both dimensions drop orders with no matching customer or product.
    """
    month = month_start().alias("month_start")
    bronze_counts_df = bronze_orders_df.groupBy(month).agg(
        F.count("*").alias("bronze_rows"),
        count_if(~is_valid(ORDER)).alias("excluded_rows"),
    )
    orders_df = get_latest_valid_records(bronze_orders_df, ORDER)
    for key, dim_df in (("customer_id", customers_df), ("product_id", products_df)):
        orders_df = lookup(
            orders_df, dim_df.select(key, lit(True).alias(f"has_{key}")), key, "left"
        )
    has_both_dimensions = col("has_customer_id") & col("has_product_id")
    current_totals_df = orders_df.groupBy(month).agg(
        F.count("*").alias("current_rows"),
        F.sum(to_cents()).alias("fact_cents"),
        F.sum(when(has_both_dimensions, to_cents())).alias("mart_cents"),
    )
    superseded_count = col("bronze_rows") - col("excluded_rows") - col("current_rows")
    return (
        join_null_safe(bronze_counts_df, current_totals_df, ["month_start"], "left")
        .fillna(0)
        .select(
            "month_start",
            "bronze_rows",
            "excluded_rows",
            superseded_count.alias("superseded_rows"),
            "current_rows",
            cents_to_amount("fact_cents").alias("fact_revenue"),
            cents_to_amount("mart_cents").alias("mart_revenue"),
            percent("mart_cents", "fact_cents").alias("coverage_pct"),
        )
    )


def find_orphan_orders(
    orders_df: DataFrame, bronze_customers_df: DataFrame, bronze_products_df: DataFrame
) -> DataFrame:
    """Return order counts and revenue for customer and product ids missing from the dimensions.

    The reason is ``filtered`` (failed quality rules), ``never_sent`` (not in bronze) or ``null_id``.
    """
    sources = {CUSTOMER: bronze_customers_df, PRODUCT: bronze_products_df}

    def get_key_columns(entity: Entity) -> list[Column]:
        return [
            lit(entity.name).alias("dimension"),
            col(entity.key).alias("missing_id"),
        ]

    foreign_keys = inline(
        array(*(struct(*get_key_columns(entity)) for entity in sources))
    )
    referenced_keys_df = (
        orders_df.select("transaction_date", to_cents().alias("cents"), foreign_keys)
        .groupBy("dimension", "missing_id")
        .agg(
            F.count("*").alias("order_count"),
            cents_to_amount(F.sum("cents")).alias("revenue"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    source_keys_df = (
        union_all(
            bronze_df.select(*get_key_columns(entity), is_valid(entity).alias("valid"))
            for entity, bronze_df in sources.items()
        )
        .groupBy("dimension", "missing_id")
        .agg(bool_or("valid").alias("known"))
    )
    reason = (
        when(col("missing_id").isNull(), "null_id")
        .when(col("known").isNull(), "never_sent")
        .when(~col("known"), "filtered")
    )
    return (
        referenced_keys_df.join(source_keys_df, ["dimension", "missing_id"], "left")
        .filter(reason.isNotNull())
        .select(
            "dimension",
            "missing_id",
            reason.alias("reason"),
            *referenced_keys_df.columns[2:],
        )
    )


def load_latency(bronze_orders_df: DataFrame) -> DataFrame:
    """Summarize the lag in days from order date to first ingestion, by month and channel.

    Percentiles are exact. They are computed from a histogram with one row per distinct lag,
    which avoids sorting each month's orders.
    """
    latest_attrs = max_by(struct("transaction_date", "store_type"), load_position())
    lag_counts_df = (
        bronze_orders_df.filter(is_valid(ORDER))
        .groupBy(ORDER.key)
        .agg(latest_attrs.alias("current"), F.min(load_date()).alias("arrived"))
        .select("current.*", "arrived")
        .filter(col("transaction_date").isNotNull())
        .groupBy(
            month_start().alias("month_start"),
            "store_type",
            days_between("transaction_date", "arrived").alias("lag"),
        )
        .agg(F.count("*").alias("orders"))
    )
    window = Window.partitionBy("month_start", "store_type")
    lag, count = col("lag"), col("orders")
    histogram_df = lag_counts_df.withColumns(
        {
            "reached": F.sum(count).over(window.orderBy(lag)),
            "total": F.sum(count).over(window),
        }
    )

    def percentile(pct: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("total") * pct, lag))

    return histogram_df.groupBy("month_start", "store_type").agg(
        F.sum(count).alias("order_count"),
        F.sum(when(lag > ON_TIME_DAYS, count).otherwise(0)).alias("late_orders"),
        percentile(50).alias("median_lag_days"),
        percentile(99).alias("p99_lag_days"),
        F.max(lag).alias("max_lag_days"),
    )


def merge_stats_by_load(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Compute the merge statistics each past load would have produced, without replaying it.

    A key counts as an insert in the first load that contains it and as an update in later ones.
    """
    is_valid_row = is_valid(entity)
    key = col(entity.key)
    load_counts_df = bronze_df.groupBy("ingestion_timestamp").agg(
        F.count("*").alias("rows_read"),
        count_distinct(when(is_valid_row, key)).alias("keys"),
        count_if(is_valid_row & key.isNull()).alias("keyless"),
    )
    new_key_counts_df = (
        bronze_df.filter(is_valid_row & key.isNotNull())
        .groupBy(key)
        .agg(F.min("ingestion_timestamp").alias("ingestion_timestamp"))
        .groupBy("ingestion_timestamp")
        .agg(F.count("*").alias("new_keys"))
    )
    new_keys = zeroifnull("new_keys")
    message = format_string(
        get_merge_message_template(entity), "rows_inserted", "rows_updated"
    )
    return (
        load_counts_df.join(new_key_counts_df, "ingestion_timestamp", "left")
        .select(
            lit(entity.name).alias("entity"),
            "ingestion_timestamp",
            "rows_read",
            (new_keys + col("keyless")).alias("rows_inserted"),
            (col("keys") - new_keys).alias("rows_updated"),
        )
        .withColumn("message", message)
    )


def find_duplicate_loads(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Use lineage columns to find files that were fully or partly loaded into bronze more than once.

    ``records`` counts a file's distinct row numbers and ``repeated_rows`` counts the extra copies.
    """
    record_counts_df = bronze_df.groupBy(
        "source_file_name", "source_file_row_number"
    ).agg(
        F.count("*").alias("copies"),
        F.min("ingestion_timestamp").alias("first"),
        F.max("ingestion_timestamp").alias("last"),
    )
    files_df = record_counts_df.groupBy(
        lit(entity.name).alias("entity"), "source_file_name"
    ).agg(
        F.count("*").alias("records"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        F.min("first").alias("first_loaded"),
        F.max("last").alias("last_loaded"),
    )
    return files_df.filter(col("repeated_rows") > 0)
