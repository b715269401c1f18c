"""Control totals computed from stored tables to validate a run's output."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    zeroifnull,
)

from tillhouse.entities import CUSTOMER, LAST_UPDATED, ORDER, PRODUCT, Entity
from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.warehouse.gold import CALENDAR_TABLE_NAME, StarSchema

_CONTROL_COLUMNS = {
    CUSTOMER: "total_purchases",
    PRODUCT: "stock_quantity",
    ORDER: "quantity",
}


def summarize_change_feed_read(
    changes_df: DataFrame, entity: Entity, read_number: int
) -> DataFrame:
    """Return one summary row for a change feed read, even if the read was empty."""
    return changes_df.agg(
        lit(entity.name).alias("entity"),
        lit(read_number).cast("bigint").alias("read_number"),
        count("*").alias("rows_delivered"),
        count_distinct("source_file_name").alias("files_delivered"),
        F.min("ingestion_timestamp").alias("first_ingested"),
        F.max("ingestion_timestamp").alias("last_ingested"),
    )


def compute_control_totals(
    bronze_df: DataFrame, silver_df: DataFrame, entity: Entity, run_time: datetime
) -> DataFrame:
    """Return one row of totals to detect rows dropped or duplicated by the run at ``run_time``."""
    bronze_counts = struct(
        count("*").alias("bronze_rows"),
        count_distinct("source_file_name").alias("bronze_files"),
    )
    silver_totals_df = silver_df.agg(
        count("*").alias("silver_rows"),
        count_if(col(LAST_UPDATED) == timestamp_literal(run_time)).alias(
            "landed_silver_rows"
        ),
        zeroifnull(F.sum(_CONTROL_COLUMNS[entity])).alias("control_total"),
    )
    return silver_totals_df.withColumn(
        "received", bronze_df.agg(bronze_counts).scalar()
    ).select(lit(entity.name).alias("entity"), "received.*", *silver_totals_df.columns)


def audit_star_integrity(star: StarSchema) -> DataFrame:
    """Count rows, distinct keys and matching fact rows for each gold table.

    For the fact table itself, ``facts_matched`` counts the orders that match every dimension.
    """
    dimensions = {
        CUSTOMER.gold_name: star.customers.select(CUSTOMER.key),
        PRODUCT.gold_name: star.products.select(PRODUCT.key),
        CALENDAR_TABLE_NAME: star.calendar.select(
            col("date_day").alias("transaction_date")
        ),
    }
    counts_df = union_all(
        keys_df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(*keys_df.columns).alias("distinct_keys"),
        )
        for name, keys_df in (
            dimensions | {ORDER.gold_name: star.orders.select(ORDER.key)}
        ).items()
    )
    facts_df = star.orders
    for name, keys_df in dimensions.items():
        facts_df = lookup(
            facts_df, keys_df.withColumn(name, lit(1)), keys_df.columns[0], "left"
        )
    match_flags: dict[str, Column] = {name: col(name) for name in dimensions}
    match_flags[ORDER.gold_name] = sum(match_flags.values())
    matches_df = facts_df.agg(
        *(count(flag).alias(name) for name, flag in match_flags.items())
    )
    return counts_df.join(
        matches_df.unpivot([], list(match_flags), "table_name", "facts_matched"),
        "table_name",
    )
