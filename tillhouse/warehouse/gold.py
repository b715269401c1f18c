"""Gold layer: a star schema with an orders fact table and customer, product and date dimensions."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    datediff,
    dayofmonth,
    explode,
    lit,
    month,
    monthname,
    quarter,
    sequence,
    trunc,
    weekofyear,
    year,
)

from tillhouse.entities import LAST_UPDATED, Entity

# By default, the date dimension covers 2020 through 2023.
CALENDAR_TABLE_NAME = "dim_date"
CALENDAR_START = date(2020, 1, 1)
CALENDAR_DAYS = 1461
CALENDAR_END = CALENDAR_START + timedelta(CALENDAR_DAYS - 1)


@dataclass(frozen=True)
class StarSchema:
    """A consistent snapshot of the gold layer."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame
    calendar: DataFrame


def gold_columns(entity: Entity) -> list[str]:
    """Return the ordered column names of the entity's dimension or fact table."""
    return [*entity.gold_columns, LAST_UPDATED]


def build_gold_table(silver_df: DataFrame, entity: Entity) -> DataFrame:
    """Project silver to ``dim_customer``, ``dim_product`` or ``fact_orders``, keeping all rows."""
    return silver_df.select(*gold_columns(entity))


def build_dim_date(
    spark: SparkSession, start_date: date = CALENDAR_START, days: int = CALENDAR_DAYS
) -> DataFrame:
    """Build the date dimension: one row per day, with three-letter month names and ISO weeks."""
    date_col = date_add(lit(start_date), col("id").cast("int"))
    return spark.range(0, days, numPartitions=1).select(*_calendar_columns(date_col))


def build_order_calendar(orders_df: DataFrame) -> DataFrame:
    """Build a date dimension like :func:`build_dim_date`, covering each year that has orders."""
    years_df = orders_df.select(
        trunc("transaction_date", "year").alias("first")
    ).distinct()
    last_offset = datediff(add_months("first", 12), "first") - 1
    days_df = years_df.withColumn("offset", explode(sequence(lit(0), last_offset)))
    return days_df.select(*_calendar_columns(date_add("first", "offset")))


def _calendar_columns(date_col: Column) -> list[Column]:
    return [
        date_col.alias("date_day"),
        year(date_col).cast("bigint").alias("year"),
        quarter(date_col).cast("bigint").alias("quarter"),
        month(date_col).cast("bigint").alias("month_num"),
        monthname(date_col).alias("month_name"),
        weekofyear(date_col).cast("bigint").alias("week_num"),
        dayofmonth(date_col).cast("bigint").alias("day_num"),
    ]
