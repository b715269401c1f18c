"""Tables for BI tools: a denormalized fact table, a sales cube and a gap-filled daily trend."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    sequence,
    unix_date,
    when,
    year,
)

from tillhouse.entities import ORDER
from tillhouse.functions.dates import PRIOR_YEAR_DAYS, year_of
from tillhouse.functions.money import sum_revenue_cents, cents_to_amount
from tillhouse.marts.totals import aggregate_order_totals, sum_columns
from tillhouse.operators.frames import spread
from tillhouse.operators.joins import lookup
from tillhouse.warehouse.gold import CALENDAR_END, CALENDAR_START, StarSchema

# The bit each dimension sets in the ``rolled_up`` bitmask (the grouping id) when rolled up.
CUBE_BITS = {"year": 8, "country": 4, "category": 2, "store_type": 1}


def sales_wide(star: StarSchema) -> DataFrame:
    """Left join orders to their customer, product and calendar attributes, null if unmatched."""
    customers = star.customers.select(
        "customer_id", "country", "customer_type", "gender", "age"
    )
    products = star.products.select(
        "product_id", col("name").alias("product_name"), "category", "brand", "price"
    )
    calendar = star.calendar.select(
        col("date_day").alias("transaction_date"), "year", "quarter", "month_num"
    )
    enriched = lookup(
        star.orders.select(*ORDER.gold_columns), customers, "customer_id", "left"
    )
    enriched = lookup(enriched, products, "product_id", "left")
    return lookup(enriched, calendar, "transaction_date", "left")


def _expand_for_rollup(df: DataFrame, dimension: str) -> DataFrame:
    """Emit each row twice: unchanged, and with the dimension null and its ``rolled_up`` bit set."""
    bit = col("_bit")
    return (
        df.withColumn("_bit", explode(lit([0, CUBE_BITS[dimension]])))
        .withColumns(
            {
                dimension: when(bit == 0, col(dimension)),
                "rolled_up": col("rolled_up") + bit,
            }
        )
        .drop("_bit")
    )


def sales_cube(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Cube orders, exact distinct buyers, units and revenue by year, country, category and channel.

    All orders are included; unknown attributes are null. A plain cube with a distinct count would
    shuffle each order sixteen times. Instead, orders are pre-aggregated by customer and cell, and
    each customer's few cells are rolled up within one task, which makes buyer counts additive.
    """
    dimensions = ["year", "category", "store_type"]
    measures = sum_columns("orders", "units", "cents")
    enriched = lookup(
        orders, products.select("product_id", "category"), "product_id", "left"
    )
    totals = aggregate_order_totals(
        enriched.withColumn("year", year_of()), "customer_id", *dimensions
    )
    # Each cell expands to eight rows after the shuffle, so partitions must not be coalesced by size.
    cells = (
        spread(totals, "customer_id")
        .join(customers.select("customer_id", "country"), "customer_id", "left")
        .withColumn("rolled_up", lit(0).cast("bigint"))
    )
    for dimension in dimensions:
        cells = _expand_for_rollup(cells, dimension)
    group_cols = ["rolled_up", *CUBE_BITS]
    by_country = (
        cells.groupBy("customer_id", *group_cols)
        .agg(*measures)
        .groupBy(*group_cols)
        .agg(count("customer_id").alias("buyers"), *measures)
    )
    # Each customer has one country, so rolling it up cannot double-count buyers.
    return (
        _expand_for_rollup(by_country, "country")
        .groupBy(*group_cols)
        .agg(
            F.sum("orders").alias("order_count"),
            *sum_columns("buyers", "units"),
            cents_to_amount(F.sum("cents")).alias("revenue"),
        )
    )


def category_daily_trend(
    orders: DataFrame,
    products: DataFrame,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Compute gap-filled daily revenue per category, with rolling, YTD and prior-year values."""
    orders_in_range = orders.filter(col("transaction_date").between(start, end))
    sales = (
        lookup(orders_in_range, products.select("product_id", "category"), "product_id")
        .groupBy("category", col("transaction_date").alias("sold_on"))
        .agg(sum_revenue_cents())
    )
    # Fill date gaps: each sale date generates the missing dates after it, and a category's first
    # sale date also generates those before it.
    sold_on = col("sold_on")
    sale_window = Window.partitionBy("category").orderBy("sold_on")
    fill_start = when(lag(sold_on).over(sale_window).isNull(), start).otherwise(sold_on)
    fill_end = coalesce(date_sub(lead(sold_on).over(sale_window), 1), lit(end))
    daily_sales = (
        sales.withColumn("days", sequence(unix_date(fill_start), unix_date(fill_end)))
        .withColumn("day", explode("days"))
        .withColumn("date_day", date_from_unix_date("day"))
        .withColumn(
            "cents", when(col("date_day") == sold_on, col("cents")).otherwise(0)
        )
    )
    day_window = Window.partitionBy("category").orderBy("date_day")
    ytd_window = Window.partitionBy("category", year("date_day")).orderBy("date_day")
    return daily_sales.select(
        "category",
        "date_day",
        cents_to_amount("cents").alias("revenue"),
        cents_to_amount(F.sum("cents").over(day_window.rowsBetween(-6, 0))).alias(
            "revenue_7d"
        ),
        cents_to_amount(F.sum("cents").over(day_window.rowsBetween(-27, 0))).alias(
            "revenue_28d"
        ),
        cents_to_amount(F.sum("cents").over(ytd_window)).alias("revenue_ytd"),
        cents_to_amount(lag("cents", PRIOR_YEAR_DAYS).over(day_window)).alias(
            "revenue_prior_year"
        ),
    )
