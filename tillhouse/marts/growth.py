"""Product revenue growth, decline and price-volume analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    map_keys,
    sign,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import year_of
from tillhouse.functions.money import scale_half_up, cents_to_amount
from tillhouse.marts.totals import filter_dated_orders, aggregate_order_totals
from tillhouse.operators.broadcasting import shuffle_if_large
from tillhouse.operators.frames import materialize, union_all
from tillhouse.operators.ordering import rank_top_n
from tillhouse.operators.periods import compare_periods

GROWTH_DAYS = 30


def product_revenue_growth(
    orders: DataFrame,
    products: DataFrame,
    days: int = GROWTH_DAYS,
    latest: Column | None = None,
) -> DataFrame:
    """Compare each recently sold product's revenue in the latest and previous periods.

    Column names always use the default period, so changing ``days`` does not break dashboards.
    """
    revenue_change = col("cents_last") - col("cents_prev")
    status = (
        when(col("orders_prev") == 0, "Newly Selling")
        .when(col("orders_last") == 0, "Discontinued")
        .when(revenue_change > 0, "Growing")
        .when(revenue_change < 0, "Declining")
        .otherwise("Flat")
    )
    product_names = shuffle_if_large(
        products.select("product_id", "name"), ["product_id"]
    )
    return (
        compare_periods(orders, "product_id", days, latest)
        .join(product_names, "product_id")
        .select(
            "product_id",
            "name",
            cents_to_amount("cents_last").alias("revenue_last_30"),
            cents_to_amount("cents_prev").alias("revenue_prev_30"),
            cents_to_amount(revenue_change).alias("revenue_increase"),
            status.alias("product_status"),
        )
    )


def top_growing_products(growth: DataFrame) -> DataFrame:
    """Filter :func:`product_revenue_growth` to growing products sold in both periods."""
    return growth.filter(col("product_status") == "Growing")


def top_declining_products(growth: DataFrame) -> DataFrame:
    """Filter :func:`product_revenue_growth` to declining products sold in both periods."""
    return growth.filter(col("product_status") == "Declining")


def product_movers(growth: DataFrame, top_n: int = 10) -> DataFrame:
    """Return three top-N rankings: largest increases, growing products and declining products."""
    growth = materialize(growth)
    increase = col("revenue_increase")
    ranking_specs = {
        "increase": (growth.filter(increase > 0), increase.desc()),
        "growing": (top_growing_products(growth), increase.desc()),
        "declining": (top_declining_products(growth), increase.asc()),
    }
    return union_all(
        rank_top_n(df, [sort_key, "product_id"], top_n).select(
            lit(name).alias("list_name"), "*"
        )
        for name, (df, sort_key) in ranking_specs.items()
    )


def revenue_price_volume_bridge(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year revenue change into a price-volume bridge.

    Products sold in only one of the two years count as new or lost revenue. For the others, the
    volume effect is the change in units at the prior year's average price, and the price effect is
    the remainder. Only dated orders of known products with a positive quantity are included, and
    years without such orders are omitted.
    """
    valid_orders = filter_dated_orders(orders).filter(col("quantity") > 0)
    year, sales = col("year"), col("sales")
    sales_by_year = map_from_entries(
        collect_list(struct(year, struct("cents", "units")))
    )
    years = array_union(map_keys(sales), transform(map_keys(sales), lambda y: y + 1))
    current = col("now")
    prior = col("prior")
    units_delta = col("now.units") - col("prior.units")
    abs_volume_effect = scale_half_up(
        prior["cents"], F.abs(units_delta), prior["units"]
    )
    components = {
        "prior_revenue": prior["cents"],
        "new_revenue": when(prior.isNull(), current["cents"]),
        "lost_revenue": when(current.isNull(), prior["cents"]),
        "volume_effect": col("volume"),
        "price_effect": current["cents"] - prior["cents"] - col("volume"),
        "revenue": current["cents"],
    }
    totals = (
        cents_to_amount(zeroifnull(F.sum(cents))).alias(name)
        for name, cents in components.items()
    )
    return (
        aggregate_order_totals(valid_orders, "product_id", year_of().alias("year"))
        .groupBy("product_id")
        .agg(sales_by_year.alias("sales"))
        .join(products.select("product_id", "category"), "product_id")
        .withColumn("year", explode(years))
        .withColumns({"now": sales[year], "prior": sales[year - 1]})
        .withColumn("volume", sign(units_delta) * abs_volume_effect)
        .groupBy(year, "category")
        .agg(*totals, count(current).alias("sellers"))
        .withColumn("sellers", F.sum("sellers").over(Window.partitionBy(year)))
        .filter(col("sellers") > 0)
        .drop("sellers")
    )
