"""Sales by day, month, year, payment method and country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    monthname,
    try_divide,
)

from tillhouse.functions.dates import month_of, year_of
from tillhouse.functions.money import (
    percent,
    sum_revenue_cents,
    rounded_mean,
    rounded_percent,
    cents_to_amount,
)
from tillhouse.marts.totals import (
    summarize_and_enrich_purchases,
    aggregate_order_totals,
    sum_columns,
)
from tillhouse.operators.ordering import grand_total


def daily_sales_analysis(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Aggregate sales by day, product and customer, with unrounded unit and order averages.

    For ``traffic``, see :func:`summarize_and_enrich_purchases`.
    """

    def aggregate_daily(df: DataFrame) -> DataFrame:
        return aggregate_order_totals(
            df, "transaction_date", "product_id", "customer_id"
        )

    sales = cents_to_amount("cents")
    return summarize_and_enrich_purchases(
        orders, aggregate_daily, customers, products, traffic
    ).select(
        "transaction_date",
        "product_id",
        "product_name",
        "product_category",
        "customer_id",
        "customer_type",
        col("units").alias("total_quantity"),
        sales.alias("total_sales"),
        col("orders").alias("num_transactions"),
        try_divide(sales, "units").alias("avg_price_per_unit"),
        (sales / col("orders")).alias("avg_transaction_value"),
    )


def sales_overview(orders: DataFrame) -> DataFrame:
    """Aggregate orders, distinct buyers, units and revenue by day. Null dates form one group."""
    daily_totals = orders.groupBy("transaction_date").agg(
        count("*").alias("total_orders"),
        count_distinct("customer_id").alias("total_customers"),
        F.sum("quantity").alias("total_quantity"),
        sum_revenue_cents(),
    )
    return daily_totals.withColumns(
        {
            "total_revenue": cents_to_amount("cents"),
            "avg_order_value": rounded_mean("cents", "total_orders"),
        }
    ).drop("cents")


def sales_overview_calendar(overview: DataFrame, calendar: DataFrame) -> DataFrame:
    """Filter :func:`sales_overview` to dates in the calendar. Missing days are not filled in."""
    return overview.join(
        calendar, col("transaction_date") == col("date_day"), "left_semi"
    )


def sales_yearly_summary(month_totals: DataFrame) -> DataFrame:
    """Aggregate transactions, units and revenue of dated orders by year."""
    grouped_by_year = month_totals.groupBy(year_of("month").alias("year"))
    return grouped_by_year.agg(*sum_columns("orders", "units", "cents")).select(
        "year",
        col("orders").alias("total_transactions"),
        col("units").alias("total_units_sold"),
        cents_to_amount("cents").alias("total_revenue"),
    )


def sales_monthly_summary(month_totals: DataFrame) -> DataFrame:
    """Return monthly revenue, units and transactions for dated orders."""
    return month_totals.select(
        year_of("month").alias("year"),
        month_of("month").alias("month_number"),
        monthname("month").alias("month_name"),
        cents_to_amount("cents").alias("total_revenue"),
        col("units").alias("total_units_sold"),
        col("orders").alias("total_transactions"),
    )


def sales_monthly_seasonality(month_totals: DataFrame) -> DataFrame:
    """Compute each calendar month's mean revenue, share and rank over the years it had sales.

    Ranking uses the rounded share, so months with the same displayed share tie.
    """
    monthly_averages = (
        month_totals.groupBy(monthname("month").alias("month_name"))
        .agg(*sum_columns("cents"), count("*").alias("years"))
        .withColumn("average_monthly_revenue", cents_to_amount("cents") / col("years"))
    )
    share = percent("average_monthly_revenue", grand_total("average_monthly_revenue"))
    # Means are not whole cents. Round to 11 decimals first so that floating-point error cannot
    # make an exact half round the wrong way.
    monthly_shares = monthly_averages.select(
        "month_name",
        "average_monthly_revenue",
        F.round(F.round(share, 11), 2).alias("percentage_revenue"),
    )
    rank = F.rank().over(Window.orderBy(desc("percentage_revenue")))
    return monthly_shares.withColumn("monthly_revenue_rank", rank.cast("bigint"))


def payment_method_performance(orders: DataFrame) -> DataFrame:
    """Compute average order value, revenue and transaction share per payment method."""
    return aggregate_order_totals(orders, "payment_method").select(
        "payment_method",
        col("orders").alias("total_transactions"),
        rounded_mean("cents", "orders").alias("avg_order_value"),
        cents_to_amount("cents").alias("total_revenue"),
        rounded_percent("orders", grand_total("orders")).alias(
            "transaction_share_percent"
        ),
    )


def country_sales_performance(customer_totals: DataFrame) -> DataFrame:
    """Aggregate buyers, orders and revenue by customer country, with shares and a revenue rank."""
    by_country = customer_totals.groupBy("country")
    return by_country.agg(
        count("*").alias("buyers"), *sum_columns("orders", "cents")
    ).select(
        "country",
        col("buyers").alias("total_customers"),
        col("orders").alias("total_transactions"),
        rounded_mean("cents", "orders").alias("avg_order_value"),
        cents_to_amount("cents").alias("total_revenue"),
        rounded_percent("buyers", grand_total("buyers")).alias(
            "percentage_total_customers"
        ),
        rounded_percent("cents", grand_total("cents")).alias(
            "percentage_total_revenue"
        ),
        F.rank()
        .over(Window.orderBy(desc("cents")))
        .cast("bigint")
        .alias("revenue_rank"),
    )
