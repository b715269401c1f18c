"""Lookback periods relative to the latest order date, never the current date.

Finding the latest date requires a scan. Callers that already know it can pass it as ``latest``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_sub, when

from tillhouse.functions.money import to_cents


def latest_date(
    df: DataFrame,
    date_col: str = "transaction_date",
    minus_days: int = 0,
    latest: Column | None = None,
) -> Column:
    """Subtract ``minus_days`` from ``latest``, by default a scalar subquery for the max date."""
    if latest is not None:
        return date_sub(latest, minus_days)
    return df.agg(date_sub(F.max(date_col), minus_days)).scalar()


def last_days(orders: DataFrame, days: int, latest: Column | None = None) -> DataFrame:
    """Filter to orders within ``days`` of the latest. The predicate is pushed down to Parquet."""
    start_date = latest_date(orders, minus_days=days, latest=latest)
    return orders.filter(col("transaction_date") >= start_date)


def compare_periods(
    orders: DataFrame, key: str, days: int, latest: Column | None = None
) -> DataFrame:
    """Compute order counts and cents per key for the last and previous periods in one aggregation.

    Given the latest order date L, the last period runs from L - days to L and the previous period
    covers the ``days`` days before that. The output columns are ``orders_last``, ``orders_prev``,
    ``cents_last`` and ``cents_prev``. Orders with a null key may be unrelated, so they produce a
    separate row for each period.
    """
    is_last = col("transaction_date") >= latest_date(
        orders, minus_days=days, latest=latest
    )
    recent_orders = last_days(orders, 2 * days, latest).select(
        key, is_last.alias("is_last"), to_cents().alias("cents")
    )
    in_last_period = col("is_last")
    cents = col("cents")
    return (
        recent_orders.groupBy(
            key, (col(key).isNull() & in_last_period).alias("_keyless_last")
        )
        .agg(
            count_if(in_last_period).alias("orders_last"),
            count_if(~in_last_period).alias("orders_prev"),
            F.sum(when(in_last_period, cents).otherwise(0)).alias("cents_last"),
            F.sum(when(~in_last_period, cents).otherwise(0)).alias("cents_prev"),
        )
        .drop("_keyless_last")
    )
