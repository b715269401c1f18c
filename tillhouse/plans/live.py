"""Jobs that incrementally update a live table from the bronze streams and return it.

When rerun with the same ``location``, a job reads only new bronze files. A backlog is processed in
micro-batches of at most ``batch_bytes`` per feed, or a single file if it exceeds that limit.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import CUSTOMER, ORDER, PRODUCT
from tillhouse.plans.dataset import Dataset
from tillhouse.session import new_scratch_path
from tillhouse.streaming import country_category, orders, stock

BATCH_BYTES = 256 * 2**30


def stream_silver_orders(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain the latest version of each order, handling out-of-order rows."""
    table = orders.SilverOrders(spark, location or new_scratch_path(spark, "live"))
    return table.catch_up(Dataset(spark, data_dir).stream(ORDER, batch_bytes))


def stream_daily_channel_sales(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update daily sales per channel, handling duplicates, corrections and late-arriving orders."""
    table = orders.DailyChannelSales(spark, location or new_scratch_path(spark, "live"))
    return table.catch_up(Dataset(spark, data_dir).stream(ORDER, batch_bytes))


def stream_customer_value(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update each customer's first and last purchase, order count and spend."""
    table = orders.CustomerValue(spark, location or new_scratch_path(spark, "live"))
    return table.catch_up(Dataset(spark, data_dir).stream(ORDER, batch_bytes))


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track invalid, incomplete and late-arriving order rows per load date."""
    table = orders.QualityMonitor(spark, location or new_scratch_path(spark, "live"))
    return table.catch_up(Dataset(spark, data_dir).stream(ORDER, batch_bytes))


def stream_country_category_sales(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update revenue by country and category, handling late-arriving customers and products."""
    table = country_category.CountryCategorySales(
        spark, location or new_scratch_path(spark, "live")
    )
    dataset = Dataset(spark, data_dir)
    return table.catch_up(
        *(dataset.stream(entity, batch_bytes) for entity in (ORDER, CUSTOMER, PRODUCT))
    )


def stream_stock_outs(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Track the start and end of each stock-out for active products."""
    table = stock.StockOuts(spark, location or new_scratch_path(spark, "live"))
    return table.catch_up(Dataset(spark, data_dir).stream(PRODUCT, batch_bytes))
