"""Find recent orders without deduplicating the full bronze history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, unix_date

from tillhouse.entities import ORDER
from tillhouse.functions.dates import loaded_before
from tillhouse.operators.frames import materialize_with_metrics
from tillhouse.warehouse.silver import get_latest_valid_records, is_valid

_COLUMNS = ("customer_id", "product_id", "quantity", "total_amount", "transaction_date")


def recent_orders(bronze_df: DataFrame, days: int) -> DataFrame:
    """Return the current orders dated within ``days`` days of the latest order date.

    A row can only be superseded by one ingested at the same time or later, so only loads from the
    first one containing a date in the lookback window need to be shuffled and sorted. The latest
    date is estimated from the valid bronze rows. If every order on that date was corrected to
    another date, the search retries with the latest date that could still be current. Only rows in
    the lookback window are materialized.
    """
    epoch_day = unix_date("transaction_date")
    candidates_df = bronze_df.filter(is_valid(ORDER) & epoch_day.isNotNull())
    while latest_days := (
        candidates_df.groupBy(epoch_day.alias("day"))
        .agg(F.min("ingestion_timestamp").alias("first_loaded"))
        .orderBy(desc("day"))
        .take(days + 1)
    ):
        estimated_end = latest_days[0].day
        cutoff = min(
            row.first_loaded for row in latest_days if row.day >= estimated_end - days
        )
        deduped_df = get_latest_valid_records(
            bronze_df.filter(~loaded_before(cutoff)), ORDER
        )
        lookback_df = deduped_df.filter(epoch_day >= estimated_end - days).select(
            *_COLUMNS
        )
        orders_df, metrics = materialize_with_metrics(
            lookback_df, latest=F.max(epoch_day)
        )
        if metrics["latest"] == estimated_end:
            return orders_df
        # In the loads just deduplicated, rows dated after the latest current date are superseded.
        max_day = lit(deduped_df.agg(F.max(epoch_day)).first()[0])
        candidates_df = candidates_df.filter(
            loaded_before(cutoff) | (epoch_day <= max_day)
        )
    return bronze_df.select(*_COLUMNS).limit(0)
