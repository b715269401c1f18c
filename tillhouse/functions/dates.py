"""Helpers for date parts and timezone-naive timestamps."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, lit, month, trunc, year

# Exactly 52 weeks, so year-over-year comparisons use the same weekday.
PRIOR_YEAR_DAYS = 364


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal independent of the session and system time zones."""
    return lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current naive UTC time, the default run timestamp. DST cannot reorder loads."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def month_start(date_col: Column | str = "transaction_date") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def year_of(date_col: Column | str = "transaction_date") -> Column:
    """Extract the year as a bigint, the type used for all integers in reports."""
    return year(date_col).cast("bigint")


def month_of(date_col: Column | str = "transaction_date") -> Column:
    """Extract the month (1-12) as a bigint."""
    return month(date_col).cast("bigint")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return datediff(end, start).cast("bigint")


def load_date() -> Column:
    """Return the ingestion date of a bronze row."""
    return col("ingestion_timestamp").cast("date")


def loaded_before(cutoff: datetime) -> Column:
    """Check whether a bronze row was ingested strictly before ``cutoff``."""
    return col("ingestion_timestamp") < timestamp_literal(cutoff)
