"""As-of (point-in-time) join of facts to the record version valid on each fact's date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
)

from tillhouse.operators.frames import materialize_with_metrics

# Maximum number of long-history keys to collect to the driver and inline in the query plan.
_MAX_LONG_KEYS = 1000


def join_as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_date: Column | str,
    valid_from: str,
    bucket_days: int = 128,
    how: str = "inner",
    hot_keys: Sequence | None = None,
) -> DataFrame:
    """Inner- or left-join each dated fact to the latest version on or before its date.

    ``versions`` must have at most one row per key and day. Each version is replicated into every
    time bucket of ``bucket_days`` that its validity period overlaps. The join is then an equi-join
    on key and bucket, which distributes a hot key across buckets and compares each fact with at
    most ``bucket_days`` versions.

    Bucketing multiplies the version rows, and most keys do not need it. If the facts' ``hot_keys``
    are given, only those, the null key and keys with more than ``bucket_days`` versions are
    bucketed. ``hot_keys`` never affects the result.
    """
    window = Window.partitionBy(key).orderBy(valid_from)
    numbered_versions = versions.withColumns(
        {"_next": lead(valid_from).over(window), "_number": row_number().over(window)}
    )
    validity_cols = {"_from": unix_date(valid_from), "_to": unix_date("_next") - 1}
    is_first_over_limit = col("_number") == bucket_days + 1
    periods, metrics = materialize_with_metrics(
        numbered_versions.withColumns(validity_cols).drop(valid_from, "_next"),
        last_change=F.max("_from"),
        long_keys=count_if(is_first_over_limit),
    )
    is_bucketed = lit(True)
    if hot_keys is not None and metrics["long_keys"] <= _MAX_LONG_KEYS:
        long_history_keys = (
            periods.filter(is_first_over_limit).select(key).take(metrics["long_keys"])
        )
        is_bucketed = isnull(key) | col(key).isin(
            [*hot_keys, *(row[0] for row in long_history_keys)]
        )
    # Nothing changes after the latest version, so later fact dates are clamped to its date.
    last_change = lit(metrics["last_change"]).cast("int")

    def get_bucket(day: Column) -> Column:
        return when(is_bucketed, floor(day / bucket_days)).otherwise(0)

    start_day = col("_from")
    end_day = coalesce("_to", last_change)
    fact_day = least(unix_date(fact_date), last_change)
    bucketed_versions = periods.withColumn(
        "_bucket", explode(sequence(get_bucket(start_day), get_bucket(end_day)))
    ).withColumnRenamed(key, "_key")
    bucketed_facts = facts.filter(isnotnull(fact_date)).withColumn(
        "_fact_bucket", get_bucket(fact_day)
    )
    keys_match = (col(key) == col("_key")) & (col("_fact_bucket") == col("_bucket"))
    # Force a sort-merge join: Spark would use the pre-explode size of ``bucketed_versions`` and
    # might broadcast it.
    joined = bucketed_facts.join(
        bucketed_versions.hint("merge"),
        keys_match & fact_day.between(start_day, end_day),
        how,
    )
    return joined.drop("_key", "_bucket", "_fact_bucket", "_number", "_from", "_to")
