"""Broadcast join selection based on measured table size.

By default, Spark broadcasts tables up to 10 MB and splits skewed partitions from 256 MB. Between
those thresholds, for example with a million customers, it does neither, and a single task
processes all orders of a walk-in account.

The 10 MB threshold applies to compressed files, though, which can expand to a hash table of
hundreds of megabytes. The limit in this module applies to that hash table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, lit, octet_length, zeroifnull
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
    StructField,
)

from tillhouse.operators.frames import estimate_size_bytes, materialize_with_metrics

BROADCAST_LIMIT_KEY = "spark.tillhouse.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT_BYTES = 128 * 2**20

# Bytes per row header, per hash table entry and per field (excluding variable-length data).
_ROW_BYTES, _ENTRY_BYTES, _FIELD_BYTES = 16, 32, 8
# Skip measuring tables whose files are at least this many times smaller than the limit.
_MAX_EXPANSION_FACTOR = 64


def broadcast_if_small(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Mark ``df`` for broadcast if its hash table on ``keys`` is within the session's limit."""
    return try_broadcast(df, keys)[0]


def try_broadcast(df: DataFrame, keys: Sequence[str] = ()) -> tuple[DataFrame, bool]:
    """Return the result of :func:`broadcast_if_small` and whether it will be broadcast.

    Spark's size estimate is only used to skip measurement in clear cases: when the table is tiny
    and Spark will broadcast it automatically, or when even its compressed files are too large.
    """
    (limit, auto_threshold), estimated_bytes = _get_broadcast_limits(
        df
    ), estimate_size_bytes(df)
    if estimated_bytes <= min(auto_threshold, limit // _MAX_EXPANSION_FACTOR):
        return df, True
    if estimated_bytes < limit:
        df, metrics = materialize_with_metrics(
            df, count=F.count("*"), size=_total_size_bytes(df, keys)
        )
        if _estimate_hash_table_bytes(**metrics) <= limit:
            return broadcast(df), True
    return df.hint("merge") if estimate_size_bytes(df) <= auto_threshold else df, False


def shuffle_if_large(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prevent Spark from auto-broadcasting a join input that is small only when compressed."""
    limit, auto_threshold = _get_broadcast_limits(df)
    if not limit // _MAX_EXPANSION_FACTOR < estimate_size_bytes(df) <= auto_threshold:
        return df
    count, size = df.agg(F.count("*"), _total_size_bytes(df, keys)).first()
    return df if _estimate_hash_table_bytes(count, size) <= limit else df.hint("merge")


def _get_broadcast_limits(df: DataFrame) -> tuple[int, int]:
    """Return the hash table size limit and Spark's auto-broadcast threshold, in bytes."""
    spark = df.sparkSession
    limit = int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT_BYTES)))
    return limit, spark._jconf.autoBroadcastJoinThreshold()


def _estimate_hash_table_bytes(count: int, size: int) -> int:
    """Estimate the hash table size, given that row and entry storage each grow by doubling."""
    return sum(
        1 << (nbytes - 1).bit_length()
        for nbytes in (size, count * _ENTRY_BYTES)
        if nbytes
    )


def _total_size_bytes(df: DataFrame, keys: Sequence[str]) -> Column:
    """Sum the row sizes in bytes. Any key other than a single integer is stored twice."""
    size = _row_size_bytes(df.schema.fields)
    key_fields = [df.schema[name] for name in keys]
    if len(key_fields) > 1 or not all(
        isinstance(field.dataType, IntegralType) for field in key_fields
    ):
        size += _row_size_bytes(key_fields)
    return zeroifnull(F.sum(size))


def _row_size_bytes(fields: Sequence[StructField]) -> Column:
    lengths = [
        zeroifnull(octet_length(col(field.name).cast("string")))
        for field in fields
        if not isinstance(field.dataType, (BooleanType, DateType, NumericType))
    ]
    padded_lengths = (ceil(length / _FIELD_BYTES) * _FIELD_BYTES for length in lengths)
    return sum(padded_lengths, lit(_ROW_BYTES + _FIELD_BYTES * len(fields)))
