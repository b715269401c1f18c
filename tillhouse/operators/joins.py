"""Skew-aware joins that avoid sending a hot key to a single task.

A small right side is broadcast to avoid a shuffle. A large one requires a shuffle join, where
adaptive query execution splits skewed partitions. It does so only if both inputs come directly
from a shuffle and nothing downstream reuses that partitioning; a plain ``=`` join to a table that
was just grouped by the same key is never split. These joins use key expressions that hash
differently, which forces a dedicated shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, desc, isnotnull
from pyspark.sql.types import IntegralType

from tillhouse.operators.broadcasting import broadcast_if_small, try_broadcast
from tillhouse.operators.sizing import partition_by_size

# Maximum number of keys that Spark's frequent-items sketch can track.
_MAX_HOT_KEYS = 10_000
# A task processes a few hundred thousand fact rows, so keys below this count cannot cause skew.
_MIN_HOT_ROWS = 50_000


def join_null_safe(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a DataFrame with one row per group, treating null keys as equal."""
    aliases = {key: f"_group_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(groups_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension on a possibly skewed key. Null keys never match."""
    dimension = broadcast_if_small(dimension.filter(isnotnull(key)), [key])
    return _join_skew_aware(facts, dimension, key, how)


def aggregate_and_lookup(
    facts: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    dimension: DataFrame,
    key: str,
    key_sample: DataFrame | None = None,
) -> DataFrame:
    """Compute ``lookup(aggregate(facts), dimension, key)`` where the grouping includes ``key``.

    If the dimension is too large to broadcast, the facts are shuffled by key once for both the
    aggregation and the join. To avoid skew, hot keys are aggregated map-side and joined separately.
    They are detected from ``key_sample``, which approximates the facts' key distribution but may
    be cheaper to scan. It defaults to the facts and never affects the result.
    """
    dimension, is_broadcast = try_broadcast(dimension.filter(isnotnull(key)), [key])
    if is_broadcast:
        return _join_skew_aware(aggregate(facts), dimension, key)
    is_hot = col(key).isin(
        _find_hot_keys(facts if key_sample is None else key_sample, key)
    )
    non_hot_df = aggregate(
        partition_by_size(facts.filter(isnotnull(key) & ~is_hot), key)
    )
    hot_df = lookup(aggregate(facts.filter(is_hot)), dimension.filter(is_hot), key)
    return hot_df.unionByName(non_hot_df.join(dimension, key))


def key_frequencies_from_counts(
    counts: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Build the ``key_sample`` for :func:`aggregate_and_lookup` from per-key fact counts.

    Returns the most frequent keys, limited so that the sketch reports all of them as hot. If no
    key reaches the threshold, the result is empty and the facts are scanned only once.
    """
    hot_keys = counts.filter(isnotnull(key) & (col(count_col) >= _MIN_HOT_ROWS))
    return (
        hot_keys.orderBy(desc(count_col))
        .limit(_get_sketch_size(counts) - 1)
        .select(key)
    )


def find_frequent_keys(df: DataFrame, keys: Sequence[str]) -> dict[str, list]:
    """Find frequent non-null values for each key column in a single scan.

    Includes every value that would fill more than a quarter of a shuffle partition, subject to
    the sketch's size limit.
    """
    freq_items = df.freqItems(
        list(keys), 1 / min(4 * _get_sketch_size(df), _MAX_HOT_KEYS)
    ).first()
    return {
        key: [x for x in items if x is not None] for key, items in zip(keys, freq_items)
    }


def _find_hot_keys(df: DataFrame, key: str) -> list:
    """Return up to one key per shuffle partition, including all that exceed a partition's share."""
    return (
        df.filter(isnotnull(key)).freqItems([key], 1 / _get_sketch_size(df)).first()[0]
    )


def _get_sketch_size(df: DataFrame) -> int:
    return min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_HOT_KEYS
    )


def _join_skew_aware(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    if not isinstance(dimension.schema[key].dataType, IntegralType):
        return join_null_safe(facts, dimension, [key], how)
    # Bitwise NOT keeps the join key a single integer, for which Spark has a faster hash table.
    condition = bitwise_not(key) == bitwise_not("_id")
    return facts.join(dimension.withColumnRenamed(key, "_id"), condition, how).drop(
        "_id"
    )
