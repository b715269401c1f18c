"""MERGE (upsert) for plain DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.broadcasting import shuffle_if_large
from tillhouse.operators.joins import join_null_safe


def _join_on_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool, how: str
) -> DataFrame:
    source_keys = shuffle_if_large(source.select(*keys), keys)
    if null_safe:
        return join_null_safe(target, source_keys, keys, how)
    return target.join(source_keys, list(keys), how).select(target.columns)


def get_matched_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the target rows that match a source key, which an upsert would replace."""
    return _join_on_keys(target, source, keys, null_safe, "left_semi")


def get_unmatched_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the target rows that match no source key, which an upsert would leave unchanged."""
    return _join_on_keys(target, source, keys, null_safe, "left_anti")


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing matched rows in full and inserting the rest.

    No rows are deleted. Unless ``null_safe`` is set, a row with a null key is always inserted.
    Only the source keys are joined, so a small batch does not shuffle the target.
    """
    return get_unmatched_rows(target, source, keys, null_safe).unionByName(source)
