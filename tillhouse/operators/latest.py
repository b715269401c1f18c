"""Deduplication of records to their latest version."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, struct

from tillhouse.entities import LOAD_ORDER


def load_position() -> Column:
    """Return a bronze row's load order as a single sortable struct."""
    return struct(*LOAD_ORDER)


def get_latest_records(df: DataFrame, *keys: str) -> DataFrame:
    """Return the most recently loaded record for each key.

    Spark applies the one-row limit in each map task before the shuffle, so even a heavily
    duplicated key sends only one row per task to its reducer.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, LOAD_ORDER))
    ranked_df = df.withColumn("_age", row_number().over(window))
    return ranked_df.filter(col("_age") == 1).drop("_age")
