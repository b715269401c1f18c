"""Monthly profiling of every business column to detect drift in source data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    length,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from tillhouse.entities import Entity
from tillhouse.functions.dates import load_date, month_start


def column_profile(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Compute null, distinct, new-value and top-value counts and min/max per column and load month.

    Min/max use the value for numbers, length for strings, epoch days for dates and 0/1 for Booleans.
    All columns are profiled in one scan. Value counts are aggregated by month first, so a
    frequent value contributes at most one row per month to later stages.
    """
    cells = array(
        *(_build_cell_struct(name, kind) for name, kind in entity.fields.items())
    )
    first_month = F.min("load_month").over(Window.partitionBy("column_name", "value"))
    is_not_null = col("value").isNotNull()
    count = col("count")
    return (
        bronze_df.select(month_start(load_date()).alias("load_month"), inline(cells))
        .groupBy("column_name", "value", "measure", "load_month")
        .count()
        .withColumn("is_new", col("load_month") == first_month)
        .groupBy(lit(entity.name).alias("entity"), "load_month", "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            zeroifnull(F.sum(when(~is_not_null, count))).alias("null_count"),
            count_if(is_not_null).alias("distinct_count"),
            count_if(is_not_null & col("is_new")).alias("new_values"),
            zeroifnull(F.max(when(is_not_null, count))).alias("top_count"),
            F.min("measure").alias("min_measure"),
            F.max("measure").alias("max_measure"),
        )
    )


def _build_cell_struct(name: str, kind: str) -> Column:
    value = measure = col(name)
    if kind == "string":
        measure = length(value)
    elif kind == "date":
        value = measure = unix_date(value)
    elif kind == "double":
        # Adding zero normalizes -0.0 to 0.0.
        value = value + 0.0
        measure = when(F.abs(value) < float("inf"), value)
    return struct(
        lit(name).alias("column_name"),
        value.cast("string").alias("value"),
        measure.cast("double").alias("measure"),
    )
