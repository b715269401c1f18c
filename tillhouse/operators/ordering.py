"""Row numbers, running totals and ranks without sorting an entire group in one task.

A window such as "all customers by spend" or "this category's products by revenue" processes its
entire partition on one core. These operators range-partition rows by the sort order, process each
range independently, and add the totals of the preceding ranges as offsets. Range boundaries are
sampled, so the range assignment is always materialized before it is reused.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.money import integer_divide
from tillhouse.operators.broadcasting import shuffle_if_large
from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import join_null_safe

_RANGE_ID_COLUMN = "_range"


def _partition_by_range(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.repartitionByRange(*keys).withColumn(
        _RANGE_ID_COLUMN, spark_partition_id()
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``position`` and the ``row_count`` of its partition.

    ``order_by`` must break every tie within a partition.
    """
    keys = [*partition_by, *order_by]
    ranges = _partition_by_range(df, *keys).sortWithinPartitions(*keys)
    return add_row_numbers_by_chunk(ranges, _RANGE_ID_COLUMN, partition_by).drop(
        _RANGE_ID_COLUMN
    )


def add_row_numbers_by_chunk(
    df: DataFrame, chunk: str, partition_by: Sequence[str]
) -> DataFrame:
    """Like :func:`add_row_numbers`, for partitions that are already split into ordered chunks.

    A task reads a chunk's rows in order and assigns consecutive ids. A row's position is its row
    number within the chunk plus the row count of all chunks with a lower ``chunk`` value.
    """
    df = materialize(df.withColumn("_id", monotonically_increasing_id()))
    keys = [*partition_by, chunk]
    window = Window.partitionBy(*partition_by)
    offsets = (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"), F.max("_id").alias("_last_id"))
        .select(
            *keys,
            (F.sum("_rows").over(window.orderBy(chunk)) - col("_last_id")).alias(
                "_shift"
            ),
            F.sum("_rows").over(window).alias("row_count"),
        )
    )
    # Every row has a match, but with an inner join Spark might broadcast the left side.
    joined_df = join_null_safe(df, offsets, keys, "left")
    return joined_df.withColumn("position", col("_id") + col("_shift")).drop(
        "_id", "_shift"
    )


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weights: dict[str, Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each non-null integer weight.

    These are the cumulative sum through the current row and the partition total, respectively.
    ``order_by`` must break every tie within a partition.
    """
    ranges = materialize(_partition_by_range(df, *partition_by, *order_by))
    return _accumulate_across_ranges(ranges, order_by, weights, partition_by)


def _accumulate_across_ranges(
    ranges: DataFrame,
    order_by: Sequence[Column | str],
    weights: dict[str, Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    keys = [*partition_by, _RANGE_ID_COLUMN]
    window = Window.partitionBy(*partition_by)
    preceding = window.orderBy(_RANGE_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        ranges.groupBy(*keys)
        .agg(*(F.sum(weight).alias(f"_{name}") for name, weight in weights.items()))
        .select(
            *keys,
            *(
                F.sum(f"_{name}").over(preceding).alias(f"running_{name}")
                for name in weights
            ),
            *(
                F.sum(f"_{name}").over(window).alias(f"total_{name}")
                for name in weights
            ),
        )
    )
    cumulative = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = {
        f"running_{name}": zeroifnull(f"running_{name}")
        + F.sum(weight).over(cumulative)
        for name, weight in weights.items()
    }
    return (
        join_null_safe(ranges, offsets, keys, "left")
        .withColumns(running)
        .drop(_RANGE_ID_COLUMN)
    )


def add_descending_totals(df: DataFrame, value_col: str, weight: Column) -> DataFrame:
    """Add the total weight of rows with a greater ``value_col``, of tied rows and of all rows.

    The new columns are ``weight_above``, ``weight_tied`` and ``total_weight``. A skewed value is
    distributed across multiple ranges, then aggregated to one row in the first of those ranges.
    """
    ranges = materialize(
        _partition_by_range(df, desc(value_col), xxhash64(*df.columns))
    )
    ties = ranges.groupBy(value_col).agg(
        F.sum(weight).alias("weight_tied"),
        F.min(_RANGE_ID_COLUMN).alias(_RANGE_ID_COLUMN),
    )
    totals = (
        _accumulate_across_ranges(
            ties, [desc(value_col)], {"weight": col("weight_tied")}
        )
        .withColumn("weight_above", col("running_weight") - col("weight_tied"))
        .drop("running_weight")
    )
    return join_null_safe(ranges.drop(_RANGE_ID_COLUMN), totals, [value_col], "left")


def rank_descending(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add a 1-based global rank by descending ``value_col``. Ties share a rank and leave gaps."""
    totals = add_descending_totals(df, value_col, lit(1))
    return totals.select(*df.columns, (col("weight_above") + 1).alias(rank_col))


def ntile_from_position(position: Column, row_count: Column, num_tiles: int) -> Column:
    """Compute SQL NTILE from a 1-based position. The first tiles each get one remainder row."""
    tile_size = integer_divide(row_count, num_tiles)
    remainder = row_count % num_tiles
    in_larger_tile = position <= remainder * (tile_size + 1)
    return 1 + when(
        in_larger_tile, integer_divide(position - 1, tile_size + 1)
    ).otherwise(integer_divide(position - 1 - remainder, tile_size))


def rank_top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows, numbered in ``place``. Each task emits only its local top N."""
    top_df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return top_df.select(row_number.alias("place"), "*")


def grand_total(column: str) -> Column:
    """Sum a column over all rows of a small aggregate, such as one row per month or country."""
    return F.sum(column).over(Window.partitionBy())
