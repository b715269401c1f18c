"""Helpers for creating, combining and materializing DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from tillhouse.entities import to_ddl
from tillhouse.session import new_scratch_path


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_empty_df(spark: SparkSession, fields: dict[str, str]) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = [f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in fields.items()]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], fields: dict[str, str]
) -> DataFrame:
    """Create a small DataFrame from literal values without starting Python workers."""
    if not rows:
        return create_empty_df(spark, fields)
    records = [
        struct(
            *(
                lit(value).cast(fields[name]).alias(name)
                for name, value in zip(fields, row)
            )
        )
        for row in rows
    ]
    return spark.range(0, 1, numPartitions=1).select(inline(array(*records)))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which is derived from source file sizes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame across all cores.

    Adaptive query execution sizes partitions by bytes and would coalesce it into one task. Larger
    inputs get one partition per megabyte, capped at the session's shuffle partition count.
    """
    spark = rows.sparkSession
    target = max(
        spark.sparkContext.defaultParallelism, estimate_size_bytes(rows) // 2**20
    )
    return rows.repartition(
        min(target, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys
    )


def read_parquet(spark: SparkSession, path: str, fields: dict[str, str]) -> DataFrame:
    """Read Parquet with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(to_ddl(fields)).parquet(path)


def write_with_metrics(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **metrics: Column
) -> dict:
    """Write to a new Parquet directory and return the metrics observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    observed_df.write.parquet(path, partitionBy=list(partition_by) or None)
    return observation.get


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write to a new Parquet directory, by default in shared scratch space, and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer the actual size.
    """
    path = path or new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, path: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics computed in the same pass."""
    path = path or new_scratch_path(rows.sparkSession, "stage")
    metric_values = write_with_metrics(rows, path, **metrics)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), metric_values


def materialize_with_count(
    rows: DataFrame, path: str | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized_df, metric_values = materialize_with_metrics(
        rows, path, count=count("*")
    )
    return materialized_df, metric_values["count"]
