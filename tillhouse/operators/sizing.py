"""Partition sizing that keeps per-task memory independent of input size.

Spark sizes tasks by compressed bytes: up to 128 MB of Parquet or 64 MB of shuffle output, and more
once the shuffle partition limit is reached. The same rows take about fifteen times as much memory
in a sort or hash table.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import new_scratch_path

TARGET_TASK_BYTES = 16 * 2**20

# Data is about four times larger in a shuffle than in Parquet.
_INPUT_BYTES_PER_PARTITION = TARGET_TASK_BYTES // 4
_BYTE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": TARGET_TASK_BYTES,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": TARGET_TASK_BYTES,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2
    * TARGET_TASK_BYTES,
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_UNKNOWN_SIZE = 2**63 - 1


def create_sized_session(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Create a session that scales task count, rather than task size, with the Parquet input.

    It shares the catalog of ``spark`` and copies its configuration, keeping any settings that
    already give smaller partitions. ``spark`` itself is not modified.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for name, limit in _BYTE_LIMITS.items():
        session.conf.set(name, min(limit, parse_bytes(spark.conf.get(name))))
    num_partitions = input_bytes // _INPUT_BYTES_PER_PARTITION
    session.conf.set(
        _SHUFFLE_PARTITIONS_KEY,
        max(num_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))),
    )
    return session


def partition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the size of the source files."""
    spark = df.sparkSession
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
    num_partitions = (
        sum(size for size in sizes if size < _UNKNOWN_SIZE)
        // _INPUT_BYTES_PER_PARTITION
    )
    min_partitions = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
    )
    return df.repartition(max(num_partitions, min_partitions), *keys)


def materialize_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Materialize ``df`` with its own session's configuration and read it back in ``spark``."""
    path = new_scratch_path(spark, "result")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
