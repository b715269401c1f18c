"""Deliver a bronze change feed to a consumer's directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import Entity
from tillhouse.operators.frames import create_empty_df, read_parquet, union_all
from tillhouse.streaming.feed import consume_available
from tillhouse.warehouse.folders import NumberedFolders


class Outbox:
    """A consumer's copy of a change feed. Each bronze row is written exactly once, unchanged."""

    def __init__(self, spark: SparkSession, location: str, entity: Entity):
        self.spark = spark
        self.fields = entity.bronze_fields
        self._batches = NumberedFolders(spark, location)

    def deliver(self, stream_df: DataFrame) -> DataFrame:
        """Write and return the rows appended since the last delivery."""
        delivered_dfs = [create_empty_df(self.spark, self.fields)]

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self._batches.exists(batch_id):
                with self._batches.writing(batch_id) as (staging_dir, _):
                    batch_df.write.parquet(f"{staging_dir}/rows")
            path = f"{self._batches.path(batch_id)}/rows"
            delivered_dfs.append(read_parquet(self.spark, path, self.fields))

        consume_available(stream_df, f"{self._batches.root}/checkpoint", write_batch)
        return union_all(delivered_dfs)
