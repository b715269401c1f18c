"""Base class and state tables shared by the live tables."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tillhouse.entities import LINEAGE_FIELDS, Entity
from tillhouse.functions.money import (
    WIDE_INTEGER,
    is_oversized,
    cents_to_amount,
    to_cents,
)
from tillhouse.operators.frames import materialize
from tillhouse.operators.latest import get_latest_records, load_position
from tillhouse.session import scratch_under
from tillhouse.streaming.feed import start_stream
from tillhouse.warehouse.folders import NumberedFolders
from tillhouse.warehouse.housekeeping import WORK_FOLDER
from tillhouse.warehouse.silver import clean
from tillhouse.warehouse.tables import KeyedTable, TableVersion

logger = logging.getLogger(__name__)


class LiveTable(ABC):
    """A materialized result that is updated after each micro-batch of its bronze streams."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine the bronze streams into one stream with only the data :meth:`update` needs."""

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Must be idempotent under full or partial replay."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the latest completed batch."""

    def start(
        self, *streams: DataFrame, interval: str | None = "1 minute"
    ) -> StreamingQuery:
        """Start the streaming query in the background, resuming from the last checkpoint."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            scratch_dir = (
                f"{self.location}/{WORK_FOLDER}/{NumberedFolders.name(batch_id)}"
            )
            with scratch_under(self.spark, scratch_dir):
                self.update(batch_df, batch_id)

        return start_stream(
            self.prepare(*streams),
            f"{self.location}/checkpoint",
            process_batch,
            interval,
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that arrived since the last run and return the result."""
        self.start(*streams, interval=None).awaitTermination()
        return self.read()


class LatestRecordsTable(KeyedTable):
    """The latest valid record for each key, regardless of arrival order."""

    def __init__(
        self, spark: SparkSession, path: str, entity: Entity, columns: Sequence[str]
    ):
        selected_fields = {name: entity.fields[name] for name in (entity.key, *columns)}
        super().__init__(spark, path, selected_fields | LINEAGE_FIELDS, [entity.key])
        self.entity = entity

    def candidates(self, bronze_df: DataFrame) -> DataFrame:
        """Clean the bronze rows, drop null keys and select the table's columns."""
        return (
            clean(bronze_df, self.entity).dropna(subset=self.keys).select(*self.fields)
        )

    def absorb(self, candidates_df: DataFrame, batch_id: int) -> TableVersion:
        """Upsert the latest candidate for each key if it is newer than any existing record."""
        key = self.entity.key
        latest_df = get_latest_records(candidates_df, key)
        existing_df = None
        if self.version(batch_id - 1).rows:
            latest_df = materialize(latest_df)
            existing_df = materialize(self.matching(latest_df, batch_id - 1))
            latest_df = latest_df.join(
                existing_df.select(key, load_position().alias("held")), key, "left"
            )
            latest_df = latest_df.filter(
                col("held").isNull() | (load_position() > col("held"))
            )
        version = self.merge(latest_df, batch_id, existing_df)
        logger.info(
            "Batch %d of %s rows: %d inserted, %d updated.",
            batch_id,
            self.entity.name,
            version.inserted,
            version.updated,
        )
        return version


class OrderTotals(KeyedTable):
    """Incrementally maintained order count, revenue and other sums per group.

    A retraction must exactly cancel an addition, so sums are stored as wide integers. An amount too
    large for exact cents is not summed: it becomes part of the key, and its orders are counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group_fields: dict[str, str],
        sum_columns: Sequence[str] = (),
    ):
        self.groups = list(group_fields)
        self.counts = ["order_count", *sum_columns]
        key_fields = group_fields | {"oversized": "double"}
        fields = key_fields | dict.fromkeys([*self.counts, "cents"], WIDE_INTEGER)
        super().__init__(spark, path, fields, list(key_fields), nulls_match=True)

    def adjust(
        self, added_df: DataFrame, retracted_df: DataFrame, batch_id: int
    ) -> None:
        """Apply added and retracted orders to the totals, writing only the affected groups."""
        totals_df = self._summed(
            self._terms(added_df, 1).union(self._terms(retracted_df, -1))
        )
        existing_df = None
        if self.version(batch_id - 1).rows:
            deltas_df = materialize(totals_df)
            existing_df = materialize(self.matching(deltas_df, batch_id - 1))
            totals_df = self._summed(deltas_df.unionByName(existing_df))
        self.merge(totals_df, batch_id, existing_df)

    def occupied(self) -> DataFrame:
        """Return counts and ``revenue`` for groups that still have orders after corrections."""
        count_exprs = (
            F.sum(name).try_cast("bigint").alias(name) for name in self.counts
        )
        non_empty_df = self.read().filter(col("order_count") > 0)
        return non_empty_df.groupBy(*self.groups).agg(
            *count_exprs, self.revenue().alias("revenue")
        )

    @staticmethod
    def revenue() -> Column:
        """Return an aggregate expression for total revenue, including oversized amounts."""
        oversized_total = F.sum(col("oversized") * col("order_count"))
        return cents_to_amount(F.sum("cents").cast("double")) + oversized_total

    def _terms(self, orders_df: DataFrame, sign: int) -> DataFrame:
        derived_columns = {
            "oversized": when(is_oversized(), col("total_amount")).otherwise(0.0),
            "cents": when(~is_oversized(), to_cents().cast("bigint")),
            "order_count": lit(1),
        }
        measures = [*self.counts, "cents"]
        deltas = [
            (zeroifnull(name).cast("decimal(19,0)") * sign).alias(name)
            for name in measures
        ]
        return orders_df.withColumns(derived_columns).select(*self.keys, *deltas)

    def _summed(self, df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).cast(WIDE_INTEGER).alias(name)
            for name in [*self.counts, "cents"]
        )
        return df.groupBy(*self.keys).agg(*sum_exprs)
