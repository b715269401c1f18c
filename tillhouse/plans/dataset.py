"""Job inputs: a directory of bronze and landing tables, and the current state derived from them."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import CUSTOMER, ENTITIES, ORDER, PRODUCT, Entity
from tillhouse.marts import totals
from tillhouse.operators.frames import estimate_size_bytes
from tillhouse.operators.sizing import create_sized_session
from tillhouse.sources.landing import LandingTables
from tillhouse.sources.tables import get_bronze_path, read_bronze, stream_bronze
from tillhouse.warehouse.gold import StarSchema, build_dim_date, build_gold_table
from tillhouse.warehouse.recent import recent_orders
from tillhouse.warehouse.silver import get_latest_valid_records, build_merge_source

# Jobs use fixed run timestamps so that their results are reproducible.
HISTORY_RUN_TIME = datetime(2024, 1, 5)
LANDING_RUN_TIME = datetime(2024, 2, 1)


@dataclass(frozen=True)
class Dataset:
    """The ``raw_<entity>`` and ``landing_<entity>`` Parquet tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def in_small_tasks(self) -> "Dataset":
        """Return a copy in a separate session with small partitions, for memory-intensive jobs."""
        input_bytes = sum(
            estimate_size_bytes(self.bronze(entity)) for entity in ENTITIES
        )
        return replace(self, spark=create_sized_session(self.spark, input_bytes))

    def bronze(self, entity: Entity) -> DataFrame:
        """Read the entity's full bronze history."""
        return read_bronze(self.spark, self.data_dir, entity)

    def stream(self, entity: Entity, batch_bytes: int) -> DataFrame:
        """Stream the entity's append-only history, up to ``batch_bytes`` of whole files a batch."""
        path = get_bronze_path(self.data_dir, entity)
        return stream_bronze(
            self.spark, path, entity, maxBytesPerTrigger=str(batch_bytes)
        )

    def landing(self) -> LandingTables:
        """Return the landing tables, which hold the files pending ingestion."""
        return LandingTables(self.spark, self.data_dir)

    def orders(self) -> DataFrame:
        """Return the latest valid record for each order."""
        return get_latest_valid_records(self.bronze(ORDER), ORDER)

    def recent_orders(self, days: int) -> DataFrame:
        """Return a subset of :meth:`orders` covering at least ``days`` before the latest order."""
        return recent_orders(self.bronze(ORDER), days)

    def customers(self) -> DataFrame:
        """Return the latest valid record for each customer, cleaned."""
        return get_latest_valid_records(self.bronze(CUSTOMER), CUSTOMER)

    def products(self) -> DataFrame:
        """Return the latest record for each product with a non-null id, cleaned."""
        return get_latest_valid_records(self.bronze(PRODUCT), PRODUCT)

    def month_totals(self) -> DataFrame:
        """Aggregate sales by month."""
        return totals.month_totals(self.orders())

    def customer_totals(self) -> DataFrame:
        """Aggregate sales by known customer."""
        return totals.customer_totals(self.orders(), self.customers())

    def product_totals(self) -> DataFrame:
        """Aggregate sales by known product."""
        return totals.product_totals(self.orders(), self.products())

    def gold(self, entity: Entity) -> DataFrame:
        """Build the gold table as a single merge of the full history, without persisting it."""
        return build_gold_table(
            build_merge_source(self.bronze(entity), entity, HISTORY_RUN_TIME), entity
        )

    def star(self) -> StarSchema:
        """Build the star schema from the three :meth:`gold` tables and the date dimension."""
        return StarSchema(
            *map(self.gold, (ORDER, CUSTOMER, PRODUCT)), build_dim_date(self.spark)
        )
