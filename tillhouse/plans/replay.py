"""Jobs that replay the bronze history in load order, one batch at a time."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits.controls import summarize_change_feed_read
from tillhouse.entities import CUSTOMER, ENTITIES, ORDER, PRODUCT, Entity
from tillhouse.functions.dates import loaded_before
from tillhouse.operators.frames import union_all
from tillhouse.plans.dataset import HISTORY_RUN_TIME
from tillhouse.session import run_in_parallel, new_scratch_path
from tillhouse.sources.tables import get_bronze_path, read_bronze
from tillhouse.streaming.outbox import Outbox
from tillhouse.warehouse.bronze import BronzeTable
from tillhouse.warehouse.store import Warehouse

# The backfill processes rows loaded before this time; an incremental run processes the rest.
BACKFILL_RUN_TIME = datetime(2023, 12, 1)


def _replay_history(data_dir: str, bronze: BronzeTable) -> Iterator[datetime]:
    """Load the history into ``bronze`` in two batches, yielding the run time after each.

    An interrupted replay resumes from the last batch it loaded.
    """
    bronze.adopt(get_bronze_path(data_dir, bronze.entity), until=BACKFILL_RUN_TIME)
    if bronze.load_count() == 1:
        yield BACKFILL_RUN_TIME
        history = read_bronze(bronze.spark, data_dir, bronze.entity)
        bronze.append(history.filter(~loaded_before(BACKFILL_RUN_TIME)))
    yield HISTORY_RUN_TIME


def _replay_merges(
    spark: SparkSession, data_dir: str, location: str | None, entity: Entity
) -> DataFrame:
    warehouse = Warehouse(spark, location or new_scratch_path(spark, "warehouse"))
    for run_time in _replay_history(data_dir, warehouse.bronze(entity)):
        warehouse.merge(entity, run_time)
    return warehouse.silver(entity).read()


def merge_customers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build silver customers with a backfill and an incremental merge, and return the table."""
    return _replay_merges(spark, data_dir, location, CUSTOMER)


def merge_products(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build silver products with a backfill and an incremental merge, and return the table."""
    return _replay_merges(spark, data_dir, location, PRODUCT)


def merge_orders(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build silver orders with a backfill and an incremental merge, and return the table."""
    return _replay_merges(spark, data_dir, location, ORDER)


def bronze_change_feed(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Consume each change feed after every batch and once more at the end; summarize each read."""
    location = location or new_scratch_path(spark, "warehouse")

    def consume_change_feed(entity: Entity) -> DataFrame:
        bronze = Warehouse(spark, location).bronze(entity)
        outbox = Outbox(spark, f"{location}/outbox/{entity.name}", entity)
        batches = [
            outbox.deliver(bronze.stream()) for _ in _replay_history(data_dir, bronze)
        ]
        batches.append(outbox.deliver(bronze.stream()))
        return union_all(
            summarize_change_feed_read(batch, entity, read_number)
            for read_number, batch in enumerate(batches, start=1)
        )

    return union_all(run_in_parallel(spark, consume_change_feed, ENTITIES))
