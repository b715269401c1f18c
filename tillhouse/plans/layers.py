"""Jobs that build silver and gold tables from bronze, plus conformed and SCD2 variants of gold."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits.history import build_scd2_history
from tillhouse.entities import CUSTOMER, ORDER, PRODUCT
from tillhouse.plans.dataset import Dataset
from tillhouse.session import new_scratch_path
from tillhouse.warehouse.gold import build_order_calendar
from tillhouse.warehouse.labels import MAPPING_TABLE_NAME, write_conformed_tables
from tillhouse.warehouse.silver import clean
from tillhouse.warehouse.snapshots import SnapshotStore
from tillhouse.warehouse.versioned import write_scd2_tables


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer rows that have an id and an email, with cleaned attributes."""
    return clean(Dataset(spark, data_dir).bronze(CUSTOMER), CUSTOMER)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product rows with cleaned price, stock and rating values."""
    return clean(Dataset(spark, data_dir).bronze(PRODUCT), PRODUCT)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order rows with an id and a positive amount, including duplicates and corrections."""
    return clean(Dataset(spark, data_dir).bronze(ORDER), ORDER)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned customer dimension from each customer's latest valid row."""
    return Dataset(spark, data_dir).gold(CUSTOMER)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, including inactive products and rows with a missing id."""
    return Dataset(spark, data_dir).gold(PRODUCT)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table: one row per transaction, with corrections applied."""
    return Dataset(spark, data_dir).gold(ORDER)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, covering every day of each year that has an order."""
    return build_order_calendar(Dataset(spark, data_dir).orders())


def conform_labels(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the star schema as ``conformed``, with standardized labels; return the mapping."""
    store = SnapshotStore(
        spark, f"{location or new_scratch_path(spark, 'warehouse')}/conformed"
    )
    write_conformed_tables(Dataset(spark, data_dir).star(), store)
    store.publish("conformed")
    return spark.table(f"conformed.{MAPPING_TABLE_NAME}")


def versioned_star_schema(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish a star schema with SCD2 dimensions as ``versioned`` and return its fact table."""
    dataset = Dataset(spark, data_dir)
    store = SnapshotStore(
        spark, f"{location or new_scratch_path(spark, 'warehouse')}/versioned"
    )
    histories = {
        entity: build_scd2_history(dataset.bronze(entity), entity)
        for entity in (CUSTOMER, PRODUCT)
    }
    write_scd2_tables(dataset.orders(), histories, store, traffic=dataset.bronze(ORDER))
    store.publish("versioned")
    return spark.table(f"versioned.{ORDER.gold_name}")
