"""Data quality, reconciliation and history reports over the bronze tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import columns, history, quality, reconciliation
from tillhouse.entities import CUSTOMER, ENTITIES, ORDER, PRODUCT
from tillhouse.operators.frames import union_all
from tillhouse.operators.sizing import materialize_to_session
from tillhouse.plans.dataset import Dataset
from tillhouse.session import new_scratch_path
from tillhouse.warehouse.snapshots import SnapshotTable


def quality_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows that violate each data quality rule."""
    data = Dataset(spark, data_dir)
    return union_all(
        quality.audit_quality_rules(data.bronze(entity), entity) for entity in ENTITIES
    )


def customer_quality_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the customer rows that must be dropped or repaired, by country."""
    return quality.customer_quality_by_country(
        Dataset(spark, data_dir).bronze(CUSTOMER)
    )


def excluded_bronze_rows(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the bronze rows excluded from silver to ``quarantine.excluded_rows``."""
    data = Dataset(spark, data_dir)
    excluded = (
        quality.find_excluded_rows(data.bronze(entity), entity)
        for entity in (CUSTOMER, ORDER)
    )
    quarantine = SnapshotTable(
        spark, location or new_scratch_path(spark, "quarantine"), "excluded_rows"
    )
    quarantine.replace(union_all(excluded))
    quarantine.publish("quarantine")
    return quarantine.read()


def merge_stats_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver rows inserted and updated by each historical load."""
    data = Dataset(spark, data_dir)
    return union_all(
        reconciliation.merge_stats_by_load(data.bronze(entity), entity)
        for entity in ENTITIES
    )


def repeated_loads_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were loaded into bronze more than once."""
    data = Dataset(spark, data_dir)
    return union_all(
        reconciliation.find_duplicate_loads(data.bronze(entity), entity)
        for entity in ENTITIES
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly order row counts and revenue from bronze through to the marts."""
    data = Dataset(spark, data_dir)
    customers = data.customers()
    products = data.products()
    return reconciliation.reconcile_layers(data.bronze(ORDER), customers, products)


def orphan_orders_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order foreign keys missing from the dimensions and the revenue lost from the marts."""
    data = Dataset(spark, data_dir)
    return reconciliation.find_orphan_orders(
        data.orders(), data.bronze(CUSTOMER), data.bronze(PRODUCT)
    )


def load_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order load latency in days, by month and channel."""
    return reconciliation.load_latency(Dataset(spark, data_dir).bronze(ORDER))


def order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that changed after their initial load."""
    return history.find_order_corrections(Dataset(spark, data_dir).bronze(ORDER))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's revenue at month-end close with its current value."""
    return history.revenue_restatement(Dataset(spark, data_dir).bronze(ORDER))


def customer_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history, with a validity interval for each version."""
    return history.build_scd2_history(
        Dataset(spark, data_dir).bronze(CUSTOMER), CUSTOMER
    )


def product_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of product name, category, price and status, excluding stock."""
    return history.build_scd2_history(Dataset(spark, data_dir).bronze(PRODUCT), PRODUCT)


def fact_orders_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2023, 1, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of orders with their customer and product attributes."""
    data = Dataset(spark, data_dir)
    snapshots = (
        history.get_snapshot_as_of(data.bronze(e), e, moment)
        for e in (ORDER, CUSTOMER, PRODUCT)
    )
    return history.enrich_orders(*snapshots)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze column's nulls, value range and distinct values by month."""
    data = Dataset(spark, data_dir).in_small_tasks()
    profiles = (
        columns.column_profile(data.bronze(entity), entity) for entity in ENTITIES
    )
    return materialize_to_session(union_all(profiles), spark)
