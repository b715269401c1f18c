"""Jobs that set up a warehouse from the bronze history, refresh it and publish it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.audits.controls import compute_control_totals, audit_star_integrity
from tillhouse.entities import CUSTOMER, ENTITIES, ORDER, PRODUCT, Entity
from tillhouse.marts import publishing
from tillhouse.operators.frames import union_all
from tillhouse.plans.dataset import HISTORY_RUN_TIME, LANDING_RUN_TIME, Dataset
from tillhouse.session import run_in_parallel, new_scratch_path
from tillhouse.sources.landing import LandingTables
from tillhouse.sources.tables import get_bronze_path
from tillhouse.warehouse.drill import refresh_with_injected_failures
from tillhouse.warehouse.store import GOLD_DATABASE, Warehouse, read_published_star


def _create_warehouse_from_history(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    entities: Sequence[Entity] = ENTITIES,
) -> Warehouse:
    """Create a warehouse from the bronze tables in ``data_dir`` and merge them into silver."""
    warehouse = Warehouse(spark, location or new_scratch_path(spark, "warehouse"))

    def bootstrap_entity(entity: Entity) -> None:
        warehouse.adopt(get_bronze_path(data_dir, entity), entity, HISTORY_RUN_TIME)

    run_in_parallel(spark, bootstrap_entity, entities)
    return warehouse


def _refresh(
    spark: SparkSession, data_dir: str, location: str | None, entity: Entity
) -> DataFrame:
    warehouse = _create_warehouse_from_history(spark, data_dir, location, [entity])
    warehouse.refresh(LandingTables(spark, data_dir), LANDING_RUN_TIME, [entity])
    return spark.table(f"{GOLD_DATABASE}.{entity.gold_name}")


def dim_customer_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Refresh ``gold.dim_customer`` from the customer landing files and return it."""
    return _refresh(spark, data_dir, location, CUSTOMER)


def dim_product_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Refresh ``gold.dim_product`` from the product landing files and return it."""
    return _refresh(spark, data_dir, location, PRODUCT)


def fact_orders_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Carry landed order files through to ``gold.fact_orders`` and return it."""
    return _refresh(spark, data_dir, location, ORDER)


def warehouse_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load and merge all three feeds in one run, and report what changed for each."""
    warehouse = _create_warehouse_from_history(spark, data_dir, location)
    return warehouse.refresh(
        LandingTables(spark, data_dir), LANDING_RUN_TIME, database=None
    )


def warehouse_refresh_restart(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Inject failures at two critical points in a refresh, resume it and return control totals."""
    warehouse = _create_warehouse_from_history(spark, data_dir, location)
    refresh_with_injected_failures(
        spark, LandingTables(spark, data_dir), warehouse.location, LANDING_RUN_TIME
    )
    return union_all(
        compute_control_totals(
            warehouse.bronze(entity).read(),
            warehouse.silver(entity).read(),
            entity,
            LANDING_RUN_TIME,
        )
        for entity in ENTITIES
    )


def star_schema_rebuild(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild silver from the full history, publish ``gold`` and audit referential integrity."""
    _create_warehouse_from_history(spark, data_dir, location).publish()
    return audit_star_integrity(read_published_star(spark))


def publish_marts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the standard marts, register them in the ``mart`` database and return row counts."""
    star = Dataset(spark, data_dir).star()
    return publishing.publish_marts(star, location or new_scratch_path(spark, "marts"))


def landing_to_marts_refresh(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    calendar_end: str = "2024-12-31",
    rfm_date: str = "2024-01-31",
) -> DataFrame:
    """Refresh all marts from the landing files and return their control totals before and after."""
    warehouse = _create_warehouse_from_history(spark, data_dir, location)
    warehouse.configure(calendar_end=calendar_end, rfm_date=rfm_date)
    publishing.update_marts(warehouse)
    totals_before = publishing.compute_mart_control_totals(spark).select(
        lit("before").alias("stage"), "*"
    )
    publishing.refresh_through_marts(
        warehouse, LandingTables(spark, data_dir), LANDING_RUN_TIME
    )
    return totals_before.union(
        publishing.compute_mart_control_totals(spark).select(lit("after"), "*")
    )
