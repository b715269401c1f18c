"""Jobs that inspect the landing zone and load it into bronze."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.entities import CUSTOMER, ENTITIES, ORDER, PRODUCT, Entity
from tillhouse.operators.frames import union_all
from tillhouse.plans.dataset import LANDING_RUN_TIME, Dataset
from tillhouse.session import run_in_parallel, new_scratch_path
from tillhouse.sources import inspection
from tillhouse.sources.landing import LandingTables
from tillhouse.sources.tables import get_bronze_path, get_loaded_files
from tillhouse.warehouse.bronze import BronzeTable
from tillhouse.warehouse.store import Warehouse


def _load_bronze_tables(
    spark: SparkSession, data_dir: str, location: str | None, entities: Sequence[Entity]
) -> list[BronzeTable]:
    """Initialize bronze tables from the history in ``data_dir`` and load new landing files."""
    warehouse = Warehouse(spark, location or new_scratch_path(spark, "warehouse"))

    def load_entity(entity: Entity) -> BronzeTable:
        warehouse.bronze(entity).adopt(get_bronze_path(data_dir, entity))
        warehouse.load(LandingTables(spark, data_dir), entity, LANDING_RUN_TIME)
        return warehouse.bronze(entity)

    return run_in_parallel(spark, load_entity, entities)


def load_customers_csv(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load new customer CSV files into bronze, skipping bad lines; return the appended rows."""
    [bronze] = _load_bronze_tables(spark, data_dir, location, [CUSTOMER])
    return bronze.appended()


def load_products_json(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load new product JSON files into bronze, skipping bad elements; return the appended rows."""
    [bronze] = _load_bronze_tables(spark, data_dir, location, [PRODUCT])
    return bronze.appended()


def load_orders_parquet(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load new order Parquet files into bronze, skipping bad records; return the appended rows."""
    [bronze] = _load_bronze_tables(spark, data_dir, location, [ORDER])
    return bronze.appended()


def load_rejects(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run all three loads and return each quarantined record's position and rejection reason."""
    return union_all(
        bronze.rejects().select(
            lit(bronze.entity.name).alias("entity"),
            col("source_file_name").alias("file_name"),
            col("source_file_row_number").alias("record_number"),
            "reason",
            "bad_field",
        )
        for bronze in _load_bronze_tables(spark, data_dir, location, ENTITIES)
    )


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landing file with its size and load status."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        inspection.build_inventory(
            dataset.landing().read(entity),
            get_loaded_files(dataset.bronze(entity)),
            entity,
        )
        for entity in ENTITIES
    )


def landing_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ten landing records per file format without loading them."""
    landing = LandingTables(spark, data_dir)
    return union_all(
        inspection.preview_records(landing.read(entity), entity) for entity in ENTITIES
    )


def landing_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each CSV and JSON landing file has the expected columns."""
    landing = LandingTables(spark, data_dir)
    return union_all(
        inspection.check_schema(landing.read(entity), entity)
        for entity in (CUSTOMER, PRODUCT)
    )
