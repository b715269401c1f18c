"""Tests for silver merges, refreshes from landing files and failure recovery."""

from datetime import datetime

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, bronze, write_landing_files, values
from tillhouse.entities import CUSTOMER, ENTITIES, LAST_UPDATED, ORDER, PRODUCT
from tillhouse.plans.dataset import HISTORY_RUN_TIME, LANDING_RUN_TIME
from tillhouse.session import run_in_parallel
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.tables import get_bronze_path
from tillhouse.warehouse.drill import refresh_until_failure
from tillhouse.warehouse.store import Warehouse

FIRST_RUN = datetime(2024, 1, 1)
SECOND_RUN = datetime(2024, 1, 2)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def merge(warehouse, entity, records, run_time):
    warehouse.bronze(entity).append(bronze(warehouse.spark, entity, records))
    return warehouse.merge(entity, run_time)


def test_latest_valid_customer_row_overwrites_even_with_null(warehouse):
    merge(warehouse, CUSTOMER, [{"age": 30}, {"age": 40}], FIRST_RUN)
    updates = [{"age": 31}, {"age": 150}, {"age": 33, "email": None}]
    report = merge(
        warehouse, CUSTOMER, [row | {"customer_id": 1} for row in updates], SECOND_RUN
    )
    assert report.message == "Customer merge completed. Inserted: 0, Updated: 1"
    assert values(warehouse.gold(CUSTOMER), "customer_id", "age", LAST_UPDATED) == [
        (1, None, SECOND_RUN),
        (2, 40, FIRST_RUN),
    ]


def test_products_with_null_id_are_always_inserted(warehouse):
    for run_time in (FIRST_RUN, SECOND_RUN):
        report = merge(warehouse, PRODUCT, [{"product_id": None}] * 2, run_time)
        assert report.message == "Products processed. Inserted: 2, Updated: 0"
    assert (
        warehouse.merge(PRODUCT).message
        == "Products processed. Inserted: 0, Updated: 0"
    )
    assert warehouse.gold(PRODUCT).count() == 4


def test_resent_order_counts_as_update_and_negative_correction_is_ignored(warehouse):
    merge(warehouse, ORDER, [{}, {}], FIRST_RUN)
    report = merge(warehouse, ORDER, [{}, {"total_amount": -10.0}], SECOND_RUN)
    assert report.message == "Orders processed. Inserted: 0, Updated: 1"
    assert values(
        warehouse.gold(ORDER), "transaction_id", "total_amount", LAST_UPDATED
    ) == [
        ("T1", 10.0, SECOND_RUN),
        ("T2", 10.0, FIRST_RUN),
    ]


def test_failed_refresh_publishes_nothing_until_resumed(
    spark, warehouse, odd_dir, tmp_path
):
    landing = LandingFolder(
        spark, write_landing_files(tmp_path / "landing", generate_edge_case_tables())
    )
    run_in_parallel(
        spark,
        lambda e: warehouse.adopt(get_bronze_path(odd_dir, e), e, HISTORY_RUN_TIME),
        ENTITIES,
    )
    warehouse.publish(database="drill")

    refresh_until_failure(
        spark, landing, warehouse.location, LANDING_RUN_TIME, "bronze"
    )
    assert all(warehouse.bronze(entity).appended().isEmpty() for entity in ENTITIES)
    refresh_until_failure(
        spark, landing, warehouse.location, LANDING_RUN_TIME, "silver"
    )
    for entity in ENTITIES:
        assert_matches_sql(
            spark.table(f"drill.{entity.gold_name}"), entity.gold_name, odd_dir
        )

    warehouse.refresh(landing, LANDING_RUN_TIME, database="drill")
    rerun_df = warehouse.refresh(landing, database="drill")
    assert (
        values(rerun_df, "rows_loaded", "rows_inserted", "rows_updated")
        == [(0, 0, 0)] * 3
    )
    for name in (entity.gold_name for entity in ENTITIES):
        assert_matches_sql(
            spark.newSession().table(f"drill.{name}"), f"{name}_refresh", odd_dir
        )


def test_bronze_table_rejects_second_history_source(warehouse, odd_dir, empty_dir):
    warehouse.bronze(ORDER).adopt(get_bronze_path(odd_dir, ORDER))
    with pytest.raises(ValueError, match="cannot adopt"):
        warehouse.bronze(ORDER).adopt(get_bronze_path(empty_dir, ORDER))
