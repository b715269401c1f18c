"""Test that marts published from shared inputs match the standalone reports."""

from datetime import date, datetime
from threading import Lock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    bronze,
    make_bronze_records,
    connect_duckdb,
    plan_of,
    write_tables,
)
from tillhouse.entities import CUSTOMER, ENTITIES, LAST_UPDATED, ORDER, PRODUCT
from tillhouse.marts.publishing import MARTS, update_marts
from tillhouse.plans import refresh
from tillhouse.plans.catalogue import load_expected_sql
from tillhouse.session import run_in_parallel
from tillhouse.warehouse.store import Warehouse

LOAD_JOBS = ["load_customers_csv", "load_products_json", "load_orders_parquet"]


def test_published_marts_match_reference_sql(spark, odd_dir):
    refresh.publish_marts(spark, odd_dir)
    run_in_parallel(
        spark, lambda n: assert_matches_sql(spark.table(f"mart.{n}"), n, odd_dir), MARTS
    )


@pytest.fixture
def writes(monkeypatch) -> list[tuple[str, list[str], str]]:
    """Capture the (path, columns, plan) of each Parquet write during a test, in call order."""
    captured = []
    original_write = DataFrameWriter.parquet
    plan_lock = Lock()

    def record_write(writer, path, **options):
        with plan_lock:
            plan = plan_of(writer._df, "formatted")
        captured.append((path, writer._df.columns, plan))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return captured


def test_marts_share_order_scans(spread_spark, odd_dir, writes):
    assert_matches_sql(
        refresh.publish_marts(spread_spark, odd_dir), "publish_marts", odd_dir
    )
    orders_path, recent_path = (
        path for path, columns, _ in writes if "total_amount" in columns
    )
    plans = "".join(plan for *_, plan in writes)
    assert (plans.count(orders_path), plans.count(recent_path)) == (9, 4)


@pytest.mark.parametrize("has_dates", [True, False])
def test_shared_totals_handle_null_dates_null_keys_and_duplicate_orders(
    spark, tmp_path, has_dates
):
    orders = [
        {"payment_method": "cash", "total_amount": 1.005},
        {"transaction_date": None, "total_amount": 500.0},
        {"customer_id": 2, "transaction_date": None, "payment_method": "voucher"},
        {"customer_id": 3, "transaction_date": date(2024, 3, 1), "quantity": None},
        {"customer_id": 99, "transaction_date": date(2024, 4, 1)},
        {
            "customer_id": None,
            "product_id": None,
            "transaction_date": date(2024, 4, 20),
        },
    ]
    if not has_dates:
        orders = [order | {"transaction_date": None} for order in orders]
    data_dir = write_tables(
        tmp_path,
        raw_order=make_bronze_records(ORDER, orders) * 2,
        raw_customer=make_bronze_records(CUSTOMER, [{}] * 4),
        raw_product=make_bronze_records(PRODUCT, [{}, {"product_id": None}]),
    )
    assert_matches_sql(
        refresh.publish_marts(spark, data_dir), "publish_marts", data_dir
    )
    run_in_parallel(
        spark,
        lambda n: assert_matches_sql(spark.table(f"mart.{n}"), n, data_dir),
        MARTS,
    )


def compute_control_totals(
    connection: duckdb.DuckDBPyConnection, mart: str
) -> tuple[int, float]:
    query = (
        load_expected_sql(mart)
        .replace("BETWEEN 2020 AND 2023", "BETWEEN 2020 AND 2024")
        .replace("'all', DATE '2023-12-31'", "'all', DATE '2024-01-31'")
    )
    table = pa.table(connection.sql(query))
    numeric_columns = {
        field.name for field in table.schema if field.type in (pa.int64(), pa.float64())
    }
    measures = [
        table[name].drop_null().to_pylist()
        for name in numeric_columns - {"customer_id", "product_id"}
    ]
    return len(table), sum(abs(value) for column in measures for value in column)


def test_update_marts_materializes_only_tables_with_uncompacted_changes(
    spark, tmp_path, writes
):
    tables = {
        CUSTOMER: make_bronze_records(CUSTOMER, [{}, {"country": None}]) * 2,
        PRODUCT: make_bronze_records(PRODUCT, [{}, {}, {}, {"product_id": None}]),
        ORDER: make_bronze_records(
            ORDER, [{}, {"customer_id": None}, {"transaction_date": None}]
        )
        * 2,
    }
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    change = {
        "product_id": 1,
        "category": "Games",
        "ingestion_timestamp": datetime(2024, 1, 2),
    }
    for entity, records in [*tables.items(), (PRODUCT, [change])]:
        warehouse.bronze(entity).append(bronze(spark, entity, records))
        warehouse.merge(entity)
    writes.clear()

    update_marts(warehouse)
    *copy_plans, recent_plan = (
        plan for _, columns, plan in writes if LAST_UPDATED in columns
    )
    assert ["/silver/product/" in plan for plan in copy_plans] == [True]
    assert (
        "/silver/order/" in recent_plan
        and "GreaterThanOrEqual(transaction_date," in recent_plan
    )
    tables[PRODUCT] += make_bronze_records(PRODUCT, [change])
    data_dir = write_tables(
        tmp_path, **{f"raw_{entity.name}": tables[entity] for entity in tables}
    )
    run_in_parallel(
        spark,
        lambda n: assert_matches_sql(spark.table(f"mart.{n}"), n, data_dir),
        MARTS,
    )


def test_refresh_updates_every_mart(spark, odd_dir, tmp_path):
    before_connection = connect_duckdb(odd_dir)
    tables = dict(generate_edge_case_tables())
    for entity, load_job in zip(ENTITIES, LOAD_JOBS):
        new_records = pa.table(
            before_connection.sql(load_expected_sql(load_job))
        ).to_pylist()
        tables[f"raw_{entity.name}"] = tables[f"raw_{entity.name}"] + new_records
    connections = {
        "before": before_connection,
        "after": connect_duckdb(write_tables(tmp_path, **tables)),
    }

    actual = refresh.landing_to_marts_refresh(spark, odd_dir).collect()
    assert len({row[:2] for row in actual}) == len(actual) == 2 * len(MARTS)
    for stage, mart, *totals in actual:
        assert totals == pytest.approx(
            compute_control_totals(connections[stage], mart), rel=1e-10
        ), (stage, mart)
