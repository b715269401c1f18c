"""Test the CLI end to end, from file ingestion to published marts."""

import re
from datetime import date

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, write_landing_files, values
from tillhouse.cli import main
from tillhouse.marts.publishing import MARTS
from tillhouse.warehouse.housekeeping import find_obsolete_folders


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command in the test session and captures its stdout."""

    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_initial_load_and_incremental_refresh(spark, run, tmp_path):
    landing_args = ("--landing", tmp_path / "in")
    warehouse_args = ("--warehouse", tmp_path / "warehouse")

    def count_published_orders() -> int:
        return spark.sql("SELECT sum(total_orders) FROM mart.sales_overview").first()[0]

    write_landing_files(tmp_path / "in", generate_edge_case_tables())
    assert re.search(
        r"order\|\s*pending\|\s*3\|", run("inspect", *landing_args, *warehouse_args)
    )
    run("refresh", *landing_args, *warehouse_args, "--no-marts", "--buckets", 2)
    run("marts", *warehouse_args, "--rfm-date", "2024-06-11")
    initial_count = count_published_orders()
    assert initial_count == spark.table("gold.fact_orders").count() > 0
    assert {row.viewName for row in spark.sql("SHOW VIEWS IN mart").collect()} == set(
        MARTS
    )

    order = {
        "file_name": "Order/next.parquet",
        "transaction_id": "next",
        "total_amount": "5",
    }
    order |= {"customer_id": 987654, "transaction_date": "2024-06-01"}
    write_landing_files(tmp_path / "in", {"landing_order": [order]})
    report = run(
        "refresh",
        *landing_args,
        *warehouse_args,
        "--entity",
        "order",
        "--calendar-end",
        "2024-12-31",
    )
    assert "Orders processed. Inserted: 1, Updated: 0" in report
    assert count_published_orders() == initial_count + 1
    assert date(2024, 6, 1) in values(
        spark.table("mart.sales_overview_calendar"), "transaction_date"
    )
    assert values(
        spark.table("mart.rfm_segmentation").filter("customer_id = 987654"), "recency"
    ) == [10]

    # A refresh without new files does not publish a new version of the marts.
    run("refresh", *landing_args, *warehouse_args)
    assert run("obsolete", "--location", warehouse_args[1]) == ""
    assert len(
        find_obsolete_folders(spark, f"{tmp_path}/warehouse/marts", keep=1)
    ) == len(MARTS)


def test_lists_and_runs_job_by_name(spark, run, odd_dir, tmp_path):
    name = "excluded_bronze_rows"
    output = tmp_path / "result"
    location = tmp_path / "quarantine"
    assert name in run("jobs")
    run("run", name, "--data", odd_dir, "--output", output, "--location", location)
    assert_matches_sql(spark.read.parquet(str(output)), name, odd_dir)
    assert location.is_dir()
