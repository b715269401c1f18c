"""Live tables end up the same whatever the batches, their order and the restarts between them."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_bronze_records,
    values,
    write_tables,
)
from tillhouse.entities import CUSTOMER, ORDER, PRODUCT, Entity
from tillhouse.plans import live
from tillhouse.session import run_in_parallel
from tillhouse.sources.tables import stream_bronze
from tillhouse.streaming import country_category, orders, stock
from tillhouse.streaming.outbox import Outbox
from tillhouse.warehouse.housekeeping import find_obsolete_folders
from tillhouse.warehouse.tables import KeyedTable

STREAMING_TABLES = {
    "stream_silver_orders": (orders.SilverOrders, [ORDER]),
    "stream_daily_channel_sales": (orders.DailyChannelSales, [ORDER]),
    "stream_customer_value": (orders.CustomerValue, [ORDER]),
    "stream_quality_monitor": (orders.QualityMonitor, [ORDER]),
    "stream_stock_outs": (stock.StockOuts, [PRODUCT]),
    "stream_country_category_sales": (
        country_category.CountryCategorySales,
        [ORDER, CUSTOMER, PRODUCT],
    ),
}
# The share of each feed that has arrived before each run. Orders run ahead of their dimensions.
ARRIVAL_FRACTIONS = [
    {ORDER: 0.6, CUSTOMER: 0.2, PRODUCT: 0.3},
    {ORDER: 0.7, CUSTOMER: 0.6, PRODUCT: 0.4},
    {ORDER: 1.0, CUSTOMER: 1.0, PRODUCT: 1.0},
]


def write_file_atomically(folder: Path, entity: Entity, records: list[dict]) -> str:
    """Write under a hidden name first, so that a running stream sees the file only when whole."""
    folder.mkdir(exist_ok=True)
    name = f"part-{len(list(folder.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(records, entity.bronze_fields), folder / f".{name}")
    (folder / f".{name}").rename(folder / name)
    return str(folder)


@pytest.mark.parametrize("name", STREAMING_TABLES)
def test_a_live_table_is_right_after_each_unordered_batch_and_a_crash(
    spread_spark, tmp_path, monkeypatch, name
):
    live_table, entities = STREAMING_TABLES[name]
    history = generate_edge_case_tables()
    delivered = {}
    merge = KeyedTable.merge

    def catch_up():
        streams = [
            stream_bronze(spread_spark, str(tmp_path / e.name), e) for e in entities
        ]
        return live_table(spread_spark, str(tmp_path / "live")).catch_up(*streams)

    def merge_and_crash(*arguments):
        merge(*arguments)
        raise OSError("lost after the first write of the batch")

    for run, shares in enumerate(ARRIVAL_FRACTIONS):
        for entity in entities:
            table = f"raw_{entity.name}"
            arrived = history[table][: int(len(history[table]) * shares[entity])]
            write_file_atomically(
                tmp_path / entity.name, entity, arrived[len(delivered.get(table, [])) :]
            )
            delivered[table] = arrived
        if run == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(KeyedTable, "merge", merge_and_crash)
                catch_up()
        assert_matches_sql(catch_up(), name, write_tables(tmp_path, **delivered))


def test_a_running_stream_reports_each_batch_and_ignores_older_rows(spark, tmp_path):
    older, newer, other = make_bronze_records(
        ORDER,
        [{"total_amount": 1.0}, {"transaction_id": "T1", "total_amount": 2.0}, {}],
    )
    corrected = other | {"source_file_row_number": 9, "total_amount": 3.0}
    table = orders.SilverOrders(spark, str(tmp_path / "live"))
    feed = write_file_atomically(tmp_path / "feed", ORDER, [newer])
    query = table.start(stream_bronze(spark, feed, ORDER), interval="100 milliseconds")
    try:
        for records in ([older, other], [newer, corrected]):
            query.processAllAvailable()
            write_file_atomically(tmp_path / "feed", ORDER, records)
        query.processAllAvailable()
    finally:
        query.stop()
    versions = map(table.orders.version, range(3))
    assert [(version.inserted, version.updated) for version in versions] == [
        (1, 0),
        (1, 0),
        (0, 1),
    ]
    assert values(table.read(), "transaction_id", "total_amount") == [
        ("T1", 2.0),
        ("T3", 3.0),
    ]


def test_each_consumer_of_a_feed_keeps_its_own_position(spark, tmp_path):
    first, second = make_bronze_records(ORDER, [{}, {"total_amount": None}])

    def deliver(consumer: str) -> list[str]:
        feed = stream_bronze(spark, str(tmp_path / "feed"), ORDER)
        return values(
            Outbox(spark, str(tmp_path / consumer), ORDER).deliver(feed), ORDER.key
        )

    write_file_atomically(tmp_path / "feed", ORDER, [first, first])
    assert deliver("early") == ["T1", "T1"]
    write_file_atomically(tmp_path / "feed", ORDER, [second])
    assert (deliver("early"), deliver("early")) == (["T2"], [])
    assert deliver("late") == ["T1", "T1", "T2"]


def test_a_huge_amount_is_taken_back_without_a_trace(spark, tmp_path):
    amounts = [("T1", 0.01), ("T2", 1e17), ("T3", 1e300), ("T2", 5.0), ("T3", 0.1)]
    records = make_bronze_records(
        ORDER, [{"transaction_id": t, "total_amount": a} for t, a in amounts]
    )
    for entity in (CUSTOMER, PRODUCT):
        write_file_atomically(
            tmp_path / f"raw_{entity.name}.parquet",
            entity,
            make_bronze_records(entity, [{}]),
        )
    for part in (records[:3], records[3:]):
        write_file_atomically(tmp_path / "raw_order.parquet", ORDER, part)

    def total(case: tuple) -> tuple:
        job, batch_bytes = case
        location = tmp_path / f"{job.__name__}-{batch_bytes}"
        [row] = job(spark, str(tmp_path), str(location), batch_bytes).collect()
        return row[-1], len(list((location / "totals").glob("0*")))

    jobs = [live.stream_daily_channel_sales, live.stream_customer_value]
    cases = [
        (job, size)
        for job in [*jobs, live.stream_country_category_sales]
        for size in (2**30, 1)
    ]
    assert run_in_parallel(spark, total, cases) == [(5.11, 1), (5.11, 2)] * 3


def test_a_batch_of_orders_reads_its_sources_once_and_leaves_its_work_to_be_cleared(
    spark, tmp_path
):
    entities = (ORDER, CUSTOMER, PRODUCT)
    folders = [
        write_file_atomically(tmp_path / e.name, e, make_bronze_records(e, [{}]))
        for e in entities
    ]
    table = country_category.CountryCategorySales(spark, str(tmp_path / "live"))

    def rows_read() -> int:
        streams = [
            stream_bronze(spark, folder, e) for folder, e in zip(folders, entities)
        ]
        query = table.start(*streams, interval=None)
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    assert rows_read() == 3
    write_file_atomically(
        tmp_path / ORDER.name, ORDER, make_bronze_records(ORDER, [{}, {}])
    )
    assert rows_read() == 2
    assert values(table.read()) == [("France", "Toys", 2, 20.0)]
    assert f"file:{table.location}/work/00000000" in find_obsolete_folders(
        spark, table.location, keep=1
    )
