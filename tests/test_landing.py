"""Test record decoding, inspection and file ingestion in the landing zone.

All malformed files and records are synthetic test data.
"""

import json
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import isnotnull, isnull

from tests.odd_tables import generate_edge_case_tables
from tests.support import make_df, write_landing_files, values
from tillhouse.audits.files import audit_landed_files
from tillhouse.entities import CUSTOMER, ENTITIES, ORDER, PRODUCT
from tillhouse.plans.ingestion import landing_preview
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.inspection import preview_records
from tillhouse.sources.landing import (
    LANDED_FIELDS,
    LandingFolder,
    LandingTables,
    is_loadable,
)
from tillhouse.sources.records import decode
from tillhouse.warehouse.store import Warehouse

ROW_NUMBER_COLUMN = "source_file_row_number"


def make_landed_csv_df(spark, *lines):
    rows = [
        ("Customer/a.csv", line_number, line)
        for line_number, line in enumerate(lines, start=1)
    ]
    return make_df(spark, rows, **LANDED_FIELDS["csv"])


def make_landed_json_df(spark, *contents):
    rows = [
        (f"Product/{index:02}.json", content) for index, content in enumerate(contents)
    ]
    return make_df(spark, rows, **LANDED_FIELDS["json"])


@pytest.fixture(scope="module")
def landing_root(tmp_path_factory) -> str:
    return write_landing_files(
        tmp_path_factory.mktemp("landing zone"), generate_edge_case_tables()
    )


def test_csv_parses_null_tokens_and_preserves_other_text(spark):
    lines = [
        f"1,n,{email},,,,,,"
        for email in ("skipped", "NULL", "null", "", "Null", ' "x" ')
    ]
    assert values(
        decode(make_landed_csv_df(spark, *lines), CUSTOMER), ROW_NUMBER_COLUMN, "email"
    ) == list(enumerate([None, None, None, "Null", ' "x" '], start=1))


def test_rejected_csv_rows_include_first_error_and_raw_text(spark):
    lines = [None, "", '1,"a,b",,,,,,,', "x,,,,,,old,,", "1,,,,,2023-02-30,,,"]
    decoded_df = decode(
        make_landed_csv_df(spark, "header", *lines, ",,,,,,,,"), CUSTOMER
    )
    assert values(decoded_df, ROW_NUMBER_COLUMN, "reason", "bad_field", "original") == [
        (1, "field_count", None, lines[0]),
        (2, "field_count", None, lines[1]),
        (3, "field_count", None, lines[2]),
        (4, "bad_value", "customer_id", lines[3]),
        (5, "bad_value", "registration_date", lines[4]),
        (6, None, None, None),
    ]


def test_invalid_json_element_does_not_affect_other_elements(spark):
    elements = [
        {"product_id": 1, "name": 'a "b" \\ ]', "extra": {"product_id": 9}},
        {"product_id": "x"},
        '{"product_id": 3}',
        None,
        [{"product_id": 5}],
        {"product_id": "6", "Name": "wrong case", "is_active": "false"},
        {"product_id": 7, "rating": {"stars": 4}},
    ]
    decoded_df = decode(
        make_landed_json_df(spark, json.dumps(elements).encode()), PRODUCT
    )
    valid_df = decoded_df.filter(isnull("reason"))
    assert values(valid_df, ROW_NUMBER_COLUMN, "product_id", "name", "is_active") == [
        (1, 1, 'a "b" \\ ]', None),
        (6, 6, None, False),
    ]
    assert values(
        decoded_df.filter(isnotnull("reason")), ROW_NUMBER_COLUMN, "reason", "bad_field"
    ) == [
        (2, "bad_value", "product_id"),
        *((row_number, "not_object", None) for row_number in (3, 4, 5)),
        (7, "bad_value", "rating"),
    ]


def test_json_file_requires_single_valid_array_or_object(spark):
    contents = [
        None,
        b"",
        b"null",
        b"7",
        b'"[]"',
        b"[{}",
        b"[{},]",
        b"[{}] x",
        b"{}{}",
        b"{},{}",
    ]
    contents += [b"[{}]]", b"[{'name': 1}]", b'[{"price": NaN}]']
    decoded_df = decode(make_landed_json_df(spark, *contents), PRODUCT)
    assert values(decoded_df, ROW_NUMBER_COLUMN, "reason") == [
        (None, "bad_file")
    ] * len(contents)


def test_decodes_single_json_object_and_replaces_invalid_utf8(spark):
    decoded_df = decode(
        make_landed_json_df(spark, b" [ ] ", b'\n{"name": "Caf\xe9 \xc3\xa9"}\n'),
        PRODUCT,
    )
    assert values(decoded_df, ROW_NUMBER_COLUMN, "name", "reason") == [
        (1, "Caf� é", None)
    ]


def test_preview_returns_untyped_records(spark):
    csv_preview_df = preview_records(
        make_landed_csv_df(spark, "header", None, "x,NULL,,d", "1,2,3,4,5,6,7"),
        CUSTOMER,
    )
    assert [
        (n, json.loads(text))
        for n, text in values(csv_preview_df, "record_number", "record")
    ] == [
        (2, ["x", None, None, "d", None, None]),
        (3, list("123456")),
    ]
    elements = [{"price": "1,5"}, "gone", "", None, 17, [1]]
    json_preview_df = preview_records(
        make_landed_json_df(spark, json.dumps(elements).encode(), b"[{"), PRODUCT
    )
    assert [
        json.loads(text)
        for _, text in values(json_preview_df, "record_number", "record")
    ] == elements


def test_preview_job_returns_ten_distinct_records_per_entity(spark, odd_dir):
    preview_rows = landing_preview(spark, odd_dir).collect()
    assert Counter(row.entity for row in set(preview_rows)) == {
        entity.name: 10 for entity in ENTITIES
    }
    source_records = {
        (r["file_name"], r["record_number"]): r
        for r in generate_edge_case_tables()["landing_order"]
    }
    for row in (row for row in preview_rows if row.entity == "order"):
        record = source_records[row.file_name, row.record_number]
        assert json.loads(row.record) == {name: record[name] for name in ORDER.fields}


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_file_and_table_sources_load_identical_rows(
    spark, landing_root, odd_dir, tmp_path, entity
):
    session = spark.newSession()
    # Force multiple input splits per file to simulate large files.
    session.conf.set("spark.sql.files.maxPartitionBytes", "600")
    results = []
    for landing in (
        LandingFolder(session, landing_root),
        LandingTables(spark, odd_dir),
    ):
        warehouse = Warehouse(spark, str(tmp_path / type(landing).__name__))
        assert warehouse.load(landing, entity, datetime(2024, 2, 1)) > 0
        assert warehouse.load(landing, entity, datetime(2024, 2, 2)) == 0
        bronze = warehouse.bronze(entity)
        loadable_df = landing.read(entity).filter(is_loadable(entity))
        results.append(
            values(bronze.read()) + values(bronze.rejects()) + values(loadable_df)
        )
    from_files, from_tables = results
    assert from_files == from_tables


def test_landing_folder_lists_all_files_with_sizes(spark, tmp_path):
    (tmp_path / "Customer" / "2024").mkdir(parents=True)
    (tmp_path / "Customer" / "2024" / "a b.csv").write_text("abc")
    (tmp_path / "notes.txt").write_text("a")
    (tmp_path / "_empty").touch()
    files_df = LandingFolder(spark, str(tmp_path)).files()
    assert values(files_df) == [
        ("Customer/2024/a b.csv", 3),
        ("_empty", 0),
        ("notes.txt", 1),
    ]


def test_incremental_load_ingests_only_new_files_regardless_of_mtime(spark, tmp_path):
    folder = tmp_path / "landing" / "Customer"
    landing = LandingFolder(spark, str(folder.parent))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert warehouse.load(landing, CUSTOMER) == 0

    folder.mkdir(parents=True)
    (folder / "a.csv").write_text("header\r\n1,,,,,,,,\r\n")
    assert warehouse.load(landing, CUSTOMER) == 1

    for name in ("a.csv", "b.csv", "c.txt", "d.csv.gz"):
        (folder / name).write_text("header\n2,,,,,,,,")
    os.utime(folder / "b.csv", (1e9, 1e9))
    assert warehouse.load(landing, CUSTOMER) == 1
    assert values(
        warehouse.bronze(CUSTOMER).read(), "source_file_name", "customer_id"
    ) == [
        ("Customer/a.csv", 1),
        ("Customer/b.csv", 2),
    ]


def test_resolves_order_columns_by_name_regardless_of_type(spark, tmp_path):
    (tmp_path / "Order").mkdir()
    landing = LandingFolder(spark, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    assert warehouse.load(landing, ORDER) == 0

    columns = {
        "transaction_date": [datetime(2024, 1, 5, 23, 59)] * 2,
        "total_amount": [Decimal("19.99")] * 2,
        "quantity": [3.0, 2.5],
        "customer_id": pa.array([7, 8], pa.int32()),
        "transaction_id": [41, 42],
        "unexpected": [True, False],
    }
    pq.write_table(pa.table(columns), tmp_path / "Order" / "typed.parquet")
    assert warehouse.load(landing, ORDER) == 1
    assert values(warehouse.bronze(ORDER).read(), *ORDER.fields) == [
        (7, None, None, 3, None, 19.99, date(2024, 1, 5), "41")
    ]
    assert values(
        warehouse.bronze(ORDER).rejects(), ROW_NUMBER_COLUMN, "bad_field"
    ) == [(2, "quantity")]


@pytest.mark.parametrize("mounted", [True, False])
def test_tasks_copy_hidden_files_and_read_footers_if_mounted(
    spark, tmp_path, monkeypatch, mounted
):
    (tmp_path / "Order").mkdir()
    for name, quantity in {"_a": 1, ".b": "2", "c d%20": 3}.items():
        pq.write_table(
            pa.table({"quantity": [quantity]}), tmp_path / f"Order/{name}.parquet"
        )
    if mounted:
        monkeypatch.delattr(FileSystem, "copy")
        monkeypatch.setattr(
            FileSystem, "parquet_schema", lambda *_: pytest.fail("Not in a task.")
        )
    else:
        monkeypatch.setattr(FileSystem, "_mounted", lambda *_: None)
    assert values(
        LandingFolder(spark, str(tmp_path)).read(ORDER), "file_name", "quantity"
    ) == [
        ("Order/.b.parquet", "2"),
        ("Order/_a.parquet", "1"),
        ("Order/c d%20.parquet", "3"),
    ]


def test_oversized_json_number_does_not_affect_other_records(spark):
    digits = "9" * 1100
    content = (
        f'[{{"product_id": 1, "name": "a \\" {digits}, "}}, {{"product_id": {digits}}},'
        f' -{digits}.5, {{"product_id": 4, "extra": [1e5, {digits}], "name": 1.10}}]'
    )
    decoded_df = decode(make_landed_json_df(spark, content.encode()), PRODUCT)
    assert values(decoded_df, ROW_NUMBER_COLUMN, "product_id", "name", "reason") == [
        (1, 1, f'a " {digits}, ', None),
        (2, None, None, "bad_value"),
        (3, None, None, "not_object"),
        (4, 4, "1.10", None),
    ]


def test_refresh_loads_valid_records_and_audits_all_edge_case_files(spark, tmp_path):
    root = tmp_path / "in"
    first_run_time = datetime(2024, 2, 1)
    string_records = [
        {
            "file_name": "Order/a.parquet",
            "transaction_id": transaction_id,
            "total_amount": amount,
        }
        for transaction_id, amount in {"T1": "1.5", "T2": "2", "T3": "1,5"}.items()
    ]
    landing = LandingFolder(
        spark,
        write_landing_files(root, {"landing_order": string_records}),
        files_per_load=4,
    )
    pq.write_table(
        pa.table({"total_amount": [7.0], "transaction_id": ["T2"]}),
        root / "Order/b.parquet",
    )
    valid_bytes = (root / "Order/b.parquet").read_bytes()
    edge_case_files = {
        "Order/cut.parquet": valid_bytes[: len(valid_bytes) // 2],
        "Order/garbled.parquet": valid_bytes[:4]
        + b"\xff" * (len(valid_bytes) - 12)
        + valid_bytes[-8:],
        "Order/empty.parquet": b"",
        "Customer/_late.csv": b"header\n1,,a@shop.example,,,,,,",
        "Customer/_in=1/{a,b}[1]*.csv": b"header\n2,,,,,,,,",
        "Customer/_sub/empty.csv": b"",
        "Product/_sub/a.json": b'{"product_id": 1}',
        "Product/.hidden.json": b"[{",
        "Archive/old.csv": b"header",
    }
    for name, content in edge_case_files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for run_time in (first_run_time, datetime(2024, 2, 2)):
        warehouse.refresh(landing, run_time)
    assert values(spark.table("gold.fact_orders"), ORDER.key, "total_amount") == [
        ("T1", 1.5),
        ("T2", 7),
    ]
    assert warehouse.bronze(ORDER).rejects().count() == 4
    assert values(audit_landed_files(warehouse, landing, first_run_time)) == [
        ("Archive/old.csv", "ignored", 0, 0, 0),
        ("Customer/_in=1/{a,b}[1]*.csv", "loaded", 1, 0, 0),
        ("Customer/_late.csv", "loaded", 1, 0, 1),
        ("Customer/_sub/empty.csv", "loaded", 0, 0, 0),
        ("Order/a.parquet", "loaded", 2, 1, 1),
        ("Order/b.parquet", "loaded", 1, 0, 1),
        ("Order/cut.parquet", "bad_file", 0, 0, 0),
        ("Order/empty.parquet", "bad_file", 0, 0, 0),
        ("Order/garbled.parquet", "bad_file", 0, 0, 0),
        ("Product/.hidden.json", "bad_file", 0, 0, 0),
        ("Product/_sub/a.json", "loaded", 1, 0, 1),
    ]


def test_corrupt_parquet_page_quarantines_entire_order_file(spark, tmp_path):
    folder = tmp_path / "in" / "Order"
    run_time = datetime(2024, 2, 1)
    folder.mkdir(parents=True)
    orders = pa.table({"transaction_id": [f"T{number}" for number in range(2000)]})
    pq.write_table(
        orders, folder / "good.parquet", row_group_size=1000, use_dictionary=False
    )
    valid_bytes = (folder / "good.parquet").read_bytes()
    page_offset = (
        pq.read_metadata(folder / "good.parquet")
        .row_group(1)
        .column(0)
        .data_page_offset
    )
    for name, start in {
        "page header.parquet": page_offset,
        "_page body.parquet": page_offset + 500,
    }.items():
        (folder / name).write_bytes(
            valid_bytes[:start] + b"\xff" * 200 + valid_bytes[start + 200 :]
        )

    landing = LandingFolder(spark, str(folder.parent))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert [warehouse.load(landing, ORDER, run_time) for _ in range(2)] == [2000, 0]
    assert values(warehouse.bronze(ORDER).rejects(), "source_file_name", "reason") == [
        ("Order/_page body.parquet", "bad_file"),
        ("Order/page header.parquet", "bad_file"),
    ]


def test_load_fails_if_order_file_is_deleted_after_listing(spark, tmp_path):
    path = tmp_path / "Order" / "a.parquet"
    path.parent.mkdir()
    pq.write_table(pa.table({"transaction_id": ["T1"]}), path)
    ingested_files_df = make_df(spark, [], file_name="string")
    [batch] = LandingFolder(spark, str(tmp_path)).deliveries(ORDER, ingested_files_df)
    path.unlink()
    with pytest.raises(Py4JJavaError, match="FILE_NOT_EXIST"):
        batch.hand_to(lambda file_batch: [df.collect() for df in file_batch.records])


def test_failed_entity_does_not_block_publishing_other_entities(
    spark, odd_dir, tmp_path
):
    def fail_on_order_write(layer, entity):
        if entity is ORDER:
            raise OSError("the storage is away")

    warehouse = Warehouse(spark, str(tmp_path), after_write=fail_on_order_write)
    with pytest.raises(OSError, match="away"):
        warehouse.refresh(
            LandingTables(spark, odd_dir), entities=[ORDER, CUSTOMER], database="partly"
        )
    assert spark.table("partly.dim_customer").count() > 0
    assert not spark.catalog.tableExists("partly.fact_orders")
