"""Helpers for building small inputs and comparing results."""

import io
import os
from collections import defaultdict
from contextlib import redirect_stdout
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import CUSTOMER, ENTITIES, ORDER, PRODUCT, Entity
from tillhouse.plans.catalogue import load_expected_sql
from tillhouse.sources.landing import LANDED_FIELDS, LANDED_ORDER_FIELDS

TABLE_FIELDS = {f"raw_{entity.name}": entity.bronze_fields for entity in ENTITIES} | {
    f"landing_{entity.name}": LANDED_FIELDS[entity.file_format] for entity in ENTITIES
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
# Default column values, which tests can override. All people and addresses are synthetic.
_DEFAULTS = {
    CUSTOMER: {"email": "someone@shop.example", "country": "France"},
    PRODUCT: {"category": "Toys", "price": 10.0, "is_active": True},
    ORDER: {
        "customer_id": 1,
        "product_id": 1,
        "quantity": 1,
        "total_amount": 10.0,
        "transaction_date": date(2023, 12, 31),
    },
}


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_arrow_table(records: list[dict], fields: dict[str, str]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in fields.items()})
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, records: list[tuple], **fields: str) -> DataFrame:
    """Create a DataFrame from tuples, with the schema given as ``name=type`` keyword arguments."""
    return spark.createDataFrame(
        make_arrow_table([dict(zip(fields, row)) for row in records], fields)
    )


def make_bronze_records(entity: Entity, records: list[dict]) -> list[dict]:
    """Fill missing fields with defaults, a unique key and lineage metadata in input order."""
    return [
        _DEFAULTS[entity]
        | {
            entity.key: f"T{row_number}" if entity is ORDER else row_number,
            "source_file_name": f"{entity.prefix}first{entity.extension}",
            "source_file_row_number": row_number,
            "ingestion_timestamp": datetime(2024, 1, 1),
        }
        | record
        for row_number, record in enumerate(records, start=1)
    ]


def bronze(spark: SparkSession, entity: Entity, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(make_bronze_records(entity, records), entity.bronze_fields)
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet files. Omitted tables are written empty."""
    for name, fields in TABLE_FIELDS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), fields), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_landing_files(root: Path, tables: dict[str, list[dict]]) -> str:
    """Write the contents of the landing tables as CSV, JSON and Parquet source files."""
    for entity in ENTITIES:
        records_by_path = defaultdict(list)
        for record in tables.get(f"landing_{entity.name}", []):
            records_by_path[root / record["file_name"]].append(record)
        for path, records in records_by_path.items():
            path.parent.mkdir(parents=True, exist_ok=True)
            if entity is CUSTOMER:
                path.write_text(
                    "".join(f"{r['line_text']}\n" for r in records), encoding="utf-8"
                )
            elif entity is PRODUCT:
                path.write_bytes(records[0]["content"])
            else:
                pq.write_table(
                    make_arrow_table(records, LANDED_ORDER_FIELDS),
                    path,
                    row_group_size=10,
                )
    return str(root)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) as sorted tuples, or scalars for a single column."""
    selected_df = df.select(*columns or "*")
    rows = sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


def plan_of(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain(mode)
    return stdout.getvalue()


def connect_duckdb(data_dir: str, *query_names: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table and named reference query."""
    connection = duckdb.connect()
    for name in TABLE_FIELDS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    for name in query_names:
        connection.execute(f"CREATE VIEW {name} AS {load_expected_sql(name)}")
    return connection


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the schema and rows match the reference SQL, within a tolerance for doubles."""
    assert_tables_equal(
        df.toArrow(),
        pa.table(connect_duckdb(data_dir).sql(load_expected_sql(query_name))),
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sorted_fields = sorted(actual.schema, key=lambda field: field.type == pa.float64())
    sort_keys = [(field.name, "ascending") for field in sorted_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in sorted_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if field.type == pa.float64():
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-12, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name
