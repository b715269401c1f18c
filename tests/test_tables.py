"""Tests for stored tables: upserts, snapshot replacement and read isolation."""

import json
from collections import Counter
from math import log2
from random import Random
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.support import make_df, values
from tillhouse.warehouse.catalog import get_bucketed_table_name
from tillhouse.warehouse.folders import NumberedFolders
from tillhouse.warehouse.housekeeping import find_obsolete_folders
from tillhouse.warehouse.snapshots import SnapshotTable
from tillhouse.warehouse.tables import KeyedTable

FIELDS = {"id": "bigint", "value": "bigint"}


@pytest.mark.parametrize("buckets", [0, 3])
def test_keyed_table_upserts_match_dict_model(spark, tmp_path, buckets):
    table = KeyedTable(spark, str(tmp_path), FIELDS, ["id"], buckets=buckets)
    rng = Random(1)
    values_by_key = {}
    null_key_rows = []
    snapshots = []
    base_layers = set()
    for batch, size in enumerate([0, 30, 4, 0, 6, 9, 12, 12, 2]):
        changes = {
            key: rng.choice([None, batch]) for key in rng.sample(range(40), size)
        }
        null_key_inserts = [(None, batch)] * min(size, 2)
        version = table.merge(
            make_df(spark, [*changes.items(), *null_key_inserts], **FIELDS), batch
        )

        assert version.updated == len(changes.keys() & values_by_key)
        assert version.inserted == len(changes.keys() - values_by_key) + len(
            null_key_inserts
        )
        values_by_key |= changes
        null_key_rows += null_key_inserts
        snapshots.append(Counter([*values_by_key.items(), *null_key_rows]))
        base_layers.add(min(version.layers, default=None))
        assert version.rows == snapshots[-1].total()
        assert Counter(values(spark.sql(table.as_sql(list(FIELDS))))) == snapshots[-1]

    assert [
        Counter(values(table.read(batch))) for batch in range(len(snapshots))
    ] == snapshots
    assert (
        2 < len(base_layers) < 5
    ), "the base is rewritten now and then, but not by every batch"

    retained_dfs = [table.read(7), table.read(8), table.changes(7), table.replaced(8)]
    files = [unquote(file) for df in retained_dfs for file in df.inputFiles()]
    obsolete = [
        path.removeprefix("file:") + "/"
        for path in find_obsolete_folders(spark, str(tmp_path))
    ]
    assert obsolete and not any(folder in file for folder in obsolete for file in files)


def test_write_amplification_is_logarithmic_for_equal_sized_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), {"id": "bigint"}, ["id"])
    num_batches = 20
    table.merge(spark.range(-10_000, 0), 0)
    for batch in range(num_batches):
        version = table.merge(
            spark.range(10 * batch, 10 * batch + 10, numPartitions=1), batch + 1
        )
        assert len(version.layers) <= 2 + log2(batch + 1)
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert rows_written - 10_000 <= 10 * num_batches * log2(num_batches)
    assert table.read().count() == version.rows == 10_000 + 10 * num_batches


def test_only_writers_register_bucketed_base_in_catalog(spark, tmp_path):
    def list_catalog_tables() -> list[str]:
        pattern = get_bucketed_table_name(f"file:{tmp_path}", "*").partition(".")[2]
        return [
            row.tableName
            for row in spark.sql(f"SHOW TABLES IN silver '{pattern}'").collect()
        ]

    table = KeyedTable(spark, str(tmp_path), {"id": "bigint"}, ["id"], buckets=2)
    for batch in range(4):
        table.merge(spark.range(5), batch)
    assert len(list_catalog_tables()) == 2
    for name in list_catalog_tables():
        spark.sql(f"DROP TABLE silver.{name}")
    assert (table.read().count(), list_catalog_tables()) == (5, [])


def test_merge_is_idempotent_for_replayed_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), FIELDS, ["id"])
    df = make_df(spark, [(None, 1)], **FIELDS)
    assert table.merge(df, 0) == table.merge(df, 0)
    assert values(table.read()) == [(None, 1)]


def test_merge_rejects_out_of_sequence_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), FIELDS, ["id"])
    df = make_df(spark, [(1, 1)], **FIELDS)
    for batch in (0, 1):
        table.merge(df, batch)
    for batch in (0, 3):
        with pytest.raises(RuntimeError):
            table.merge(df, batch)


def test_concurrent_writer_is_rejected(spark, tmp_path):
    folders = NumberedFolders(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="another job"), folders.writing(0):
        with folders.writing(0) as (_, summary):
            summary["writer"] = "faster"
    assert (folders.count(), folders.summary(0)) == (1, {"writer": "faster"})


def test_snapshot_replace_is_atomic(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    initial_df = table.replace(
        make_df(spark, [(1, 1), (None, 2)], **FIELDS), partition_by=["id"]
    )
    with pytest.raises(PySparkException):
        table.replace(
            initial_df.withColumn("value", raise_error("broken").cast("bigint"))
        )
    assert values(table.read()) == [(1, 1), (None, 2)]
    table.replace(make_df(spark, [(3, 3)], **FIELDS))
    assert values(table.read()) == [(3, 3)]
    assert values(initial_df) == [(1, 1), (None, 2)]
