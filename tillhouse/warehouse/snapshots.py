"""Parquet tables that are overwritten atomically without affecting concurrent readers."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import read_parquet
from tillhouse.sources.filesystem import FileSystem, escape_glob
from tillhouse.warehouse.catalog import parquet_relation, publish_views
from tillhouse.warehouse.folders import NumberedFolders

POINTER_FILE = "current.json"


class SnapshotStore:
    """Tables versioned together. Readers see the previous snapshot until the next is committed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._editions = NumberedFolders(spark, path)
        self._files = FileSystem(spark, path)

    @contextmanager
    def writing(self, **origin) -> Iterator[Callable[..., DataFrame]]:
        """Yield ``write_table(name, df, partition_by)``, which adds a table to the next snapshot.

        ``origin`` is saved with the snapshot as lineage metadata.
        """
        with self._editions.writing(self._editions.count()) as (staging_dir, summary):
            summary.update(origin=origin, tables={})

            def write_table(
                name: str, df: DataFrame, partition_by: Sequence[str] = ()
            ) -> DataFrame:
                path = f"{staging_dir}/{name}"
                df.write.parquet(path, partitionBy=list(partition_by) or None)
                if partition_by and not self._files.has_match(
                    f"{escape_glob(path)}/*=*"
                ):
                    # Empty input creates no partitions; write an empty file to preserve the schema.
                    df.limit(0).write.parquet(path, mode="append")
                summary["tables"][name] = dict(df.dtypes)
                return self.spark.read.schema(df.schema).parquet(path)

            yield write_table

    def exists(self) -> bool:
        """Return whether any snapshot has been committed."""
        return self._editions.exists(0)

    def origin(self) -> dict | None:
        """Return the latest snapshot's lineage metadata, or None if there is no snapshot."""
        return self._summary()["origin"] if self.exists() else None

    def table(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot. The result stays pinned to that snapshot."""
        fields = {
            f"`{column}`": dtype
            for column, dtype in self._summary()["tables"][name].items()
        }
        snapshot_dir = self._editions.path(self._editions.newest())
        return read_parquet(self.spark, f"{snapshot_dir}/{name}", fields).select(
            *fields
        )

    def publish(self, database: str) -> None:
        """Publish the latest snapshot through catalog views and a pointer file.

        SQL clients get one view per table in ``database``. Tools without catalog access can look up
        each table's Parquet path, relative to the store's root, in ``current.json``.
        """
        root = self._editions.root
        version = self._editions.name(self._editions.newest())
        summary = self._summary()
        paths = {name: f"{version}/{name}" for name in summary["tables"]}
        pointer = json.dumps({"tables": paths, "origin": summary["origin"]}, indent=2)
        self._files.replace_text(f"{root}/{POINTER_FILE}", pointer)
        views = {}
        for name, fields in summary["tables"].items():
            # Cast explicitly because partition directory names do not preserve column types.
            casts = ", ".join(
                f"CAST(`{col}` AS {dtype}) `{col}`" for col, dtype in fields.items()
            )
            views[name] = f"SELECT {casts} FROM " + parquet_relation(
                f"{root}/{paths[name]}"
            )
        publish_views(self.spark, database, f"{root}/catalog", views)

    def _summary(self) -> dict:
        return self._editions.summary(self._editions.newest())


class SnapshotTable(SnapshotStore):
    """A snapshot store for a single table, such as an export, quarantine or model component."""

    def __init__(self, spark: SparkSession, path: str, name: str = "rows"):
        super().__init__(spark, path)
        self.name = name

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``df`` and read back the new snapshot."""
        with self.writing() as write_table:
            write_table(self.name, df, partition_by)
        return self.read()

    def read(self) -> DataFrame:
        """Read the latest snapshot. Later overwrites do not affect the result."""
        return self.table(self.name)
