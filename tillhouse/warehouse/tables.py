"""Upserts into Parquet, which has no native MERGE support."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import (
    create_empty_df,
    materialize_with_count,
    read_parquet,
    union_all,
)
from tillhouse.operators.upsert import get_matched_rows, get_unmatched_rows, upsert
from tillhouse.warehouse import catalog
from tillhouse.warehouse.folders import NumberedFolders

RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a keyed table after one batch: merge metrics and data locations.

    ``layers`` maps each folder to its row count, ordered from the base to the latest delta.
    """

    rows: int = 0
    inserted: int = 0
    updated: int = 0
    replaced: str | None = None
    layers: dict[str, int] = field(default_factory=dict)
    buckets: int = 0


class KeyedTable:
    """A merge-on-read table with one row per key, updated in numbered batches.

    Corrections affect orders of any age, so a copy-on-write merge would rewrite nearly everything
    regardless of partitioning. Instead, each batch is stored as a delta layer. A layer is compacted
    into the previous one once it reaches half that layer's row count, which keeps both the number
    of layers and the write amplification logarithmic.

    If ``buckets`` is set, the base layer is bucketed by key starting with its next rewrite, so
    merges and reads avoid shuffling it. Spark only supports bucketing for catalog tables, so
    writers register the base in the ``silver`` database. Readers use that table if it exists but
    never register it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: dict[str, str],
        keys: Sequence[str],
        nulls_match: bool = False,
        buckets: int = 0,
    ):
        self.spark = spark
        self.fields = fields
        self.keys = keys
        self.nulls_match = nulls_match
        self.buckets = buckets
        self._batches = NumberedFolders(spark, path)

    def batch_count(self) -> int:
        """Return the number of committed batches, which is also the next batch ID."""
        return self._batches.count()

    def version(self, batch_id: int | None = None) -> TableVersion:
        """Return the version as of ``batch_id`` (default: latest), or an empty one before batch 0."""
        batch_id = self.batch_count() - 1 if batch_id is None else batch_id
        return (
            TableVersion(**self._batches.summary(batch_id))
            if batch_id >= 0
            else TableVersion()
        )

    def read(
        self, batch_id: int | None = None, row_filter: RowFilter = lambda df: df
    ) -> DataFrame:
        """Read the snapshot as of ``batch_id`` (default: latest). Later batches do not affect it.

        ``row_filter`` is applied to each layer before the anti-join with newer layers, so a
        selective lookup costs no more than a scan of the base.
        """
        return self._standing(self._read_layers(self.version(batch_id)), row_filter)

    def matching(
        self, lookup_df: DataFrame, batch_id: int, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Return rows as of ``batch_id`` that match ``lookup_df`` on the full key or a subset of it."""
        layers, keys = self._read_layers(self.version(batch_id)), keys or self.keys
        return self._standing(
            [get_matched_rows(df, lookup_df, keys, self.nulls_match) for df in layers]
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by the batch."""
        return self._read(f"{self._batches.name(batch_id)}/changes")

    def replaced(self, batch_id: int) -> DataFrame:
        """Return the pre-images of the rows updated by the batch."""
        version = self.version(batch_id)
        if not version.updated:
            return create_empty_df(self.spark, self.fields)
        path = version.replaced
        return (
            self._read(path)
            if path
            else self.matching(self.changes(batch_id), batch_id - 1)
        )

    def merge(
        self, changes_df: DataFrame, batch_id: int, existing_df: DataFrame | None = None
    ) -> TableVersion:
        """Upsert rows with unique keys, skipping the batch if it is already committed.

        If the :meth:`matching` rows have already been fetched, pass them as ``existing_df`` to
        avoid rescanning the table here and in :meth:`replaced`.
        """
        if self._batches.exists(batch_id):
            if self._batches.exists(batch_id + 1):
                raise RuntimeError(
                    f"{self._batches.root} is ahead of its stream's checkpoint."
                )
            return self.version(batch_id)
        with self._batches.writing(batch_id) as (staging_dir, summary):
            self._name_base(self.version(batch_id - 1))
            version = self._write_version(
                changes_df.select(*self.fields), existing_df, batch_id, staging_dir
            )
            summary.update(asdict(version))
        self._name_base(version)
        return version

    def as_sql(self, columns: Sequence[str]) -> str:
        """Build a SQL query over the latest snapshot for use in view definitions."""
        version = self.version()
        select_list = ", ".join(columns)
        if not version.layers:
            null_columns = ", ".join(
                f"CAST(NULL AS {self.fields[name]}) AS {name}" for name in columns
            )
            return f"SELECT {null_columns} LIMIT 0"
        layers = [
            catalog.parquet_relation(self._locate(layer_path))
            for layer_path in version.layers
        ]
        layers[0] = self._name_base(version) or layers[0]
        equality_op = "<=>" if self.nulls_match else "="
        join_condition = " AND ".join(
            f"older.{key} {equality_op} newer.{key}" for key in self.keys
        )
        key_queries = [
            f"SELECT {', '.join(self.keys)} FROM {layer}" for layer in layers
        ]
        anti_join_queries = [
            f"SELECT {select_list} FROM {layer} AS older "
            f"LEFT ANTI JOIN ({' UNION ALL '.join(key_queries[next_idx:])}) AS newer ON {join_condition}"
            for next_idx, layer in enumerate(layers[:-1], start=1)
        ]
        return " UNION ALL ".join(
            [*anti_join_queries, f"SELECT {select_list} FROM {layers[-1]}"]
        )

    def _write_version(
        self,
        changes_df: DataFrame,
        existing_df: DataFrame | None,
        batch_id: int,
        staging_dir: str,
    ) -> TableVersion:
        previous = self.version(batch_id - 1)
        num_updated = 0
        replaced_path = None
        changes_df, num_changed = materialize_with_count(
            changes_df, f"{staging_dir}/changes"
        )
        if not num_changed:
            return replace(previous, inserted=0, updated=0, replaced=None)
        if existing_df is not None:
            preimage_df = get_matched_rows(
                existing_df, changes_df, self.keys, self.nulls_match
            )
            _, num_updated = materialize_with_count(
                preimage_df, f"{staging_dir}/replaced"
            )
            replaced_path = f"{self._batches.name(batch_id)}/replaced"
        elif previous.rows:
            num_updated = self.matching(changes_df, batch_id - 1).count()
        version = TableVersion(
            previous.rows + num_changed - num_updated,
            num_changed - num_updated,
            num_updated,
            replaced_path,
        )
        return self._place(changes_df, version, batch_id, staging_dir)

    def _place(
        self,
        changes_df: DataFrame,
        version: TableVersion,
        batch_id: int,
        staging_dir: str,
    ) -> TableVersion:
        """Add the staged changes as the top layer, compacting with layers that are not much larger."""
        previous = self.version(batch_id - 1)
        batch_dir = self._batches.name(batch_id)
        retained_layers = dict(previous.layers)
        num_rows = version.inserted + version.updated
        while (
            retained_layers and next(reversed(retained_layers.values())) <= 2 * num_rows
        ):
            num_rows += retained_layers.popitem()[1]
        buckets = previous.buckets if retained_layers else self.buckets
        if len(retained_layers) == len(previous.layers) and (
            retained_layers or not buckets
        ):
            return replace(
                version,
                layers=retained_layers | {f"{batch_dir}/changes": num_rows},
                buckets=buckets,
            )

        target_df = self._standing(self._read_layers(previous)[len(retained_layers) :])
        compacted_df = upsert(target_df, changes_df, self.keys, self.nulls_match)
        path = f"{staging_dir}/folded"
        if retained_layers or not buckets:
            _, num_rows = materialize_with_count(
                compacted_df.hint("rebalance") if retained_layers else compacted_df,
                path,
            )
        else:
            catalog.write_bucketed(
                compacted_df, path, self.keys, buckets, self._batches.root
            )
            num_rows = version.rows
        return replace(
            version,
            layers=retained_layers | {f"{batch_dir}/folded": num_rows},
            buckets=buckets,
        )

    def _standing(
        self, layers: list[DataFrame], row_filter: RowFilter = lambda df: df
    ) -> DataFrame:
        """Union the layers, dropping rows whose key appears in a newer layer."""
        if not layers:
            return row_filter(create_empty_df(self.spark, self.fields))
        unmatched_dfs = [
            get_unmatched_rows(
                row_filter(layer),
                union_all(layers[next_idx:]),
                self.keys,
                self.nulls_match,
            )
            for next_idx, layer in enumerate(layers[:-1], start=1)
        ]
        return union_all([*unmatched_dfs, row_filter(layers[-1])])

    def _read_layers(self, version: TableVersion) -> list[DataFrame]:
        layers = [self._read(layer_path) for layer_path in version.layers]
        if version.buckets:
            table_name = catalog.get_bucketed_table_name(
                self._batches.root, min(version.layers)
            )
            if self.spark.catalog.tableExists(table_name):
                layers[0] = self.spark.table(table_name)
        return layers

    def _name_base(self, version: TableVersion) -> str | None:
        if not version.buckets:
            return None
        base_location = (self._batches.root, min(version.layers))
        return catalog.register_bucketed_table(
            self.spark, *base_location, self.fields, self.keys, version.buckets
        )

    def _locate(self, relative_path: str) -> str:
        return f"{self._batches.root}/{relative_path}"

    def _read(self, relative_path: str) -> DataFrame:
        return read_parquet(self.spark, self._locate(relative_path), self.fields)
