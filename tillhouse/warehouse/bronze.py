"""Bronze layer: raw records with types and lineage columns applied, before cleansing."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from tillhouse.entities import LINEAGE_FIELDS, Entity
from tillhouse.functions.dates import loaded_before, timestamp_literal
from tillhouse.operators.frames import (
    create_empty_df,
    create_literal_df,
    read_parquet,
    union_all,
    write_with_metrics,
)
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.landing import Delivery
from tillhouse.sources.records import decode
from tillhouse.sources.tables import get_loaded_files, stream_bronze
from tillhouse.warehouse.folders import NumberedFolders

_ROWS = "records/outcome=loaded"
_REJECTS = "records/outcome=rejected"
_FILES = "files"
_REJECT_FIELDS = LINEAGE_FIELDS | {
    "reason": "string",
    "bad_field": "string",
    "original": "string",
}


class BronzeTable:
    """An append-only table with one folder per load.

    A load's rows, rejected records and file manifest are committed in one atomic rename. Even if
    a run fails, a source file is never ingested without being tracked, or vice versa.
    """

    def __init__(self, spark: SparkSession, path: str, entity: Entity):
        self.spark = spark
        self.entity = entity
        self._loads = NumberedFolders(spark, path)

    def adopt(self, path: str, until: datetime | None = None) -> None:
        """Bootstrap from an existing bronze table, optionally only rows loaded before ``until``.

        The source table is read in place and never modified.
        """
        path = FileSystem(self.spark, path).qualify(path)
        history = {"path": path, "until": until and until.isoformat()}
        if self._history() == history:
            return
        if self.load_count():
            raise ValueError(
                f"{self._loads.root} has loads already and cannot adopt {path}."
            )
        with self._loads.writing(0) as (staging_dir, summary):
            history_df = _read_adopted_history(history, self._read_rows)
            get_loaded_files(history_df).write.parquet(f"{staging_dir}/{_FILES}")
            summary["history"] = history

    def append(self, df: DataFrame) -> None:
        """Append rows that already have lineage columns, e.g. from another bronze table."""
        with self._loads.writing(self.load_count()) as (staging_dir, summary):
            path = f"{staging_dir}/{_ROWS}"
            fields = self.entity.bronze_fields
            summary.update(
                write_with_metrics(df.select(*fields), path, loaded=count("*"))
            )
            get_loaded_files(self._read_rows(path)).write.parquet(
                f"{staging_dir}/{_FILES}"
            )

    def load(
        self,
        delivery: Delivery,
        run_time: datetime,
        after_write: Callable[[], None] = lambda: None,
    ) -> None:
        """Ingest new files, quarantining malformed records and unreadable files.

        ``after_write`` is called after the rows are written but before the load is committed.
        """
        is_rejected = col("reason").isNotNull()
        df = self._decode(delivery).withColumns(
            {
                "ingestion_timestamp": timestamp_literal(run_time),
                "outcome": when(is_rejected, "rejected").otherwise("loaded"),
            }
        )
        with self._loads.writing(self.load_count()) as (staging_dir, summary):
            metrics = {
                "loaded": count_if(~is_rejected),
                "rejected": count_if(is_rejected),
            }
            summary.update(
                write_with_metrics(df, f"{staging_dir}/records", ["outcome"], **metrics)
            )
            after_write()
            files_df = delivery.files.withColumn(
                "taken_at", timestamp_literal(run_time)
            )
            files_df.write.parquet(f"{staging_dir}/{_FILES}")

    def load_count(self) -> int:
        """Return the number of committed loads. Adopted history counts as the first load."""
        return self._loads.count()

    def rows_loaded(self, first_load_id: int = 0) -> int:
        """Return the number of rows appended since ``first_load_id``, inclusive."""
        load_ids = range(first_load_id, self.load_count())
        return sum(
            self._loads.summary(load_id).get("loaded", 0) for load_id in load_ids
        )

    def read(self) -> DataFrame:
        """Read all rows, including adopted history."""
        return self._with_history(self.appended(), self._read_rows)

    def stream(self, **options: str) -> DataFrame:
        """Stream all rows as an append-only change feed, passing ``options`` to the file source."""

        def read_stream(path: str) -> DataFrame:
            return stream_bronze(self.spark, path, self.entity, **options)

        return self._with_history(read_stream(self._loads.pattern(_ROWS)), read_stream)

    def appended(self) -> DataFrame:
        """Read the rows appended to this table, excluding adopted history."""
        return self._read_all_loads(_ROWS, self.entity.bronze_fields)

    def rejects(self) -> DataFrame:
        """Read quarantined records with their lineage, rejection reason and original text."""
        return self._read_all_loads(_REJECTS, _REJECT_FIELDS)

    def files(self, run_time: datetime | None = None) -> DataFrame:
        """Return ingested file names, optionally for one run, including files with no rows."""
        df = self._read_all_loads(
            _FILES, {"file_name": "string", "taken_at": "timestamp_ntz"}
        )
        run_filter = (
            col("taken_at") == timestamp_literal(run_time) if run_time else lit(True)
        )
        return df.filter(run_filter).select("file_name")

    def _decode(self, delivery: Delivery) -> DataFrame:
        fields = self.entity.fields | _REJECT_FIELDS
        rejects = [
            {"source_file_name": name, "reason": "bad_file"}
            for name in delivery.unreadable
        ]
        bad_files_df = create_literal_df(
            self.spark, [list(map(row.get, fields)) for row in rejects], fields
        )
        decoded_dfs = [decode(records, self.entity) for records in delivery.records]
        return union_all([*decoded_dfs, bad_files_df.drop("ingestion_timestamp")])

    def _history(self) -> dict | None:
        return self._loads.summary(0).get("history") if self._loads.exists(0) else None

    def _with_history(
        self, df: DataFrame, read_fn: Callable[[str], DataFrame]
    ) -> DataFrame:
        history = self._history()
        return (
            _read_adopted_history(history, read_fn).unionByName(df) if history else df
        )

    def _read_rows(self, path: str) -> DataFrame:
        return read_parquet(self.spark, path, self.entity.bronze_fields)

    def _read_all_loads(self, subdir: str, fields: dict[str, str]) -> DataFrame:
        if not self._loads.any_has(subdir):
            return create_empty_df(self.spark, fields)
        return read_parquet(self.spark, self._loads.pattern(subdir), fields)


def _read_adopted_history(
    history: dict, read_fn: Callable[[str], DataFrame]
) -> DataFrame:
    df = read_fn(history["path"])
    until = history["until"]
    return df.filter(loaded_before(datetime.fromisoformat(until))) if until else df
