"""Readers for the landing zone, where source systems deliver their files.

The landing zone is either a directory tree of files or a set of tables holding their contents.
Both produce records with the schemas that :mod:`tillhouse.sources.records` decodes.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    substr,
    url_decode,
)

from tillhouse.entities import ORDER, Entity
from tillhouse.operators.frames import (
    create_empty_df,
    create_literal_df,
    materialize_with_count,
    read_parquet,
    union_all,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import add_row_numbers_by_chunk
from tillhouse.session import run_in_parallel, new_scratch_path
from tillhouse.sources.filesystem import (
    FileSystem,
    find_corrupt_parquet_file,
    escape_glob,
)

# The web shop sends three of an order's typed fields as strings.
LANDED_ORDER_FIELDS = ORDER.fields | dict.fromkeys(
    ("quantity", "total_amount", "transaction_date"), "string"
)
LANDED_FIELDS = {
    "csv": {"file_name": "string", "line_number": "bigint", "line_text": "string"},
    "json": {"file_name": "string", "content": "binary"},
    "parquet": {"file_name": "string", "record_number": "bigint"} | LANDED_ORDER_FIELDS,
}


def has_prefix(entity: Entity) -> Column:
    """Check whether ``file_name`` starts with the entity's landing zone prefix."""
    return col("file_name").startswith(entity.prefix)


def is_loadable(entity: Entity) -> Column:
    """Check whether ``file_name`` has the entity's prefix and extension (case-sensitive)."""
    return has_prefix(entity) & col("file_name").endswith(entity.extension)


@dataclass(frozen=True)
class Delivery:
    """A batch of whole files to load: file names, records per schema, and unreadable files.

    ``set_aside`` returns a new delivery with the file at the given path marked as unreadable, or
    None if no file matches.
    """

    files: DataFrame
    records: Sequence[DataFrame]
    unreadable: Sequence[str] = ()
    set_aside: Callable[[str], "Delivery | None"] = lambda path: None

    def hand_to(self, load_fn: Callable[["Delivery"], None]) -> None:
        """Run an atomic load, retrying without each Parquet file found to have corrupt pages.

        Page corruption only surfaces during decoding, so a pre-check would read every file twice.
        """
        delivery = self
        while True:
            try:
                return load_fn(delivery)
            except Py4JJavaError as error:
                corrupt_path = find_corrupt_parquet_file(error)
                if not (
                    corrupt_path and (delivery := delivery.set_aside(corrupt_path))
                ):
                    raise


class Landing(Protocol):
    """Landing zone interface used by the warehouse and the inspections."""

    def read(self, entity: Entity) -> DataFrame:
        """Read all of the entity's landed records, including those already loaded."""

    def deliveries(
        self, entity: Entity, loaded_files_df: DataFrame
    ) -> Iterator[Delivery]:
        """Yield batches of loadable files whose ``file_name`` is not in ``loaded_files_df``."""


class LandingTables:
    """Landing zone backed by Parquet tables named ``landing_<entity>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, entity: Entity) -> DataFrame:
        path = f"{self.data_dir}/landing_{entity.name}.parquet"
        return read_parquet(self.spark, path, LANDED_FIELDS[entity.file_format])

    def deliveries(
        self, entity: Entity, loaded_files_df: DataFrame
    ) -> Iterator[Delivery]:
        landed_df = self.read(entity).filter(is_loadable(entity))
        files_df = landed_df.select("file_name").distinct()
        pending_df, count = materialize_with_count(
            files_df.join(loaded_files_df, "file_name", "left_anti")
        )
        if count:
            yield Delivery(
                pending_df, [lookup(landed_df, pending_df, "file_name", "left_semi")]
            )


class LandingFolder:
    """Landed files under ``Customer/``, ``Product/`` and ``Order/`` on any Hadoop file system.

    Files are selected by name alone, so a file must get its final name only once fully written. CSV
    and Parquet files may be any size; a JSON file is a single array and must fit in a task's memory.
    Each order file may have its own schema. A file with a corrupt footer or pages is treated as a
    bad file, whereas a storage error fails the load. A backlog is processed in batches of
    ``files_per_load`` files.
    """

    def __init__(self, spark: SparkSession, root: str, files_per_load: int = 20_000):
        self.spark = spark
        self.files_per_load = files_per_load
        self._files = FileSystem(spark, root)
        self.root = self._files.qualify(root)

    def files(self, prefix: str = "") -> DataFrame:
        """List the ``file_name`` and ``bytes`` of each landed file without opening it."""
        return self.spark.createDataFrame(
            list(self._list(prefix)), "file_name string, bytes bigint"
        )

    def read(self, entity: Entity) -> DataFrame:
        files = [
            file
            for file in self._list(entity.prefix)
            if file[0].endswith(entity.extension)
        ]
        fields = LANDED_FIELDS[entity.file_format]
        record_dfs = self._open(entity, files).records
        # Cast columns whose type differs between files to string.
        mixed_type_cols = [
            name
            for name in fields
            if len({dict(df.dtypes)[name] for df in record_dfs}) > 1
        ]
        string_casts = {name: col(name).cast("string") for name in mixed_type_cols}
        aligned_dfs = [df.withColumns(string_casts) for df in record_dfs]
        return union_all(aligned_dfs or [create_empty_df(self.spark, fields)])

    def deliveries(
        self, entity: Entity, loaded_files_df: DataFrame
    ) -> Iterator[Delivery]:
        loadable_df = self.files(entity.prefix).filter(is_loadable(entity))
        pending_df = loadable_df.join(
            loaded_files_df, "file_name", "left_anti"
        ).orderBy("file_name")
        files = pending_df.toLocalIterator()
        while file_batch := list(islice(files, self.files_per_load)):
            yield self._open(entity, file_batch)

    def _list(self, prefix: str) -> Iterator[tuple[str, int]]:
        return (
            (prefix + name, size)
            for name, size in self._files.walk(f"{self.root}/{prefix}")
        )

    def _open(
        self,
        entity: Entity,
        files: Sequence[tuple[str, int]],
        corrupt_files: Sequence[str] = (),
    ) -> Delivery:
        """Build a delivery, handling zero-byte files explicitly because Spark skips them."""
        empty_files = [name for name, size in files if not size]
        files_to_read = [
            name for name, size in files if size and name not in corrupt_files
        ]

        def mark_unreadable(path: str) -> Delivery | None:
            matches = [
                name
                for name in files_to_read
                if path.endswith((f"/{name}", f"/{_get_copy_path(name)}"))
            ]
            return (
                self._open(entity, files, [*corrupt_files, max(matches, key=len)])
                if matches
                else None
            )

        files_by_schema = defaultdict(list)
        record_dfs = []
        unreadable_files = []
        if entity.file_format == "parquet":
            for name, schema in zip(
                files_to_read, self._files.parquet_schemas(self.root, files_to_read)
            ):
                files_by_schema[schema].append(name)
            unreadable_files = [
                *empty_files,
                *corrupt_files,
                *files_by_schema.pop(None, []),
            ]
        elif files_to_read:
            files_by_schema["text"] = files_to_read
        if entity.file_format == "json" and empty_files:
            contents = [(name, b"") for name in empty_files]
            record_dfs.append(
                create_literal_df(self.spark, contents, LANDED_FIELDS["json"])
            )
        for file_names in files_by_schema.values():
            try:
                record_dfs += [
                    self._scan(entity, *source) for source in self._visible(file_names)
                ]
            except AnalysisException as error:
                if not (error.getCondition() or "").startswith(
                    ("PARQUET_TYPE", "COLUMN_ALREADY")
                ):
                    raise
                unreadable_files += file_names
        file_names = self.spark.createDataFrame(
            [(name,) for name, _ in files], "file_name string"
        )
        return Delivery(
            file_names.coalesce(1), record_dfs, unreadable_files, mark_unreadable
        )

    def _visible(self, file_names: Sequence[str]) -> Iterator[tuple[list[str], Column]]:
        """Yield paths Spark can read, with an expression for each row's original file name.

        Spark ignores files whose name starts with ``_`` or ``.``, so those are read from copies.
        """
        hidden_files = {
            name
            for name in file_names
            if name.rpartition("/")[2].startswith(("_", "."))
        }
        if visible_paths := [
            f"{self.root}/{name}" for name in file_names if name not in hidden_files
        ]:
            yield visible_paths, self._name_below(self.root)
        if hidden_files:
            scratch_dir = new_scratch_path(self.spark, "landed")
            self._files.copy_all(
                self.root,
                scratch_dir,
                {name: _get_copy_path(name) for name in hidden_files},
            )
            copy_paths = [
                f"{scratch_dir}/{_get_copy_path(name)}" for name in hidden_files
            ]
            yield copy_paths, regexp_replace(
                self._name_below(scratch_dir), r"/copy-([^/]*)\z", "/$1"
            )

    def _name_below(self, root: str) -> Column:
        """Return the input file's path relative to ``root``, decoded from the URI Spark reports."""
        path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
        without_host = regexp_replace(path, r"\A[^:/]+:(//[^/]*)?", "")
        root_length = len(FileSystem(self.spark, root).without_host(root).rstrip("/"))
        return substr(without_host, lit(root_length + 2))

    def _scan(
        self, entity: Entity, paths: Sequence[str], file_name: Column
    ) -> DataFrame:
        paths, file_name = [escape_glob(path) for path in paths], file_name.alias(
            "file_name"
        )
        reader = self.spark.read.option("recursiveFileLookup", True)
        if entity.file_format == "csv":
            # The text source has no row index. Number lines per split to avoid sorting the file.
            split_start = col("_metadata.file_block_start").alias("split_start")
            line = make_valid_utf8("value").alias("line_text")
            lines_df = reader.text(paths).select(file_name, split_start, line)
            lines_df = add_row_numbers_by_chunk(lines_df, "split_start", ["file_name"])
            return lines_df.select(
                "file_name", col("position").alias("line_number"), "line_text"
            )
        if entity.file_format == "json":
            content = col("value").cast("binary").alias("content")
            return reader.text(paths, wholetext=True).select(file_name, content)
        records_df = reader.parquet(*paths)
        fields = [
            (
                records_df[field]
                if field in records_df.columns
                else lit(None).cast(dtype).alias(field)
            )
            for field, dtype in LANDED_ORDER_FIELDS.items()
        ]
        record_number = (col("_metadata.row_index") + 1).alias("record_number")
        return records_df.select(file_name, record_number, *fields)


def _get_copy_path(file_name: str) -> str:
    return "/copy-".join(file_name.rsplit("/", 1))
