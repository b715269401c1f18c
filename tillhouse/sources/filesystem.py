"""File system operations that DataFrame readers and writers do not provide."""

import os
import re
import shutil
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tillhouse.session import run_in_parallel

# Parquet error messages that indicate file corruption rather than a storage failure.
_CORRUPT_FOOTER_PATTERN = re.compile(
    "is not a Parquet file|corrupted file|can not read class|encrypted footer"
)
_CORRUPT_PAGE_PATTERN = re.compile(
    r"ParquetDecodingException|can not read class \S+PageHeader|_TO_UNCOMPRESS"
)
_FAILED_FILE_PATTERN = re.compile(
    r"\[FAILED_READ_FILE\S*\] Encountered error while reading file (\S+)\.\s"
)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def find_corrupt_parquet_file(error: Exception) -> str | None:
    """Return the file path from a Parquet page decoding error, or None for any other error."""
    message = str(error)
    file_match = _FAILED_FILE_PATTERN.search(message)
    return (
        unquote(file_match[1])
        if file_match and _CORRUPT_PAGE_PATTERN.search(message)
        else None
    )


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the cluster's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark, sc = spark, spark.sparkContext
        self._java = sc._gateway
        self._settings = sc._jsc.hadoopConfiguration()
        self._hadoop = sc._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._fs = self._path(location).getFileSystem(self._settings)

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._fs.makeQualified(self._path(path)).toString()

    def without_host(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def has_match(self, pattern: str) -> bool:
        """Check whether a glob matches any path, without fetching the matches into Python."""
        return bool(self._fs.globStatus(self._path(pattern)))

    def matches(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def walk(self, directory: str) -> Iterator[tuple[str, int]]:
        """Recursively yield each file's relative path and size, including hidden and empty files."""
        for status in (
            self._fs.listStatus(self._path(directory)) if self.exists(directory) else []
        ):
            name = status.getPath().getName()
            if status.isDirectory():
                yield from (
                    (f"{name}/{subpath}", size)
                    for subpath, size in self.walk(f"{directory}/{name}")
                )
            else:
                yield name, status.getLen()

    def parquet_schemas(
        self, directory: str, file_names: Sequence[str]
    ) -> list[str | None]:
        """Return each file's schema as a string, or None if it has no valid footer.

        Footers in a locally mounted directory are read on executors. Any remaining files fall back
        to the Hadoop client, which is unavailable in Python tasks and can distinguish a corrupt
        footer from a storage failure.
        """

        def read_schema(path: str) -> str | None:
            try:
                import pyarrow as pa
                import pyarrow.parquet as pq
            except ImportError:
                return None
            try:
                # Drop the first line, which contains the object's memory address.
                return str(pq.read_metadata(path).schema).partition("\n")[2]
            except (OSError, ValueError, pa.ArrowException):
                return None

        schemas = dict.fromkeys(file_names)
        if local_dir := self._mounted(directory):
            schemas.update(
                zip(
                    file_names,
                    self._in_tasks(
                        read_schema, [f"{local_dir}/{n}" for n in file_names]
                    ),
                )
            )
        unread_files = [name for name in file_names if not schemas[name]]
        fallback_schemas = run_in_parallel(
            self._spark, self.parquet_schema, [f"{directory}/{n}" for n in unread_files]
        )
        schemas.update(zip(unread_files, fallback_schemas))
        return [schemas[name] for name in file_names]

    def _mounted(self, directory: str) -> str | None:
        """Return the directory's local path, or None if it does not use the ``file:`` scheme."""
        fs = FileSystem(self._spark, directory)
        return (
            fs.without_host(directory)
            if fs.qualify(directory).startswith("file:")
            else None
        )

    def _in_tasks(self, func: Callable, items: Sequence) -> list:
        sc = self._spark.sparkContext
        num_partitions = min(len(items), sc.defaultParallelism)
        return (
            sc.parallelize(items, num_partitions).map(func).collect() if items else []
        )

    def parquet_schema(self, path: str) -> str | None:
        """Return the schema from a Parquet file's footer, or None if it has no valid footer."""
        try:
            reader = self._open_parquet(
                self._parquet_file(self._path(path), self._settings)
            )
        except Py4JJavaError as error:
            if _CORRUPT_FOOTER_PATTERN.search(error.java_exception.toString()):
                return None
            raise
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    @cached_property
    def _parquet_file(self):
        return self._java.jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath

    @cached_property
    def _open_parquet(self):
        return self._java.jvm.org.apache.parquet.hadoop.ParquetFileReader.open

    def copy(self, source: str, target: str) -> None:
        """Copy a file to a new path, which may be on another file system."""
        source = self._path(source)
        target = self._path(target)
        target_fs = target.getFileSystem(self._settings)
        delete_source = False
        self._hadoop.FileUtil.copy(
            self._fs, source, target_fs, target, delete_source, self._settings
        )

    def copy_all(self, source: str, target: str, name_mapping: dict[str, str]) -> None:
        """Copy files to ``target`` under new names, on executors if both directories are mounted."""
        local_source = self._mounted(source)
        local_target = self._mounted(target)
        name_pairs = [*name_mapping.items()]

        def copy_on_executor(name_pair: tuple[str, str]) -> None:
            target_path = f"{local_target}/{name_pair[1]}"
            os.makedirs(os.path.dirname(target_path), exist_ok=True)
            # Write to a temporary file so a task retry cannot truncate a completed copy.
            temp_path = f"{os.path.dirname(target_path)}/.{uuid.uuid4().hex}"
            shutil.copyfile(f"{local_source}/{name_pair[0]}", temp_path)
            os.replace(temp_path, target_path)

        def copy_on_driver(name_pair: tuple[str, str]) -> None:
            self.copy(f"{source}/{name_pair[0]}", f"{target}/{name_pair[1]}")

        if local_source and local_target:
            self._in_tasks(copy_on_executor, name_pairs)
        else:
            run_in_parallel(self._spark, copy_on_driver, name_pairs)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a new file; fail if it exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def replace_text(self, path: str, text: str) -> None:
        """Atomically overwrite a small file so readers never see a partial write."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        rename_enum = self._hadoop.Options.Rename
        self.create_text(temp_path, text)
        options = self._java.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._settings
        )
        file_context.rename(self._path(temp_path), self._path(path), options)

    def rename(self, source: str, target: str) -> None:
        """Move a directory with a single rename; raise if the rename fails."""
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}.")
