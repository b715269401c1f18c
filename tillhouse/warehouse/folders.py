"""Sequentially numbered version folders with atomic commits.

Every table is stored as a sequence of these folders. Each is written to a staging directory and
then renamed, so readers never see partial writes and a failed run needs no repair. Like Spark's
streaming checkpoints, this requires a file system with atomic renames, such as HDFS.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillhouse.sources.filesystem import FileSystem, escape_glob

_SUMMARY_FILE = "_summary.json"


class NumberedFolders:
    """The committed version folders under ``root``, each with a small JSON summary."""

    def __init__(self, spark: SparkSession, root: str):
        self._files = FileSystem(spark, root)
        self.root = self._files.qualify(root)

    @classmethod
    def below(cls, spark: SparkSession, location: str) -> list["NumberedFolders"]:
        """Discover folder sequences rooted at ``location`` or up to two levels below it."""
        fs = FileSystem(spark, location)
        suffix = f"/{cls.name(0)}/{_SUMMARY_FILE}"
        root = escape_glob(fs.qualify(location))
        paths = [
            path
            for depth in range(3)
            for path in fs.matches(root + "/*" * depth + suffix)
        ]
        return [cls(spark, path.removesuffix(suffix)) for path in paths]

    @staticmethod
    def name(version: int) -> str:
        """Return the folder name, zero-padded so that listings sort in version order."""
        return f"{version:08d}"

    def path(self, version: int) -> str:
        return f"{self.root}/{self.name(version)}"

    def pattern(self, subpath: str) -> str:
        """Return a glob matching ``subpath`` in every committed version."""
        return f"{self.root}/[0-9]*/{subpath}"

    def any_has(self, subpath: str) -> bool:
        """Return whether any committed version contains ``subpath``."""
        return self._files.has_match(self.pattern(subpath))

    def parts_before(self, version: int) -> list[str]:
        """List the data paths in all versions before ``version``, excluding summary files."""
        data_paths = self._files.matches(self.pattern("[^_]*"))
        return [path for path in data_paths if int(path.split("/")[-2]) < version]

    def exists(self, version: int) -> bool:
        return self._files.exists(self.path(version))

    def count(self) -> int:
        """Return the number of committed versions, which is also the next version number.

        Versions are contiguous, so a binary search avoids listing a potentially large directory.
        """
        low, high = 0, 1
        while self.exists(high - 1):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self.exists(mid - 1) else (low, mid)
        return low

    def newest(self) -> int:
        """Return the latest committed version number."""
        if not self.exists(0):
            raise FileNotFoundError(f"Nothing has been stored under {self.root} yet.")
        return self.count() - 1

    def summary(self, version: int) -> dict:
        """Read the summary metadata of a committed version."""
        return json.loads(
            self._files.read_text(f"{self.path(version)}/{_SUMMARY_FILE}")
        )

    @contextmanager
    def writing(self, version: int) -> Iterator[tuple[str, dict]]:
        """Yield a staging directory and a summary dict to populate; commit both on success."""
        self._expect_next(version)
        staging_dir = f"{self.root}/staging/{uuid.uuid4().hex}"
        summary = {}
        yield staging_dir, summary
        self._files.create_text(f"{staging_dir}/{_SUMMARY_FILE}", json.dumps(summary))
        self._expect_next(version)
        self._files.rename(staging_dir, self.path(version))

    def _expect_next(self, version: int) -> None:
        if self.exists(version) or (version > 0 and not self.exists(version - 1)):
            raise RuntimeError(
                f"{self.path(version)} is not the next folder. Is another job writing this table?"
            )
