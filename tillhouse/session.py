"""Spark session setup, shared scratch space and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings improve performance and reduce console output; they do not affect results.
_STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_TUNING_DEFAULTS = {
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}
_SCRATCH_PROPERTY = "tillhouse.scratch"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``settings`` and cluster config override tuning defaults."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=_STARTUP_SETTINGS | (settings or {})).getOrCreate()
    for key, value in _TUNING_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may go without that setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if scratch_dir := sc.getLocalProperty(_SCRATCH_PROPERTY):
        return f"{scratch_dir}/{prefix}-{uuid.uuid4().hex}"
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        root = sc.getCheckpointDir()
    return (
        f"{root.rstrip('/')}/tillhouse-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_under(spark: SparkSession, folder: str) -> Iterator[None]:
    """Temporarily use ``folder`` as the scratch root for this thread and its parallel actions."""
    sc = spark.sparkContext
    previous_scratch_dir = sc.getLocalProperty(_SCRATCH_PROPERTY)
    sc.setLocalProperty(_SCRATCH_PROPERTY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_PROPERTY, previous_scratch_dir)


def run_in_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 6,
) -> list[Result]:
    """Submit independent Spark actions concurrently so small jobs can use idle executors."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrapping once per item gives each thread its own copy of the job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
