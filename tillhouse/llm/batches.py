"""Helpers for vectorized text processing in Spark tasks with bounded memory.

Spark sizes Arrow batches for transfer. Intermediate arrays are many times larger than the input
text, so each batch is sliced first. Only a single oversized text can make a slice larger.
"""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.corpus import text_bytes

SLICE_BYTES = 2**20

# Fixed per-row overhead, so empty texts also count toward the slice size.
_ROW_BYTES = 32


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive, non-empty row ranges with about ``slice_bytes`` bytes of text each."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    _, starts = np.unique(
        (np.cumsum(lengths) - lengths) // slice_bytes, return_index=True
    )
    yield from (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))
    # Python workers are reused and would otherwise hold memory the JVM needs for a shuffle.
    pa.default_memory_pool().release_unused()


def map_slices(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], dict],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Flat-map each slice to rows given as a dict of columns. ``text`` must be non-null."""
    schema = arrow_schema(ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], slice_bytes):
                yield pa.RecordBatch.from_pydict(map_fn(batch[row_slice]), schema)

    return df.mapInArrow(map_partition, ddl)


def apply_text_metrics_udf(
    metrics_fn: Callable[[list[bytes]], dict], ddl: str
) -> Column:
    """Build a struct column from ``metrics_fn``, which returns one value per text for each field."""
    schema = arrow_schema(ddl)

    @arrow_udf(StructType.fromDDL(ddl))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        results = [
            metrics_fn(texts[row_slice].to_pylist())
            for row_slice in iter_text_slices(texts)
        ]
        batches = [pa.RecordBatch.from_pydict(result, schema) for result in results]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return compute_metrics(text_bytes())


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class, which a plain broadcast would pickle by reference."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array of ``values[offsets[i]:offsets[i + 1]]`` for each ``i``."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
