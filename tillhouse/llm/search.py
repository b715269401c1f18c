"""Exact top-k inner product search over a bit-sliced index of quantised vectors.

The index is built within each input partition, in segments of a few thousand rows. Segment blocks
are then cross-joined with query blocks. Each segment emits its local top k, and Spark merges those
into the global top k.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from tillhouse.llm import bit_slices
from tillhouse.llm.batches import arrow_schema
from tillhouse.operators.frames import materialize_with_count

_SEGMENT_SCHEMA = (
    "vec_ids array<bigint>, attributes int, depth int, max_norm double, slices binary"
)
_HIT_SCHEMA = (
    "query_id bigint, query bigint, vec_id bigint, carry decimal(38,0), low bigint"
)
_QUERY_BATCH_SIZE = 512

# A quantised component must fit in a bigint.
_COMPONENT_LIMIT = 2.0**63


def quantise(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise ``embedding`` components as ``floor(scale * x)``; return ``vec_id`` and ``vector``.

    Drops rows with a null id or vector, a null or non-finite component, or a component whose
    quantised magnitude overflows a bigint (from 3.6e16 at the default scale).
    """
    scaled = transform(col("embedding").cast("array<double>"), lambda x: x * scale)
    fits_bigint = forall(scaled, lambda x: F.abs(x) < _COMPONENT_LIMIT)
    valid_vectors = vectors.filter(isnotnull("vec_id") & fits_bigint)
    vector = transform(scaled, lambda x: floor(x))
    return valid_vectors.select(col("vec_id").cast("bigint"), vector.alias("vector"))


def top_k_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    segment_rows: int = 4096,
    block_segments: int = 16,
    block_queries: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` rows: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs come from :func:`quantise`. Rows with the query's own id are excluded, ties go to
    the smaller id, and a query with fewer than ``k`` candidates returns them all. The segment and
    block sizes bound per-task memory and do not affect the result. A score that overflows 64 bits
    is ranked exactly but returned as null.

    Shorter or empty vectors are zero-padded. Duplicate rows each get their own rank. Identical
    queries are deduplicated, and distinct queries that share an id are ranked separately. If
    either input is empty, the result is empty.
    """
    segments = vectors.select("vec_id", "vector").mapInArrow(
        lambda batches: _build_segments(batches, segment_rows), _SEGMENT_SCHEMA
    )
    row_id = monotonically_increasing_id()
    index, n_segments = materialize_with_count(segments.withColumn("segment", row_id))
    distinct_queries = queries.select("vec_id", "vector").distinct()
    queries, n_queries = materialize_with_count(
        distinct_queries.withColumn("query", row_id)
    )

    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_index_blocks = max(n_segments // block_segments + 1, min(n_segments, parallelism))
    block_counts = {
        "index_block": n_index_blocks,
        "query_block": n_queries // block_queries + 1,
    }
    shuffle_partitions = int(
        vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def group_by_tile(
        rows: DataFrame, key: str, block_column: str, replica_column: str
    ):
        tiled = rows.withColumn(
            block_column, pmod(F.hash(key), block_counts[block_column])
        )
        tiled = tiled.withColumn(
            replica_column,
            explode(sequence(lit(0), lit(block_counts[replica_column] - 1))),
        )
        return tiled.repartition(shuffle_partitions, *block_counts).groupBy(
            *block_counts
        )

    schema = arrow_schema(_HIT_SCHEMA)

    def search_tile(segments: pa.Table, queries: pa.Table) -> pa.Table:
        query_batches = (
            queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE)
            if len(queries)
            else []
        )
        hits = (
            _search_segment(segment, batch, k)
            for segment in segments.to_pylist()
            for batch in query_batches
        )
        return pa.Table.from_batches(
            [pa.record_batch(hit, schema=schema) for hit in hits], schema
        )

    rank_window = Window.partitionBy("query").orderBy(
        desc("carry"), desc("low"), "vec_id"
    )
    score = when(col("carry") == 0, col("low")).alias("score")
    return (
        group_by_tile(index, "segment", "index_block", "query_block")
        .cogroup(group_by_tile(queries, "query", "query_block", "index_block"))
        .applyInArrow(search_tile, _HIT_SCHEMA)
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", score
        )
        .filter(col("rank") <= k)
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _build_segments(
    batches: Iterator[pa.RecordBatch], segment_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), segment_rows):
            rows = batch.slice(start, segment_rows).sort_by("vec_id")
            matrix = _to_matrix(rows["vector"])
            slices = bit_slices.to_bit_slices(matrix.T)
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_ids": [rows["vec_id"].to_numpy()],
                    "attributes": pa.array([matrix.shape[1]], pa.int32()),
                    "depth": pa.array([len(slices)], pa.int32()),
                    "max_norm": [np.linalg.norm(matrix, axis=1).max()],
                    "slices": [slices.tobytes()],
                }
            )


def _search_segment(
    segment: dict, queries: pa.RecordBatch, k: int
) -> list[np.ndarray | pa.Array]:
    """Compute inner products on a segment's bit slices and return each query's top ``k`` rows."""
    vec_ids = np.array(segment["vec_ids"])
    query_ids = queries["vec_id"].to_numpy()
    weights = _to_matrix(queries["vector"])
    eligible = bit_slices.to_bitmaps(vec_ids != query_ids[:, None])
    shape = (segment["depth"], segment["attributes"], eligible.shape[-1])
    index = np.frombuffer(segment["slices"], "<u8").reshape(shape)

    score_bound = 1.001 * segment["max_norm"] * np.linalg.norm(weights, axis=1).max()
    scores = np.zeros(
        (int(score_bound + 1).bit_length() + 1, *eligible.shape), np.uint64
    )
    for dim in range(min(segment["attributes"], weights.shape[1])):
        column = bit_slices.resize_bit_depth(index[:, dim], len(scores))
        bit_slices.add(scores, bit_slices.multiply_by_factors(column, weights[:, dim]))
    query_indices, row_indices = bit_slices.top_k_rows(scores, eligible, k)
    query_keys = queries["query"].to_numpy()
    top_scores = bit_slices.read(scores, query_indices, row_indices)
    return [
        query_ids[query_indices],
        query_keys[query_indices],
        vec_ids[row_indices],
        *_split_scores(top_scores),
    ]


def _split_scores(scores: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split each score into ``carry * 2**64 + low``, with a zero carry if it fits in a bigint."""
    carry_type = pa.decimal128(38, 0)
    if scores.dtype == np.int64:
        return pa.array(np.zeros_like(scores)).cast(carry_type), scores
    carries = (scores + 2**63) >> 64
    return pa.array(carries.tolist(), carry_type), (scores - (carries << 64)).astype(
        np.int64
    )
