"""PageRank for bipartite graphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.frames import materialize, materialize_with_count
from tillhouse.operators.joins import lookup
from tillhouse.session import run_in_parallel

# Iterations between materializations. The edges are shuffled only once per interval.
_STEPS_PER_STAGE = 5


def _chunk_count(chunk_size: int) -> Column:
    return ceil(col("degree") / chunk_size)


def _build_adjacency_lists(
    edges: DataFrame, chunk_size: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return degrees, adjacency lists in chunks of about ``chunk_size``, and the node count."""
    degrees, count = materialize_with_count(
        edges.groupBy("node").agg(F.count("*").alias("degree"))
    )
    hubs = degrees.filter(col("degree") > chunk_size)
    chunk = zeroifnull(pmod(xxhash64("neighbour"), _chunk_count(chunk_size)))
    adjacency = materialize(
        lookup(edges, hubs, "node", "left")
        .groupBy("node", chunk.alias("chunk"))
        .agg(collect_list("neighbour").alias("neighbours"))
    )
    return degrees, adjacency, count


def bipartite_pagerank(
    edges: DataFrame,
    node_col: str,
    neighbour_col: str,
    iterations: int = 20,
    damping: float = 0.85,
    chunk_size: int = 4096,
) -> DataFrame:
    """Compute the ``degree`` and PageRank ``score`` of each ``node`` in ``node_col``.

    Edges are deduplicated, and all nodes start with the same score. Each side's scores depend only
    on the other side's previous scores, so each iteration computes just the side needed for the
    result, which halves the work. A high-degree node's adjacency list is split across rows and
    tasks, and its score is replicated to each chunk.
    """
    edges = materialize(edges.select(node_col, neighbour_col).distinct())
    degrees, adjacency, node_counts = zip(
        *run_in_parallel(
            edges.sparkSession,
            lambda directed_edges: _build_adjacency_lists(directed_edges, chunk_size),
            [edges.toDF("node", "neighbour"), edges.toDF("neighbour", "node")],
        )
    )

    uniform_score = 1 / max(sum(node_counts), 1)
    scores = degrees[iterations % 2].withColumn("score", lit(uniform_score))
    for remaining in range(iterations, 0, -1):
        contributions = scores.select(
            "node",
            explode(sequence(lit(0), _chunk_count(chunk_size) - 1)).alias("chunk"),
            (col("score") / col("degree")).alias("share"),
        )
        scores = (
            adjacency[remaining % 2]
            .join(contributions, ["node", "chunk"])
            .select(explode("neighbours").alias("node"), "share")
            .groupBy("node")
            .agg(
                F.count("*").alias("degree"),
                ((1 - damping) * uniform_score + damping * F.sum("share")).alias(
                    "score"
                ),
            )
        )
        if remaining % _STEPS_PER_STAGE == 1:
            scores = materialize(scores)
    return scores
