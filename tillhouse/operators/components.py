"""Connected components by iterative contraction, based on Bögeholz, Brand and Todor (ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    min_by,
    when,
    xxhash64,
)

from tillhouse.operators.frames import materialize, materialize_with_count
from tillhouse.operators.joins import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component`` (smallest node id) and component ``size``.

    ``edges`` has two columns of 64-bit ids. Each iteration maps every node to a representative
    (``leader``) and contracts the edges accordingly, until none remain. Representatives are chosen
    by hash rather than id, so a long chain of consecutive ids loses most of its length in each
    iteration. No task has to hold an entire component.
    """
    edges, edge_count = _deduplicate_edges(edges.toDF("a", "b"))
    mappings = []
    while edge_count or not mappings:
        mapping = materialize(_select_representatives(edges))
        edges, edge_count = _deduplicate_edges(
            _relabel(_relabel(edges, "a", mapping), "b", mapping)
        )
        mappings.append(mapping)

    # Later mappings are smaller, so composing them in reverse joins the full node list only once.
    roots = mappings.pop()
    for mapping in reversed(mappings):
        roots = _relabel(mapping, "leader", roots)
    roots = materialize(roots)
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup(roots, components, "leader").drop("leader")


def _select_representatives(edges: DataFrame) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours.

    One pointer-jumping step then replaces that representative with its own representative.
    """
    min_hash_node = when(xxhash64("a") < xxhash64("b"), col("a")).otherwise(col("b"))
    mapping = (
        edges.select(
            explode(array("a", "b")).alias("node"), min_hash_node.alias("leader")
        )
        .groupBy("node")
        .agg(min_by("leader", xxhash64("leader")).alias("leader"))
    )
    return _relabel(mapping, "leader", mapping)


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = lookup(df, mapping.toDF(column, "_leader"), column, "left")
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    normalized_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize_with_count(
        normalized_edges.filter(col("a") != col("b")).distinct()
    )
