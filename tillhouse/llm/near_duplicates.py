"""Near-duplicate detection by a Hamming join of b-bit MinHash signatures and exact verification.

Documents with the same shingle set collapse into one graph node. Multi-index hashing puts any two
nodes with close signatures in a common candidate group, which is compared in bounded-size blocks.
Each block emits only enough edges to connect its nodes, so a large duplicate cluster is never
expanded into all of its pairs.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.batches import arrow_schema, map_slices
from tillhouse.llm.corpus import doc_id, row_hash, text_bytes
from tillhouse.llm.hamming import Layout, find_candidate_groups
from tillhouse.llm.words import (
    RollingHash,
    Words,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
)
from tillhouse.operators.broadcasting import broadcast_if_small
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import materialize, materialize_with_metrics, spread
from tillhouse.operators.joins import join_null_safe

_ROW_KEY_COLUMNS = ["doc_id", "row_hash"]
_SIGNATURE_SCHEMA = "doc_id bigint, row_hash bigint, n_shingles bigint, set_hash binary, signature array<bigint>"
_EDGE_SCHEMA = "node bigint, root bigint"

# Fixed per-node overhead, measured in shingles, which bounds the number of nodes in a block.
_NODE_SHINGLES = 512


@dataclass(frozen=True)
class Similarity:
    """Settings for matching texts by the Jaccard similarity of their word shingle sets.

    Texts match if their similarity is at least ``threshold``. Only ASCII letters are lowercased,
    and a text with fewer than ``shingle_words`` words forms a single shingle. The join finds every
    pair of signatures within the Hamming radius; a pair exactly at the threshold falls outside it
    with probability at most ``miss_rate``. ``block_shingles`` bounds per-task memory and does not
    affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5
    block_shingles: int = 2**17

    def layout(self) -> Layout:
        return Layout.for_similarity(self.threshold, self.miss_rate)

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes in ascending order."""
        words = Words(texts, lower_case=True)
        lengths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(words.counts > 0, words.counts - lengths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        hashes = mix64(RollingHash(words).of(starts, np.repeat(lengths, counts)))
        sorted_hashes = (
            np.sort(hashes[start:end])
            for start, end in pairwise(lengths_to_offsets(counts))
        )
        return [shingles[run_starts(shingles)] for shingles in sorted_hashes]


def find_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Assign each document to a cluster of near-duplicates.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.
    ``component_id`` is the smallest id in the connected component, and that document is kept.

    Null or empty texts never match, and long texts are not truncated. Rows with a null id never
    match and are kept. Rows that share an id are each evaluated on their own text. Other columns
    are ignored, and empty input produces empty output.
    """
    component_id = col("keeper.doc_id")
    return _with_canonical_keys(documents, similarity).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, with its columns unchanged.

    Rows with the same non-null id and the same text are deduplicated to one row. Other edge cases
    are handled as in :func:`find_near_duplicates`.
    """
    duplicate_keys, metrics = materialize_with_metrics(
        _with_canonical_keys(documents, similarity)
        .filter(isnotnull("doc_id"))
        .groupBy(
            *_ROW_KEY_COLUMNS,
            (col("keeper") == struct(*_ROW_KEY_COLUMNS)).alias("kept")
        )
        .count()
        .filter("count > 1 OR NOT kept")
        .drop("count"),
        repeated=count_if("kept"),
    )
    rows = documents.select(struct("*").alias("row"), doc_id(), row_hash())
    deduplicated = join_null_safe(
        rows,
        broadcast_if_small(duplicate_keys.drop("kept")),
        _ROW_KEY_COLUMNS,
        "left_anti",
    )
    if metrics["repeated"]:
        canonical_copies = join_null_safe(
            rows,
            broadcast_if_small(duplicate_keys.filter("kept")),
            _ROW_KEY_COLUMNS,
            "left_semi",
        )
        deduplicated = deduplicated.union(
            canonical_copies.dropDuplicates(_ROW_KEY_COLUMNS)
        )
    return deduplicated.select("row.*")


def _with_canonical_keys(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Label each row with ``keeper``, the smallest (id, row hash) key in its cluster."""
    rows = documents.select(doc_id(), row_hash(), text_bytes())
    layout = similarity.layout()
    signatures = materialize(
        map_slices(
            rows,
            lambda batch: _compute_signatures(batch, similarity, layout),
            _SIGNATURE_SCHEMA,
        )
    )
    # A text with many copies is probably the original. A low id makes it its candidate group's leader.
    node_id = monotonically_increasing_id() - shiftleft(floor(log2("copies")), 56)
    nodes = materialize(
        signatures.filter(isnotnull("set_hash"))
        .groupBy("set_hash", "n_shingles", "signature")
        .agg(
            F.min(struct(*_ROW_KEY_COLUMNS)).alias("first"), count("*").alias("copies")
        )
        .withColumn("node", node_id)
    )
    components = connected_components(_build_edges(rows, nodes, similarity, layout))
    node_components = materialize(
        nodes.select("node", "set_hash", "first").join(components, "node", "left")
    )
    component_keys = (
        node_components.dropna()
        .groupBy("component")
        .agg(F.min("first").alias("keeper"))
    )
    keys_by_set_hash = join_null_safe(
        node_components, component_keys, ["component"], "left"
    )
    canonical_key = coalesce("keeper", "first", struct(*_ROW_KEY_COLUMNS))
    return join_null_safe(
        signatures, keys_by_set_hash, ["set_hash"], "left"
    ).withColumn("keeper", canonical_key)


def _compute_signatures(
    batch: pa.RecordBatch, similarity: Similarity, layout: Layout
) -> dict:
    """Compute each row's shingle count, 128-bit shingle set hash and MinHash signature.

    The set hash is null for rows excluded from matching: those with a null id or no shingles.
    """
    shingle_sets = similarity.shingle_sets(batch["text"].to_pylist())
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    non_empty = np.flatnonzero(sizes)
    starts = lengths_to_offsets(sizes)[non_empty]
    min_hashes = np.zeros((len(shingle_sets), layout.symbols), np.uint64)
    multipliers = mix64(np.arange(1, layout.symbols + 1, dtype=np.uint64)) | np.uint64(
        1
    )
    for i, multiplier in enumerate(multipliers):
        min_hashes[non_empty, i] = np.minimum.reduceat(shingles * multiplier, starts)
    is_eligible = (sizes > 0) & batch["doc_id"].is_valid().to_numpy(
        zero_copy_only=False
    )
    return {
        **{name: batch[name] for name in _ROW_KEY_COLUMNS},
        "n_shingles": sizes,
        "set_hash": pa.array(
            [xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets],
            mask=~is_eligible,
        ),
        "signature": list(layout.pack(mix64(min_hashes))),
    }


def _build_edges(
    rows: DataFrame, nodes: DataFrame, similarity: Similarity, layout: Layout
) -> DataFrame:
    """Build a sparse edge list with the same connected components as all verified pairs."""
    members = materialize(find_candidate_groups(nodes, layout))
    candidate_nodes = materialize(
        nodes.join(members.select("node"), "node", "left_semi")
    )
    texts = join_null_safe(
        rows,
        broadcast_if_small(candidate_nodes.select("node", "first.*")),
        _ROW_KEY_COLUMNS,
    )
    candidates = materialize(
        texts.dropDuplicates(["node"])
        .join(candidate_nodes, "node")
        .select("node", "signature", "text")
    )
    node_cost = least(
        col("n_shingles") + _NODE_SHINGLES, lit(similarity.block_shingles // 2)
    )
    n_blocks = ceil(F.sum(node_cost) / similarity.block_shingles).alias("blocks")
    members = members.join(candidate_nodes.select("node", "n_shingles"), "node")
    schema = arrow_schema(_EDGE_SCHEMA)

    def find_edges(tiles: DataFrame) -> DataFrame:
        def link_tile(tile: pa.Table) -> pa.Table:
            return pa.table(_link_tile_nodes(tile, similarity, layout), schema=schema)

        tile_candidates = spread(
            join_null_safe(tiles, candidates, ["node"]), "leader", "tile"
        )
        return tile_candidates.groupBy("leader", "tile").applyInArrow(
            link_tile, _EDGE_SCHEMA
        )

    # First compare within each block, including the leader. Most candidate groups fit in one block.
    block_counts, metrics = materialize_with_metrics(
        members.groupBy("leader").agg(n_blocks), split=count_if(col("blocks") > 1)
    )
    tile_ids = when(col("node") == col("leader"), sequence(lit(0), col("blocks") - 1))
    tile_ids = explode(tile_ids.otherwise(array(_node_block_id("blocks")))).alias(
        "tile"
    )
    initial_columns = (
        col("node").alias("root"),
        lit(True).alias("asks"),
        lit(True).alias("answers"),
    )
    edges = find_edges(
        join_null_safe(members, block_counts, ["leader"]).select(
            "leader", tile_ids, "node", *initial_columns
        )
    )
    if not metrics["split"]:
        return edges
    edges = materialize(edges)
    members = join_null_safe(
        members, block_counts.filter("blocks > 1"), ["leader"], "left_semi"
    )
    return edges.union(find_edges(_build_unconnected_tiles(members, edges, n_blocks)))


def _node_block_id(block_count_column: str) -> Column:
    return pmod(xxhash64("node"), col(block_count_column))


def _build_unconnected_tiles(
    members: DataFrame, edges: DataFrame, n_blocks: Column
) -> DataFrame:
    """Pair the members that are not yet connected to their leader with all other blocks.

    Two members already connected to the leader need no comparison, so the remaining work scales
    with the number of unconnected members (``stray``). Their blocks are numbered from 0, followed
    by the blocks of the connected members.
    """
    roots = edges.groupBy("node").agg(F.min("root").alias("root"))
    members = materialize(
        join_null_safe(members, roots.toDF("leader", "leader_root"), ["leader"], "left")
        .join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
        .withColumn("stray", col("root") != coalesce("leader_root", "leader"))
    )
    block_counts = members.groupBy("leader", "stray").agg(n_blocks)
    block_counts = block_counts.groupBy("leader").agg(
        F.max(when(col("stray"), col("blocks"))).alias("strays"),
        F.max(when(~col("stray"), col("blocks"))).alias("others"),
    )
    is_unconnected = col("stray")
    block = col("block")
    partner = col("partner")
    block_id = when(is_unconnected, _node_block_id("strays")).otherwise(
        col("strays") + _node_block_id("others")
    )
    n_partners = col("strays") + when(is_unconnected, col("others")).otherwise(0)
    return (
        join_null_safe(members, block_counts.dropna(), ["leader"])
        .withColumn("block", block_id)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .select(
            "leader",
            (shiftleft(least(block, partner), 32) + greatest(block, partner)).alias(
                "tile"
            ),
            "node",
            "root",
            (block <= partner).alias("asks"),
            (block >= partner).alias("answers"),
        )
    )


def _link_tile_nodes(
    tile: pa.Table, similarity: Similarity, layout: Layout
) -> list[np.ndarray]:
    """Compare probe nodes (``asks``) with target nodes (``answers``) and merge the matches.

    Returns an edge from each non-root node to the smallest root in its component.
    """
    nodes = tile["node"].to_numpy()
    roots = tile["root"].to_numpy().copy()
    symbols = layout.unpack(pc.list_flatten(tile["signature"]).to_numpy())
    shingle_sets = similarity.shingle_sets(tile["text"].to_pylist())
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    is_target = tile["answers"].to_numpy().copy()
    numerator, denominator = (
        Fraction(similarity.threshold).limit_denominator().as_integer_ratio()
    )
    for probe in np.flatnonzero(tile["asks"].to_numpy()):
        is_target[probe] = False
        candidates = np.flatnonzero(is_target & (roots != roots[probe]))
        candidates = candidates[
            np.count_nonzero(symbols[candidates] != symbols[probe], axis=1)
            <= layout.radius
        ]
        if not len(candidates):
            continue
        probe_shingles = shingle_sets[probe]
        candidate_shingles = np.concatenate([shingle_sets[i] for i in candidates])
        is_shared = (
            probe_shingles[
                np.minimum(
                    np.searchsorted(probe_shingles, candidate_shingles),
                    len(probe_shingles) - 1,
                )
            ]
            == candidate_shingles
        )
        n_shared = np.diff(
            lengths_to_offsets(is_shared)[lengths_to_offsets(sizes[candidates])]
        )
        matches = candidates[
            denominator * n_shared
            >= numerator * (sizes[candidates] + len(probe_shingles) - n_shared)
        ]
        roots_to_merge = roots[np.append(matches, probe)]
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return [nodes[nodes != roots], roots[nodes != roots]]
