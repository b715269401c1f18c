"""Multi-index hashing (Norouzi, Punjani and Fleet, 2012) of signatures made of b-bit symbols.

If two signatures of ``m`` chunks differ in fewer than ``m * (e + 1)`` symbols, some chunk differs
in at most ``e``. Masking every combination of ``e`` symbols in every chunk therefore gives them a
common key.
"""

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, lit, posexplode, xxhash64

from tillhouse.operators.frames import spread
from tillhouse.operators.joins import join_null_safe


@dataclass(frozen=True)
class Layout:
    """A signature layout of ``chunks`` 64-bit integers, each holding ``width`` symbols."""

    chunks: int
    width: int
    errors: int = 1

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_rate: float, max_symbols: int = 128
    ) -> "Layout":
        """Return the most selective layout that stays within ``miss_rate`` at this similarity."""
        for width in range(12, 1, -1):
            for chunks in range(1, max_symbols // width + 1):
                if cls(chunks, width).miss_rate(similarity) <= miss_rate:
                    return cls(chunks, width)
        raise ValueError(
            f"{max_symbols} symbols are too few for a similarity of {similarity}."
        )

    @property
    def symbols(self) -> int:
        return self.chunks * self.width

    @property
    def bits(self) -> int:
        return min(63 // self.width, 16)

    @property
    def radius(self) -> int:
        """The maximum Hamming distance, in symbols, at which signatures always share a key."""
        return self.chunks * (self.errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        """Return P(distance > radius) when each symbol matches with probability ``similarity``."""
        n = self.symbols
        distances = range(self.radius + 1, self.symbols + 1)
        return sum(
            comb(n, k) * (1 - similarity) ** k * similarity ** (n - k)
            for k in distances
        )

    def masks(self) -> list[int]:
        """Return a mask of the chunk bits that must match for each choice of ignored symbols."""
        fields = [
            (2**self.bits - 1) << (self.bits * position)
            for position in range(self.width)
        ]
        return [
            sum(fields) - sum(ignored) for ignored in combinations(fields, self.errors)
        ]

    def pack(self, hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of each row of ``symbols`` hashes into a signature."""
        symbols = (
            (hashes % 2**self.bits)
            .astype(np.int64)
            .reshape(-1, self.chunks, self.width)
        )
        return (symbols << self.bits * np.arange(self.width)).sum(axis=2)

    def unpack(self, chunks: np.ndarray) -> np.ndarray:
        """Unpack signatures into a symbol matrix with one row per signature."""
        shifted = chunks.reshape(-1, 1) >> self.bits * np.arange(self.width)
        return (shifted % 2**self.bits).astype(np.uint16).reshape(-1, self.symbols)


def find_candidate_groups(signatures: DataFrame, layout: Layout) -> DataFrame:
    """Return ``(leader, node)`` rows such that any two nodes within the radius share a group.

    ``signatures`` has a unique ``node`` and its ``signature``. A group is the union of the buckets
    whose smallest node is its leader, so the output scales with the number of nodes, not pairs.
    """
    masks = array(*(lit(mask).cast("bigint") for mask in layout.masks()))
    keys = (
        spread(signatures, "node")
        .select("node", posexplode("signature").alias("place", "chunk"))
        .withColumn("mask", explode(masks))
        .select("node", xxhash64("place", "mask", expr("chunk & mask")).alias("key"))
    )
    buckets = (
        keys.groupBy("key")
        .agg(F.min("node").alias("leader"), count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    return join_null_safe(keys, buckets, ["key"]).select("leader", "node").distinct()
