"""Vectorized word splitting and hashing for text batches. Hashes are deterministic across tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm.batches import to_binary_array

_HASH_BASE = 0x9E3779B97F4A7C15
_SHORT_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in every column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


class Words:
    """The words in a batch of texts, split on ASCII whitespace and indexed across the batch.

    Word ``w`` is ``data[starts[w]:ends[w]]`` and belongs to text ``text_of[w]``. Text ``t`` has
    ``counts[t]`` words, starting at word index ``offsets[t]``.
    """

    def __init__(self, texts: Sequence[bytes], lower_case: bool = False):
        joined = b"\n".join([b"", *texts, b" " * 8])
        self.data = np.frombuffer(joined.lower() if lower_case else joined, np.uint8)
        is_whitespace = (self.data == 0x20) | (
            (self.data >= 0x09) & (self.data <= 0x0D)
        )
        self._edges = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        gaps_and_words = to_binary_array(self.data, np.concatenate([[0], self._edges]))
        return gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Short words are hashed in vectorized 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * np.uint64(_HASH_BASE)
        pending = np.arange(len(self))
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
            chunk = uint64_view[self.starts[pending] + offset] << excess_bits
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every sliding window of ``length`` words within a text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])


class RollingHash:
    """A polynomial rolling hash modulo 2^64 that hashes any word n-gram in constant time."""

    def __init__(self, words: Words):
        powers = np.cumprod(np.full(len(words), _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(words), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(words.hashes() * powers)]
        )

    def of(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Return the hash of the ``length`` words beginning at each start index."""
        return (self._sums[starts + length] - self._sums[starts]) * self._inverses[
            starts
        ]
