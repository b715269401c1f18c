"""BM25 over hashed terms: corpus statistics computed in Spark and a per-shard inverted index."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import iter_text_slices
from tillhouse.llm.corpus import text_bytes
from tillhouse.llm.words import Words, concat_ranges, run_starts

# Hashing words to a fixed number of terms bounds the size of the statistics for any corpus.
TERM_BITS = 20
TERMS = 2**TERM_BITS
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

# A posting packs the term and its saturated frequency (a fraction of the maximum) into 32 bits.
_IMPACT_BITS = 32 - TERM_BITS
_IMPACT_LEVELS = 2**_IMPACT_BITS - 1
_COUNTERS = ["documents_with", "topic_documents", "topic_words", "topic_bytes"]


class TermCounts:
    """Term frequencies for a batch of texts, sorted by text and term, plus each text's topic.

    A text's topic is one of its terms, selected by a MinHash weighted toward long words. The more
    such words two texts share, the more likely they are to have the same topic.
    """

    def __init__(self, texts: Sequence[bytes]):
        words = Words(texts, lower_case=True)
        hashes = words.hashes()
        terms = (hashes & np.uint64(TERMS - 1)).astype(np.int64)
        pairs = np.sort((words.text_of << TERM_BITS) | terms)
        starts = run_starts(pairs)
        self.text_of = pairs[starts] >> TERM_BITS
        self.terms = pairs[starts] & (TERMS - 1)
        self.frequencies = np.diff(starts, append=len(pairs))
        self.lengths = words.counts

        weighted_hashes = (hashes >> np.uint64(32)) / np.square(
            words.ends - words.starts
        )
        minhash_keys = (weighted_hashes.astype(np.int64) << TERM_BITS) | terms
        non_empty = np.flatnonzero(words.counts)
        self.topics = np.zeros(len(texts), np.int64)
        self.topics[non_empty] = np.minimum.reduceat(
            minhash_keys, words.offsets[non_empty]
        ) & (TERMS - 1)

    def postings(self, mean_length: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed postings for all texts and each text's start offset."""
        relative_lengths = self.lengths / (mean_length or 1)
        length_norms = SATURATION * (
            1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative_lengths
        )
        impacts = self.frequencies / (self.frequencies + length_norms[self.text_of])
        quantized_impacts = np.ceil(impacts * _IMPACT_LEVELS).astype(np.int64)
        offsets = np.searchsorted(self.text_of, np.arange(len(self.lengths) + 1))
        return ((self.terms << _IMPACT_BITS) | quantized_impacts).astype("<u4"), offsets


@dataclass(frozen=True)
class CorpusStatistics:
    """Inverse document frequency per term, indexed bytes per topic and mean document length."""

    idf: np.ndarray
    topic_bytes: np.ndarray
    mean_length: float


def compute_corpus_statistics(documents_df: DataFrame) -> CorpusStatistics:
    """Compute corpus statistics, pre-aggregating per task and collecting at most ``TERMS`` rows."""
    ddl = ", ".join(f"{name} bigint" for name in ["term", *_COUNTERS])
    totals = (
        documents_df.select(text_bytes())
        .mapInArrow(_count_terms, ddl)
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in _COUNTERS))
        .toArrow()
    )
    counters = np.zeros((len(_COUNTERS), TERMS), np.int64)
    for counter, name in zip(counters, _COUNTERS):
        counter[totals["term"].to_numpy()] = totals[name].to_numpy()
    doc_freqs = counters[0]
    num_docs = counters[1].sum()
    num_words = counters[2].sum()
    idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(np.float32)
    return CorpusStatistics(idf, counters[3].copy(), num_words / max(num_docs, 1))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    doc_freqs, topic_docs, topic_words, topic_bytes = counters = np.zeros(
        (len(_COUNTERS), TERMS), np.int64
    )
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            texts = batch["text"][row_slice].to_pylist()
            term_counts = TermCounts(texts)
            np.add.at(doc_freqs, term_counts.terms, 1)
            np.add.at(topic_docs, term_counts.topics, 1)
            np.add.at(topic_words, term_counts.topics, term_counts.lengths)
            np.add.at(
                topic_bytes, term_counts.topics, [indexed_bytes(text) for text in texts]
            )
    terms = np.flatnonzero(doc_freqs + topic_docs)
    yield pa.record_batch(
        [terms, *(counter[terms] for counter in counters)], ["term", *_COUNTERS]
    )


def indexed_bytes(text: bytes) -> int:
    """Estimate a text's size in a shard. The fixed overhead bounds the documents per shard."""
    return len(text) + 256


class InvertedIndex:
    """Posting lists for one shard's documents, sorted by term."""

    def __init__(self, doc_postings: Sequence[bytes], idf: np.ndarray):
        postings = np.frombuffer(b"".join(doc_postings), "<u4")
        posting_counts = [len(packed) // postings.itemsize for packed in doc_postings]
        terms = postings >> _IMPACT_BITS
        order = np.argsort(terms)
        impacts = (postings & _IMPACT_LEVELS) * ((SATURATION + 1) / _IMPACT_LEVELS)
        self._documents = np.repeat(np.arange(len(posting_counts)), posting_counts)[
            order
        ]
        self._weights = (idf[terms] * impacts)[order]
        self._starts = run_starts(terms[order])
        self._lengths = np.diff(self._starts, append=len(order))
        posting_list_ids = np.empty(len(order), np.int64)
        posting_list_ids[order] = np.repeat(np.arange(len(self._starts)), self._lengths)
        self._lists_of = np.split(posting_list_ids, np.cumsum(posting_counts)[:-1])

    def scores(self, query_doc: int) -> np.ndarray:
        """Score every document with BM25, querying by the distinct terms of ``query_doc``."""
        posting_list_ids = self._lists_of[query_doc]
        hits = concat_ranges(
            self._starts[posting_list_ids], self._lengths[posting_list_ids]
        )
        scores = np.bincount(
            self._documents[hits], self._weights[hits], len(self._lists_of)
        )
        return scores.astype(np.float64, copy=False)
