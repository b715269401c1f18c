"""Exact substring deduplication: remove passages that appear verbatim in an earlier document.

1. Each sliding window of words has an anchor: its minimizer, the n-gram with the smallest hash.
   Equal windows have equal anchors, so only anchors are counted across the corpus, about one for
   every eighteen words.
2. Each anchor shared by two or more documents is assigned to a shard. All documents are scanned,
   and each shard receives only the excerpts containing its anchors, since nothing else can match.
3. Each shard verifies which windows are duplicated, merges them into passages, and compiles those
   into an Aho-Corasick automaton that locates every occurrence by exact text matching.

A hot anchor, shared by very many documents, is salted across several shards, which then compare
window fingerprints through a shuffle. No task ever holds all occurrences of such a passage.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    isnotnull,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.batches import arrow_schema, map_slices
from tillhouse.llm.corpus import doc_id, row_hash, text_bytes
from tillhouse.llm.words import RollingHash, Words, run_starts, mix64
from tillhouse.operators.frames import materialize, materialize_with_metrics
from tillhouse.operators.joins import join_null_safe

_ROW_KEY_COLUMNS = ["doc_id", "row_hash"]
_ROW_KEY_SCHEMA = "doc_id bigint, row_hash bigint"
_ANCHOR_SPAN_SCHEMA = f"{_ROW_KEY_SCHEMA}, anchor bigint, start int, end int"
_EXCERPT_SCHEMA = f"{_ROW_KEY_SCHEMA}, shard bigint, start int, text binary"
_FINGERPRINT_SCHEMA = (
    "shard bigint, fingerprint bigint, first_id bigint, last_id bigint"
)
_OCCURRENCE_SCHEMA = f"{_ROW_KEY_SCHEMA}, start int, end int, earlier_id bigint"
_SPANS_TYPE = "array<struct<start: int, end: int, earlier_id: bigint>>"
_RESULT_SCHEMA = f"doc_id bigint, n_words bigint, n_removed bigint, text binary, removed {_SPANS_TYPE}"


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, shard_words: int = 2**15
) -> DataFrame:
    """Remove every run of ``window`` words that also appears in a document with a smaller id.

    Windows are matched against the original input, before any removal. Returns one row per input
    row: ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining words joined by spaces) and
    ``removed`` (the removed word spans, each with the id of an earlier document containing it).
    ``shard_words`` is the approximate input size per automaton and does not affect the result.

    Null or empty texts have no words, and long texts are not truncated. Rows that share an id are
    not deduplicated against each other, so repetition within a text is preserved. Rows with a null
    id are excluded from matching. Other columns are ignored, and empty input produces empty output.
    """
    rows = documents.select(doc_id(), row_hash(), text_bytes())
    routes = materialize(_assign_spans_to_shards(rows, window, shard_words))

    def build_excerpts(only_dealt: bool) -> DataFrame:
        extract = partial(_extract_excerpts, only_dealt)
        return map_slices(
            join_null_safe(rows, routes, _ROW_KEY_COLUMNS, "left"),
            extract,
            _EXCERPT_SCHEMA,
        )

    def search_shard(excerpts: pa.Table, cross_shard_windows: pa.Table) -> pa.Table:
        shard = _Shard(excerpts, window)
        return pa.Table.from_pylist(
            list(shard.locate(shard.passages(cross_shard_windows))), schema
        )

    schema = arrow_schema(_OCCURRENCE_SCHEMA)
    cross_shard_windows = _find_cross_shard_windows(
        build_excerpts(only_dealt=True), window
    )
    spans = (
        build_excerpts(only_dealt=False)
        .groupBy("shard")
        .cogroup(cross_shard_windows.groupBy("shard"))
        .applyInArrow(search_shard, _OCCURRENCE_SCHEMA)
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(
            sort_array(collect_set(struct("start", "end", "earlier_id"))).alias(
                "removed"
            )
        )
    )
    # All three joins reuse the same shuffle of the input rows.
    result = map_slices(
        join_null_safe(rows, spans, _ROW_KEY_COLUMNS, "left"),
        _remove_spans,
        _RESULT_SCHEMA,
    )
    return result.withColumn("text", col("text").cast("string"))


def _assign_spans_to_shards(
    rows: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Assign a shard to each word span with a shared anchor, and collect the spans by row.

    Rows without such spans are omitted. Anchors are partitioned by the first document containing
    them, so the spans of a long passage are shuffled as one excerpt. If a document's anchors cover
    more than ``shard_words`` words, the rows containing them are salted across dedicated shards,
    which have negative ids.
    """
    find_spans = partial(_find_anchor_spans, window)
    spans = materialize(
        map_slices(rows.filter(isnotnull("doc_id")), find_spans, _ANCHOR_SPAN_SCHEMA)
    )
    word_count = F.sum(col("end") - col("start")).alias("words")
    anchors, metrics = materialize_with_metrics(
        spans.groupBy("anchor")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            word_count,
        )
        .filter("first_id < last_id")
        .withColumn("load", F.sum("words").over(Window.partitionBy("first_id"))),
        words=zeroifnull(F.sum("words")),
    )
    salt = pmod(xxhash64(*_ROW_KEY_COLUMNS), ceil(col("load") / shard_words))
    shard = when(
        col("load") > shard_words, xxhash64("first_id", salt).bitwiseOR(-(2**63))
    )
    shard = shard.otherwise(
        pmod(xxhash64("first_id"), metrics["words"] // shard_words + 1)
    )
    route = struct(shard.alias("shard"), "start", "end")
    return (
        join_null_safe(spans, anchors, ["anchor"])
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(sort_array(collect_set(route)).alias("routes"))
    )


def _find_anchor_spans(window: int, batch: pa.RecordBatch) -> dict:
    """Find the word spans covered by consecutive windows with the same anchor."""
    words = Words(batch["text"].to_pylist())
    ngram_length = max(window // 3, 1)
    min_hashes = mix64(
        RollingHash(words).of(np.arange(len(words) - ngram_length + 1), ngram_length)
    )
    covered = 1
    ngrams_per_window = window - ngram_length + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    starts = words.window_starts(window)
    run_offsets = run_starts(min_hashes[starts], words.text_of[starts])
    first_words = starts[run_offsets]
    run_lengths = np.diff(run_offsets, append=len(starts))
    row_indices = words.text_of[first_words]
    span_starts = first_words - words.offsets[row_indices]
    return {
        **{name: batch[name].take(row_indices) for name in _ROW_KEY_COLUMNS},
        "anchor": min_hashes[first_words].view(np.int64),
        "start": span_starts,
        "end": span_starts + run_lengths + window - 1,
    }


def _merge_spans(spans: Iterator[dict]) -> list[list[int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], span["end"])
        else:
            merged.append([span["start"], span["end"]])
    return merged


def _extract_excerpts(only_dealt: bool, batch: pa.RecordBatch) -> dict:
    routed_rows = batch.filter(batch["routes"].is_valid()).to_pylist()
    columns = {name: [] for name in [*_ROW_KEY_COLUMNS, "shard", "start", "text"]}
    for key, row in {
        (row["doc_id"], row["row_hash"]): row for row in routed_rows
    }.items():
        routes = [
            route for route in row["routes"] if route["shard"] < 0 or not only_dealt
        ]
        words = row["text"].split() if routes else []
        for shard, spans in groupby(routes, itemgetter("shard")):
            for start, end in _merge_spans(spans):
                values = (*key, shard, start, b" ".join(words[start:end]))
                for column, value in zip(columns.values(), values):
                    column.append(value)
    return columns


def _find_cross_shard_windows(excerpts: DataFrame, window: int) -> DataFrame:
    """Find each shard's windows that also occur in other shards, with their min and max doc ids."""
    schema = arrow_schema(_FINGERPRINT_SCHEMA)

    def summarize_shard(excerpts: pa.Table) -> pa.Table:
        shard = _Shard(excerpts, window)
        shard_ids = np.full(len(shard.fingerprints), excerpts["shard"][0].as_py())
        return pa.table(
            [shard_ids, shard.fingerprints, shard.first_ids, shard.last_ids],
            schema=schema,
        )

    shard_windows = excerpts.groupBy("shard").applyInArrow(
        summarize_shard, _FINGERPRINT_SCHEMA
    )
    global_id_ranges = (
        shard_windows.groupBy("fingerprint")
        .agg(
            F.min("first_id").alias("first"), F.max("last_id").alias("last"), count("*")
        )
        .filter(col("count(1)") > 1)
    )
    cross_shard_windows = join_null_safe(
        shard_windows.select("shard", "fingerprint"), global_id_ranges, ["fingerprint"]
    )
    return cross_shard_windows.select("shard", "fingerprint", "first", "last")


class _Shard:
    """One shard's excerpts, with their distinct windows indexed by fingerprint."""

    def __init__(self, excerpts: pa.Table, window: int):
        self._excerpts, self._window = excerpts, window
        self._words = words = Words(excerpts["text"].to_pylist())
        self._starts = words.window_starts(window)
        hashes = RollingHash(words).of(self._starts, window).view(np.int64)
        self.fingerprints, first_indices, self._kinds = np.unique(hashes, True, True)
        self._earliest = first_indices[self._kinds]
        doc_ids = excerpts["doc_id"].to_numpy()[words.text_of[self._starts]]
        self.first_ids = doc_ids[first_indices]
        self.last_ids = doc_ids[first_indices]
        np.minimum.at(self.first_ids, self._kinds, doc_ids)
        np.maximum.at(self.last_ids, self._kinds, doc_ids)

    def passages(self, cross_shard_windows: pa.Table) -> Iterator[tuple[bytes, int]]:
        """Yield each passage shared by two or more documents, with the smallest of their ids.

        A passage is a maximal run of windows that always occur together. Every occurrence of a
        duplicated window is therefore contained in an occurrence of its full passage.
        """
        shared_indices = np.searchsorted(
            self.fingerprints, cross_shard_windows["fingerprint"].to_numpy()
        )
        self.first_ids[shared_indices] = cross_shard_windows["first"].to_numpy()
        self.last_ids[shared_indices] = cross_shard_windows["last"].to_numpy()
        first_ids = self.first_ids[self._kinds]
        first_indices = self._earliest
        is_duplicate = first_ids < self.last_ids[self._kinds]
        excerpt_indices = self._words.text_of[self._starts]
        run_offsets = run_starts(
            first_indices - np.arange(len(first_indices)),
            excerpt_indices,
            first_ids,
            is_duplicate,
        )
        run_ends = np.append(run_offsets[1:], len(first_indices)) - 1
        for start, end in pairwise(
            np.union1d(first_indices[run_offsets], first_indices[run_ends] + 1)
        ):
            if first_indices[start] == start and is_duplicate[start]:
                first_word = self._starts[start]
                last_word = self._starts[end - 1] + self._window - 1
                text = self._words.data[
                    self._words.starts[first_word] : self._words.ends[last_word]
                ]
                yield text.tobytes(), int(first_ids[start])

    def locate(self, passages: Iterator[tuple[bytes, int]]) -> Iterator[dict]:
        """Scan the excerpts with Aho-Corasick and yield passage occurrences in later documents."""
        automaton = ahocorasick.Automaton()
        for text, first_id in passages:
            automaton.add_word(
                f" {text.decode('latin-1')} ", (text.count(b" ") + 1, first_id)
            )
        automaton.make_automaton()
        for excerpt in self._excerpts.to_pylist() if len(automaton) else []:
            text = f" {excerpt['text'].decode('latin-1')} "
            prev_position = 0
            end = excerpt["start"]
            for position, (length, first_id) in automaton.iter(text):
                end = end + text.count(" ", prev_position, position)
                prev_position = position
                if first_id < excerpt["doc_id"]:
                    yield excerpt | {
                        "start": end - length,
                        "end": end,
                        "earlier_id": first_id,
                    }


def _remove_spans(batch: pa.RecordBatch) -> dict:
    removed = [spans or [] for spans in batch["removed"].to_pylist()]
    columns = {"doc_id": batch["doc_id"], "n_words": [], "n_removed": [], "text": []}
    for text, spans in zip(batch["text"].to_pylist(), removed):
        words, merged_spans = text.split(), _merge_spans(spans)
        columns["n_words"].append(len(words))
        columns["n_removed"].append(sum(end - start for start, end in merged_spans))
        for start, end in reversed(merged_spans):
            del words[start:end]
        columns["text"].append(b" ".join(words))
    return columns | {"removed": removed}
