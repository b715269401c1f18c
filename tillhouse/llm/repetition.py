"""Quality filters based on the fraction of a text covered by duplicate n-grams and lines."""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from tillhouse.llm.batches import apply_text_metrics_udf
from tillhouse.llm.corpus import with_struct_fields
from tillhouse.llm.words import RollingHash, Words, lengths_to_offsets, mix64

# Maximum fraction of word characters in duplicate n-grams, keyed by n. For n >= 5 these are the
# thresholds from Rae et al. (2021), doubled because first occurrences are also counted here.
NGRAM_LIMITS = {
    2: 0.60,
    3: 0.45,
    4: 0.35,
    5: 0.30,
    6: 0.28,
    7: 0.26,
    8: 0.24,
    9: 0.22,
    10: 0.20,
}
SYMBOLS = b"#*$%&|<>"

_BASE_NGRAM = 3
_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "dup_line_chars",
    "n_repeat_words",
]


def score_repetition(
    documents: DataFrame,
    ngram_limits: Mapping[int, float] = NGRAM_LIMITS,
    max_dup_lines: float = 0.30,
    max_dup_line_chars: float = 0.20,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add repetition metrics and quality flags for the ``text`` column, without a shuffle.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``.
    * ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line) and
      ``dup_line_chars`` (word characters in those duplicates).
    * ``dup_<n>gram_chars``: word characters in n-grams that occur more than once in the text,
      including first occurrences and counting overlaps once. ``n_repeat_words`` counts the words
      in such n-grams for n=3.
    * ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` percent
      repeated words.
    * ``exceeded``: the names of the metrics above their threshold; ``kept``: all rules passed.

    A null text is treated as empty: its metrics are zero and it fails the length check. Long texts
    are not truncated. Duplicate rows are each scored, and empty input produces empty output. Other
    columns pass through, including nulls, unless overwritten by a new column of the same name.
    """
    lengths = sorted({_BASE_NGRAM, *ngram_limits})
    metric_names = _COUNT_COLUMNS + [f"dup_{length}gram_chars" for length in lengths]
    ddl = ", ".join(f"{name} bigint" for name in metric_names)
    with_metrics = with_struct_fields(
        documents,
        apply_text_metrics_udf(partial(_compute_metrics, lengths), ddl),
        metric_names,
    )

    limits = {
        "n_dup_lines": max_dup_lines * col("n_lines"),
        "dup_line_chars": max_dup_line_chars * col("word_chars"),
        **{
            f"dup_{n}gram_chars": fraction * col("word_chars")
            for n, fraction in ngram_limits.items()
        },
    }
    exceeded = [when(col(name) > limit, name) for name, limit in limits.items()]
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return (
        with_metrics.withColumn(
            "base_failed", (col("n_words") < min_words) | too_repetitive
        )
        .withColumn("exceeded", array_compact(array(*exceeded)))
        .withColumn("kept", ~col("base_failed") & (size("exceeded") == 0))
    )


def _compute_metrics(lengths: Sequence[int], texts: list[bytes]) -> dict:
    words = Words(texts)
    code_point_offsets = lengths_to_offsets((words.data & 0xC0) != 0x80)
    word_chars = code_point_offsets[words.ends] - code_point_offsets[words.starts]
    n_lines, n_dup_lines, dup_line_chars = zip(*map(_line_counts, texts))
    metrics = {
        "n_words": words.counts,
        "word_chars": words.sum_by_text(word_chars),
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "dup_line_chars": dup_line_chars,
    }
    rolling_hash = RollingHash(words)
    starts = np.arange(len(words))
    for length in lengths:
        # An n-gram can only repeat if its prefix does, so each length checks fewer positions.
        starts = starts[starts + length <= words.offsets[words.text_of[starts] + 1]]
        text_salts = mix64(words.text_of[starts].astype(np.uint64))
        starts = starts[_duplicate_mask(rolling_hash.of(starts, length) ^ text_salts)]
        covered = np.zeros(len(words), bool)
        for offset in range(length):
            covered[starts + offset] = True
        metrics[f"dup_{length}gram_chars"] = words.sum_by_text(word_chars * covered)
        if length == _BASE_NGRAM:
            metrics["n_repeat_words"] = words.sum_by_text(covered)
    return metrics


def _duplicate_mask(hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    pair_starts = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[order[pair_starts]] = is_duplicate[order[pair_starts + 1]] = True
    return is_duplicate


def _line_counts(text: bytes) -> tuple[int, int, int]:
    """Count non-blank lines, duplicates of earlier lines, and word characters in the duplicates."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    seen, dup_line_chars = set(), 0
    for line in lines:
        if line in seen:
            dup_line_chars += len(b"".join(line.split()).decode(errors="replace"))
        seen.add(line)
    return len(lines), len(lines) - len(seen), dup_line_chars
