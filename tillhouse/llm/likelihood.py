"""Score documents by subword lattice likelihood, alongside a word unigram baseline.

Spark counts the words in the corpus, computes the lattice of each distinct word once, and sums the
results per document. Frequent words would be skewed join keys, but are few enough to broadcast.
The remaining words are joined.
"""

from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from tillhouse.llm.batches import broadcast_with_code, map_slices
from tillhouse.llm.corpus import doc_id, text_bytes
from tillhouse.llm.lattice import Lattice, PieceModel
from tillhouse.llm.tokenizing import vocabulary_path
from tillhouse.llm.words import Words, lengths_to_offsets
from tillhouse.operators.frames import materialize, materialize_with_metrics, spread
from tillhouse.operators.joins import join_null_safe

_SUM_COLUMNS = ["n_known", "base_score", "score"]
_TEXT_BYTES_AT_ONCE = 2**22
_WORD_BYTES_AT_ONCE = 2**19
_MAX_FREQUENT_WORD_BYTES = 24


def score_likelihood(
    documents: DataFrame,
    held_out: Column,
    model: PieceModel | None = None,
    adaptation_passes: int = 1,
    prior_count: float = 10_000,
    max_frequent_words: int = 2**20,
) -> DataFrame:
    """Score every row's ``text``, training on the rows for which ``held_out`` is not true.

    Texts are lowercased (A-Z only) and tokenized into words plus one end token. ``model`` defaults
    to the pieces and scores of ``piece_bpe_32k.model``. Its pieces are fixed. Each adaptation pass
    re-estimates their scores from the training words, using the initial scores as a prior with
    ``prior_count`` pseudocounts. With zero passes, the initial scores are used unchanged.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under add-one word unigrams) and ``score``
    (log10 probability summed over all segmentations). ``max_frequent_words`` limits the broadcast
    size and does not affect the result.

    Null or empty texts contain only the end token, and long texts are not truncated. Every row is
    counted and scored separately, including duplicates and rows with a null id. Without training
    rows the base score is 0. Other columns are ignored, and empty input produces empty output.
    """
    rows = documents.select(
        doc_id(), held_out.eqNullSafe(True).alias("held_out"), text_bytes()
    )
    vocabulary, totals = _count_words(rows)
    prior = model or PieceModel.from_sentencepiece(
        vocabulary_path("piece_bpe_32k.model")
    )
    model = prior
    for _ in range(adaptation_passes):
        counts = _expected_counts(vocabulary, model)
        counts[-1] = totals["ends"]
        model = prior.updated(counts, prior_count)

    normalizer = totals["trained"] + totals["distinct"] + 1
    word_scores = materialize(_score_words(vocabulary, model, normalizer))
    sums = _sum_by_document(rows, word_scores, totals["all"] / max_frequent_words)
    end_stats = {
        "n_known": int(totals["ends"] > 0),
        "base_score": log((totals["ends"] + 1) / normalizer, 10),
        "score": float(model.scores[-1]) / log(10),
    }
    return sums.withColumns(
        {name: col(name) + end_stats[name] for name in _SUM_COLUMNS}
    ).select(
        "doc_id",
        "held_out",
        (col("n_words") + 1).alias("n_tokens"),
        col("n_known").cast("bigint"),
        lit(totals["trained"]).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def _count_words(rows: DataFrame) -> tuple[DataFrame, dict]:
    """Return ``trained`` and ``all`` counts per distinct word (``text``), plus corpus totals."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"].to_pylist(), lower_case=True)
        is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
        # The end token is counted as the empty word, which no text can contain.
        end_tokens = pa.array([b""] * len(batch), pa.large_binary())
        tokens = pa.concat_arrays([words.to_arrow(), end_tokens]).dictionary_encode()
        ids = tokens.indices.to_numpy()
        vocab_size = len(tokens.dictionary)
        train_ids = ids[np.concatenate([is_train[words.text_of], is_train])]
        counts = {
            "trained": np.bincount(train_ids, minlength=vocab_size),
            "all": np.bincount(ids),
        }
        return {"text": tokens.dictionary, **counts}

    ddl = "text binary, trained bigint, all bigint"
    vocabulary, totals = materialize_with_metrics(
        map_slices(rows.drop("doc_id"), count_batch, ddl, _TEXT_BYTES_AT_ONCE)
        .groupBy("text")
        .agg(F.sum("trained").alias("trained"), F.sum("all").alias("all")),
        trained=zeroifnull(F.sum("trained")),
        all=zeroifnull(F.sum("all")),
        distinct=count_if(col("trained") > 0),
        ends=zeroifnull(F.sum(when(length("text") == 0, col("trained")))),
    )
    return spread(vocabulary.filter(length("text") > 0), "text"), totals


def _expected_counts(vocabulary: DataFrame, model: PieceModel) -> np.ndarray:
    """Run one forward-backward pass over the training words, collecting one row per piece."""
    broadcast_model = broadcast_with_code(vocabulary.sparkSession, model)

    def count_batch(batch: pa.RecordBatch) -> dict:
        lattice = Lattice(batch["text"].to_pylist(), broadcast_model.value)
        piece_counts = lattice.expected_counts(batch["trained"].to_numpy())
        return {
            "piece": np.flatnonzero(piece_counts),
            "uses": piece_counts[piece_counts != 0],
        }

    train_vocab = vocabulary.filter("trained > 0")
    partial = map_slices(
        train_vocab, count_batch, "piece bigint, uses double", _WORD_BYTES_AT_ONCE
    )
    totals = partial.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(len(model.scores))
    counts[totals["piece"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _score_words(
    vocabulary: DataFrame, model: PieceModel, normalizer: int
) -> DataFrame:
    broadcast_model = broadcast_with_code(vocabulary.sparkSession, model)

    def score_batch(batch: pa.RecordBatch) -> dict:
        lattice = Lattice(batch["text"].to_pylist(), broadcast_model.value)
        counts = {name: batch[name] for name in ("trained", "all")}
        return {
            "word": batch["text"],
            **counts,
            "score": lattice.log_likelihoods() / log(10),
        }

    ddl = "word binary, trained bigint, all bigint, score double"
    return map_slices(vocabulary, score_batch, ddl, _WORD_BYTES_AT_ONCE).select(
        "word",
        "all",
        (col("trained") > 0).cast("double").alias("n_known"),
        log10((col("trained") + 1) / normalizer).alias("base_score"),
        "score",
    )


def _sum_by_document(
    rows: DataFrame, word_scores: DataFrame, min_frequency: float
) -> DataFrame:
    """Sum word scores per row, broadcasting frequent words and joining the rest.

    The broadcast is bounded because at most n words can each make up 1/n of the corpus.
    """
    is_frequent = (col("all") >= min_frequency) & (
        length("word") <= _MAX_FREQUENT_WORD_BYTES
    )
    lookup = rows.sparkSession.sparkContext.broadcast(
        word_scores.filter(is_frequent).drop("all").toArrow().combine_chunks()
    )

    def sum_frequent_words(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"].to_pylist(), lower_case=True)
        tokens = words.to_arrow().cast(pa.binary())
        word_indices = (
            pc.index_in(tokens, lookup.value["word"]).fill_null(-1).to_numpy()
        )
        is_rare = word_indices < 0
        row_indices, word_indices = words.text_of[~is_rare], word_indices[~is_rare]
        sums = {
            name: np.bincount(
                row_indices, lookup.value[name].to_numpy()[word_indices], len(batch)
            )
            for name in _SUM_COLUMNS
        }
        rare_words = pa.ListArray.from_arrays(
            lengths_to_offsets(is_rare)[words.offsets], tokens.filter(is_rare)
        )
        passthrough = {name: batch[name] for name in ("doc_id", "held_out")}
        return {
            **passthrough,
            "n_words": words.counts,
            **sums,
            "rare_words": rare_words,
        }

    ddl = (
        "doc_id bigint, held_out boolean, n_words bigint, "
        "n_known double, base_score double, score double, rare_words array<binary>"
    )
    partial_sums = map_slices(rows, sum_frequent_words, ddl, _TEXT_BYTES_AT_ONCE)
    partial_sums = materialize(
        partial_sums.withColumn("row", monotonically_increasing_id())
    )
    rare_words = partial_sums.select("row", explode("rare_words").alias("word"))
    rare_sums = (
        join_null_safe(rare_words, word_scores.filter(~is_frequent), ["word"])
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS))
    )
    sums = {name: col(name) + zeroifnull(f"rare_{name}") for name in _SUM_COLUMNS}
    return partial_sums.join(rare_sums, "row", "left").withColumns(sums)
