"""Score toxicity from weighted clause patterns, with the lexicon and weights learned from labels.

Each grammar transition that completes a toxic clause carries that pattern's weight. A text's log
odds of being toxic are the sum of the weights along its path, a length term and a bias.
"""

from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    exp,
    greatest,
    lit,
    log,
    struct,
    xxhash64,
)

from tillhouse.llm import grammar
from tillhouse.llm.batches import map_slices, apply_text_metrics_udf
from tillhouse.llm.corpus import doc_id, text_bytes, with_struct_fields
from tillhouse.llm.words import run_starts
from tillhouse.operators.frames import materialize, spread

# Minimum lift (document frequency in toxic vs. clean texts) for insult stems and doubtful stems.
_LIFT_THRESHOLDS = (25, 5)
_MIN_DOCUMENTS = 2
_MIN_USES = 4
_MAX_STEM_CHARS = 32
_STEMS_PER_DOCUMENT = 2
_TYPICAL_TOKEN_COUNT = 300
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class ToxicityModel:
    """Model weights and stems extending the built-in lexicon. The defaults need no training."""

    insult_stems: tuple[str, ...] = ()
    doubtful_stems: tuple[str, ...] = ()
    clause_weights: tuple[float, ...] = tuple(grammar.PATTERNS.values())
    length_weight: float = 0.0
    bias: float = -4.0

    def parse(self) -> Column:
        """Parse ``text`` into a struct of ``clauses`` (a count per pattern) and ``n_tokens``."""
        transitions = grammar.build_clause_grammar().tabulate()
        lexicon = grammar.Lexicon(self.insult_stems, self.doubtful_stems)

        def parse_batch(texts: list[bytes]) -> dict:
            sequences = [lexicon.symbols(text) for text in texts]
            clauses = [
                tuple(grammar.count_clauses(transitions, symbols))
                for symbols in sequences
            ]
            return {
                "clauses": clauses,
                "n_tokens": [len(symbols) for symbols in sequences],
            }

        fields = ", ".join(f"{name}: int" for name in grammar.PATTERNS)
        return apply_text_metrics_udf(
            parse_batch, f"clauses struct<{fields}>, n_tokens bigint"
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``clauses`` (a count per pattern), ``n_tokens``, ``score`` (0 to 1) and ``predicted``.

    Scoring reads only the text, in full, and needs no shuffle. Null or empty text scores the same
    as any short text with no matching clause. Duplicate rows are each scored, and a score equal to
    the threshold counts as toxic. Empty input returns an empty DataFrame. Other columns are
    preserved unless an output column has the same name.
    """
    weights = [*model.clause_weights, model.length_weight, model.bias]
    log_odds = sum(
        weight * feature for weight, feature in zip(weights, _feature_columns())
    )
    return (
        with_struct_fields(documents, model.parse(), ["clauses", "n_tokens"])
        .withColumn("score", 1 / (1 + exp(-log_odds)))
        .withColumn("predicted", (col("score") >= threshold).cast("int"))
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score below the threshold, with their columns unchanged."""
    wrapped = documents.select(struct("*").alias("row"), "text")
    return (
        score_toxicity(wrapped, model, threshold)
        .filter("predicted = 0")
        .select("row.*")
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 10_000,
    max_stems: int = 50_000,
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``toxic``), learning the stems and then the weights.

    Up to ``rows_per_class`` ids per class are sampled by hash and reweighted to the original class
    sizes. At most ``max_stems`` stems are considered. Labels containing nulls are ignored, and an
    id with conflicting labels counts as toxic. Documents are deduplicated by id, keeping the text
    that sorts first. Returns the default model if either class has no examples.
    """
    examples, class_sizes = _sample_by_class(documents, labels, rows_per_class)
    sample_sizes = dict(examples.groupBy("toxic").count().collect())
    if len(sample_sizes) < 2:
        return ToxicityModel()
    model = ToxicityModel(*_learn_stems(examples, sample_sizes, max_stems))
    parsed = with_struct_fields(examples, model.parse(), ["clauses", "n_tokens"])
    rows = np.array(
        sorted(parsed.select("toxic", *_feature_columns()).collect()), float
    )
    row_weights = np.where(
        rows[:, 0], *(class_sizes[c] / sample_sizes[c] for c in (True, False))
    )
    prior = np.array([*model.clause_weights, model.length_weight, model.bias])
    *clauses, length, bias = _fit_weights(
        rows[:, 1:], rows[:, 0], row_weights / row_weights.mean(), prior
    )
    return replace(
        model, clause_weights=tuple(clauses), length_weight=length, bias=bias
    )


def _feature_columns() -> list[Column]:
    """Return the model features: clause counts, log excess length and the intercept.

    Excess length is included because long texts have more spurious matches than typical ones.
    """
    excess_length = log(greatest(col("n_tokens") / _TYPICAL_TOKEN_COUNT, lit(1.0)))
    return [*(col("clauses")[name] for name in grammar.PATTERNS), excess_length, lit(1)]


def _sample_by_class(
    documents: DataFrame, labels: DataFrame, rows: int
) -> tuple[DataFrame, dict]:
    """Return a materialized stratified sample (``text``, ``toxic``) and the total ids per class."""
    unique_labels = (
        labels.select(doc_id(), (col("toxic").cast("int") != 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    toxic_sample, clean_sample = (
        unique_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(rows)
        for label in (True, False)
    )
    examples = (
        documents.select(doc_id(), text_bytes())
        .join(broadcast(toxic_sample.union(clean_sample)), "doc_id")
        .transform(spread, "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    return materialize(examples.drop("doc_id")), dict(
        unique_labels.groupBy("toxic").count().collect()
    )


def _count_stems(rows: pa.RecordBatch) -> dict:
    """Count each stem's toxic and clean documents, and its distinct words in the toxic ones."""
    words = [grammar.unclassified_words(text) for text in rows["text"].to_pylist()]
    encoded_words = pa.array(
        list(chain.from_iterable(words)), pa.string()
    ).dictionary_encode()
    stems = chain.from_iterable(
        map(grammar.stems_of, encoded_words.dictionary.to_pylist())
    )
    stems = pa.array(list(stems), pa.string()).dictionary_encode()
    word_to_stems = (
        stems.indices.to_numpy().astype(np.int64).reshape(-1, len(grammar.stems_of("")))
    )
    stem_ids = word_to_stems[encoded_words.indices.to_numpy()]
    doc_indices = np.repeat(
        np.arange(len(rows)), [len(doc_words) for doc_words in words]
    )
    # A short word yields the same stem several times, so deduplicate to count it once.
    keys = np.sort(
        (stem_ids * len(rows) + doc_indices[:, None])[
            np.diff(stem_ids, prepend=-1) != 0
        ]
    )
    is_toxic = rows["toxic"].to_numpy(zero_copy_only=False)
    unique_keys = keys[run_starts(keys)]

    def count(pair_keys: np.ndarray, doc_mask: np.ndarray) -> np.ndarray:
        stem_id, doc_index = np.divmod(pair_keys, len(rows))
        return np.bincount(
            stem_id[doc_mask[doc_index]], minlength=len(stems.dictionary)
        )

    doc_counts = {
        "toxic": count(unique_keys, is_toxic),
        "clean": count(unique_keys, ~is_toxic),
    }
    return {"stem": stems.dictionary, **doc_counts, "uses": count(keys, is_toxic)}


def _learn_stems(
    examples: DataFrame, sample_sizes: dict, max_stems: int
) -> list[tuple[str, ...]]:
    """For each lift threshold, select stems that meet it and are top-ranked in some toxic document.

    The ranking condition excludes neutral words that appear in a heavily duplicated toxic text.
    """
    lift = (
        col("toxic") / sample_sizes[True] / ((col("clean") + 0.5) / sample_sizes[False])
    )
    candidates = (
        map_slices(
            examples,
            _count_stems,
            "stem string, toxic bigint, clean bigint, uses bigint",
        )
        .groupBy("stem")
        .agg(*(F.sum(name).alias(name) for name in ("toxic", "clean", "uses")))
        .filter((col("toxic") >= _MIN_DOCUMENTS) & (col("uses") >= _MIN_USES))
        .filter((lift >= min(_LIFT_THRESHOLDS)) & (F.length("stem") <= _MAX_STEM_CHARS))
        .orderBy(desc(col("uses") * log(lift)), desc(F.length("stem")), "stem")
        .select("stem", lift)
        .take(max_stems)
    )
    rankings = [
        {
            stem: rank
            for rank, (stem, stem_lift) in enumerate(candidates)
            if stem_lift >= min_lift
        }
        for min_lift in _LIFT_THRESHOLDS
    ]
    builtin_insults = set(grammar.WORD_CLASSES[grammar.Symbol.INSULT].split())

    def select_top_stems(rows: pa.RecordBatch) -> dict:
        selected = set()
        for text in rows["text"].to_pylist():
            if not builtin_insults.isdisjoint(grammar.tokenize(text)):
                continue
            stems = [
                grammar.stems_of(word) for word in grammar.unclassified_words(text)
            ]
            for tier, ranks in enumerate(rankings):
                matches = filter(
                    None, (ranks.keys() & word_stems for word_stems in stems)
                )
                ranked = sorted(
                    {min(matched, key=ranks.get) for matched in matches}, key=ranks.get
                )
                selected.update((tier, stem) for stem in ranked[:_STEMS_PER_DOCUMENT])
        return {
            "tier": [tier for tier, _ in selected],
            "stem": [stem for _, stem in selected],
        }

    selected = map_slices(
        examples.filter("toxic"), select_top_stems, "tier int, stem string"
    )
    selected = sorted(selected.distinct().collect())
    return [
        tuple(row.stem for row in selected if row.tier == tier)
        for tier in range(len(_LIFT_THRESHOLDS))
    ]


def _fit_weights(
    features: np.ndarray, labels: np.ndarray, row_weights: np.ndarray, prior: np.ndarray
) -> list[float]:
    """Fit a weighted logistic regression using Newton's method.

    A unit-variance Gaussian prior with mean ``prior`` lets unseen patterns keep their weights.
    """

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_loss = row_weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return log_loss + np.square(weights - prior).sum() / 2

    weights = prior
    for _ in range(_NEWTON_STEPS):
        scores = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (row_weights * (scores - labels)) + weights - prior
        hessian = (
            features.T * row_weights * scores * (1 - scores)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            (weights - step / 2**halvings for halvings in range(12)), key=loss
        )
    return weights.tolist()
