"""Test lattice likelihoods against an exhaustive enumeration of segmentations."""

import math
from collections.abc import Iterator

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support import sample_dir
from tillhouse.llm import jobs
from tillhouse.llm.corpus import in_fold, read_table
from tillhouse.llm.lattice import Lattice, PieceModel
from tillhouse.llm.likelihood import score_likelihood

MODEL = PieceModel.from_scores(
    {
        b"a": -1,
        b" a": -2,
        b"ab": -2,
        b"ba": -3,
        b"aba": -4,
        b" w": -1,
        b"b a": -1,
        b"\xc3\xa9": -9,
    }
)
PIECE_IDS = {piece: piece_id for piece_id, piece in enumerate(MODEL.pieces)}


def segmentations(text: bytes) -> Iterator[list[int]]:
    if not text:
        yield []
    for length in range(1, len(text) + 1):
        if text[:length] in PIECE_IDS:
            yield from (
                [PIECE_IDS[text[:length]], *rest]
                for rest in segmentations(text[length:])
            )


def forward(word: str) -> float:
    text, log_probs = f" {word}".encode(), [0.0]
    for end in range(1, len(text) + 1):
        starts = [
            start
            for start in range(max(end - 3, 0), end)
            if text[start:end] in PIECE_IDS
        ]
        scores = [
            log_probs[start] + MODEL.scores[PIECE_IDS[text[start:end]]]
            for start in starts
        ]
        log_probs.append(
            max(scores)
            + math.log(sum(math.exp(score - max(scores)) for score in scores))
        )
    return log_probs[-1]


def test_lattice_sums_over_all_segmentations():
    words = [b"a", b"ababab", "aé😀".encode(), b"\xff\x00b"]
    frequencies = np.array([3, 1, 2, 5])
    lattice = Lattice(words, MODEL)
    expected_counts = np.zeros(len(MODEL.scores))
    for word, frequency, actual in zip(words, frequencies, lattice.log_likelihoods()):
        paths = list(segmentations(b" " + word))
        path_probs = np.exp([MODEL.scores[path].sum() for path in paths])
        assert actual == pytest.approx(math.log(path_probs.sum()))
        for path, prob in zip(paths, path_probs):
            np.add.at(expected_counts, path, frequency * prob / path_probs.sum())
    assert lattice.expected_counts(frequencies) == pytest.approx(expected_counts)
    for model in (MODEL, MODEL.updated(expected_counts, prior_count=1)):
        assert np.exp(model.scores).sum() == pytest.approx(1)


def test_edge_case_scores_match_reference_with_partial_vocabulary_broadcast(
    spread_spark,
):
    rows = [
        (n, random_text(n, 400, vocabulary=3 + n**2) + " aBa") for n in range(40)
    ] + EDGE_CASE_ROWS
    docs_df = make_documents_df(spread_spark, rows)
    scored = score_likelihood(
        docs_df, in_fold(7, 2), MODEL, 0, max_frequent_words=2000
    ).collect()
    eos_score = MODEL.scores[-1]
    expected = [
        (
            *baseline,
            (sum(map(forward, brute_force.split_lowercase_words(text))) + eos_score)
            / math.log(10),
        )
        for baseline, (_, text) in zip(brute_force.unigram_baseline(rows), rows)
    ]
    ordered = (
        sorted(side, key=lambda row: (str(row[0]), row[-1]))
        for side in (scored, expected)
    )
    for actual_row, expected_row in zip(*ordered, strict=True):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5:] == pytest.approx(expected_row[5:], rel=1e-9)


def test_adaptation_improves_held_out_likelihood(spark):
    docs_df = read_table(spark, sample_dir("sf0.001"), "documents")
    unadapted_df = score_likelihood(docs_df, in_fold(7, 2), adaptation_passes=0)
    adapted_df = jobs.document_likelihood(spark, sample_dir("sf0.001"))
    before, after = (
        df.filter("held_out").agg(F.sum("score")).first()[0]
        for df in (unadapted_df, adapted_df)
    )
    assert 0.8 * before < after < 0


def test_held_out_text_does_not_leak_into_training(spark):
    def score_training_doc(held_out_text: str) -> tuple:
        docs_df = make_documents_df(spark, [(1, "aba ab"), (2, held_out_text)])
        return tuple(
            score_likelihood(docs_df, col("doc_id") == 2, MODEL)
            .filter("doc_id = 1")
            .first()
        )

    assert score_training_doc("ba ba ba") == pytest.approx(score_training_doc("aba"))


@pytest.mark.parametrize("rows", [[], [(1, "a b")]])
def test_empty_training_set_yields_no_known_tokens(spark, rows):
    scored_df = score_likelihood(make_documents_df(spark, rows), lit(True), MODEL).drop(
        "score"
    )
    assert scored_df.collect() == [(1, True, 3, 0, 0, 0.0)] * len(rows)
