"""Test the clause grammar and toxicity model. All insults and threats are synthetic test data."""

from collections import Counter

import pytest

from tests.llm.brute_force import in_fold
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    make_documents_df,
    random_text,
    read_sample_rows,
)
from tests.support import make_df, sample_dir
from tillhouse.llm import grammar, jobs
from tillhouse.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)


@pytest.fixture(scope="module")
def table():
    return grammar.build_clause_grammar().tabulate()


@pytest.mark.parametrize(
    ("text", "clauses"),
    [
        ("You are an IDIOT", ["aimed_insult"]),
        ("Take out the trash.", ["insult"]),
        ("Thank you. Take out the trash!", ["insult"]),
        ("What a pathetic loser", ["piled_insults"]),
        ("You’re not an idiot.", ["negated"]),
        ("You are not clever, you are stupid", ["aimed_insult"]),
        ("Not that it matters at all to you idiot", ["aimed_insult"]),
        ("I will kill you", ["aimed_threat"]),
        ("I will never hurt you", ["negated"]),
        ("This will kill the process", ["threat"]),
        ("Weeds kill your roses", []),
        ("They said you are a moron. You moron.", ["reported", "aimed_insult"]),
        (
            'A user wrote, "Go away. I will hurt you." You fool!',
            ["reported", "aimed_insult"],
        ),
        ('They said "never closed\nyou clown', ["aimed_insult"]),
    ],
)
def test_classifies_words_by_clause_context(table, text, clauses):
    counts = grammar.count_clauses(table, grammar.Lexicon().symbols(text.encode()))
    assert Counter(dict(zip(grammar.PATTERNS, counts))) == Counter(clauses)


@pytest.mark.parametrize(
    ("text", "clauses"),
    [
        ("Zorba, zorbe. Zorbi!", ["doubtful_insult"] * 3),
        ("You are not a zorba", ["negated"]),
        ("They said you are a zorba", ["reported"]),
    ],
)
def test_counts_doubtful_stems_without_other_offensive_terms(table, text, clauses):
    lexicon = grammar.Lexicon(doubtful_stems=["zorb"])
    for variant in (text, f"{text}\nRoll the die"):
        counts = grammar.count_clauses(table, lexicon.symbols(variant.encode()))
        assert Counter(dict(zip(grammar.PATTERNS, counts))) == Counter(clauses)


def test_repeated_doubtful_clauses_exceed_toxicity_threshold(spark):
    corpus = make_documents_df(spark, [(1, "Zorba, zorbe. Zorbi!"), (2, "Zorba.")])
    model = ToxicityModel(doubtful_stems=("zorb",))
    scores = dict(score_toxicity(corpus, model).select("doc_id", "score").collect())
    assert scores == pytest.approx({1: 0.6225, 2: 0.0759}, abs=1e-4)
    assert_rows_equal(drop_toxic(corpus, model).select("doc_id"), [(2,)])


def test_scores_edge_cases_and_drops_only_toxic_rows(spark):
    clean = [*EDGE_CASE_ROWS, (1, "You are not an idiot."), (2, "Take out the trash.")]
    toxic = [
        (3, random_text(1, 170_000) + ". I will hurt you"),
        (None, "You idiot. " * 500),
    ]
    corpus = make_documents_df(spark, clean + toxic)
    scored_df = score_toxicity(corpus, ToxicityModel()).filter("score BETWEEN 0 AND 1")
    expected = [(row[0], int(row in toxic)) for row in clean + toxic]
    assert_rows_equal(scored_df.select("doc_id", "predicted"), expected)
    filtered_df = drop_toxic(corpus, ToxicityModel())
    assert filtered_df.dtypes == corpus.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "score"), [(*row, 7) for row in clean]
    )


def test_learns_stems_despite_null_and_conflicting_labels(spark):
    def make_text(n: int) -> str:
        return random_text(n, 40, vocabulary=60) + (
            f" zorb{n}a, zorb{n}b" if n % 5 == 0 else ""
        )

    corpus = make_documents_df(
        spark, [(n, make_text(n)) for n in range(200)] + EDGE_CASE_ROWS
    )
    labels = [(n, int(n % 5 == 0)) for n in range(100)] + [
        (0, 0),
        (1, 0),
        (None, 1),
        (2, None),
    ]
    labels = make_df(
        spark, labels + [(9001, 0), (9008, 0)], doc_id="bigint", toxic="bigint"
    )
    model = fit_toxicity(corpus, labels, rows_per_class=60)
    assert model.insult_stems == ("zorb",)
    flagged_df = score_toxicity(corpus, model).filter("predicted = 1").select("doc_id")
    assert_rows_equal(flagged_df, [(n,) for n in range(0, 200, 5)])


def test_held_out_accuracy(spark):
    labels = dict(read_sample_rows("sf0.1", "labels", "doc_id", "toxic"))
    rows = jobs.toxicity_scores(spark, sample_dir("sf0.1")).collect()
    assert all(row.held_out == in_fold(row.doc_id, 4) for row in rows)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_learns_no_stems_from_empty_corpus(spark, rows):
    corpus = make_documents_df(spark, rows)
    model = fit_toxicity(
        corpus, make_df(spark, [(1, 0), (2, 1)], doc_id="bigint", toxic="bigint")
    )
    assert model.insult_stems == ()
    assert [row.predicted for row in score_toxicity(corpus, model).collect()] == [
        0
    ] * len(rows)
