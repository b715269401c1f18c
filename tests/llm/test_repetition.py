"""Test repetition metrics against brute-force n-gram counts."""

from tests.llm.brute_force import repeated_word_positions, split_words
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    make_documents_df,
    random_text,
    read_sample_rows,
)
from tests.support import plan_of, sample_dir
from tillhouse.llm import jobs
from tillhouse.llm.repetition import NGRAM_LIMITS, score_repetition

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "dup_line_chars",
    "n_repeat_words",
]


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    return (
        len(words),
        len("".join(words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(duplicate_lines),
        len("".join(split_words(" ".join(duplicate_lines)))),
        len(repeated_word_positions(words, 3)),
        *(
            sum(len(words[i]) for i in repeated_word_positions(words, n))
            for n in NGRAM_LIMITS
        ),
    )


def test_metrics_match_brute_force(spark):
    rows = [
        (n, random_text(n, n, vocabulary=2 + n % 5, stem="é" * (n % 20)))
        for n in range(150)
    ]
    rows += [
        (200, "a #b\n\n \n \na #b\na #b\r\na  #b\n<é>\n<é>"),
        (201, "a b c"),
        (202, "a b c"),
    ]
    rows += EDGE_CASE_ROWS
    scored_df = score_repetition(make_documents_df(spark, rows))
    metrics_df = scored_df.select(
        "doc_id", "size", *COUNT_COLUMNS, *(f"dup_{n}gram_chars" for n in NGRAM_LIMITS)
    )
    assert_rows_equal(
        metrics_df,
        [(doc_id, 7, *compute_expected_metrics(text)) for doc_id, text in rows],
    )


def test_quality_flags_at_threshold_boundaries(spark):
    phrase = random_text("phrase", 25)
    line = "home | about\n"
    cases = {
        None: (True, False),
        random_text(1, 49): (True, False),
        random_text(1, 50): (False, True),
        f"{phrase} {random_text(1, 49)} {phrase}": (True, False),
        f"{phrase} {random_text(1, 50)} {phrase}": (False, False),
        f"{phrase} {random_text(1, 300)} {phrase}": (False, True),
        "".join(f"{line}{random_text(n, 30)}\n" for n in range(6)): (False, False),
    }
    scored_df = score_repetition(make_documents_df(spark, list(enumerate(cases))))
    expected = [(n, *flags) for n, flags in enumerate(cases.values())]
    assert_rows_equal(scored_df.select("doc_id", "base_failed", "kept"), expected)


def test_job_keeps_high_quality_documents_in_single_pass(spark):
    result_df = jobs.repetition_quality(spark, sample_dir("sf0.01"))
    high_quality_ids = {
        n
        for n, quality in read_sample_rows("sf0.01", "labels", "doc_id", "quality")
        if quality
    }
    kept_flags = [
        row.kept
        for row in result_df.collect()
        if row.doc_id in high_quality_ids and not row.base_failed
    ]
    assert sum(kept_flags) >= 0.99 * len(kept_flags) > 0
    assert (
        "Exchange" not in plan_of(result_df)
        and plan_of(result_df).count("measure(") == 1
    )


def test_empty_input_returns_no_scores(spark):
    assert score_repetition(make_documents_df(spark, [])).collect() == []
