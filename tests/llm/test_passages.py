"""Test substring deduplication against a brute-force index of all sliding windows."""

import hashlib
from random import Random

import pytest

from tests.llm.brute_force import deduplicate_passages
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    make_documents_df,
    apply_random_edits,
    random_text,
    read_sample_rows,
)
from tests.support import plan_of, sample_dir
from tillhouse.llm import jobs
from tillhouse.llm.passages import remove_repeated_passages


def test_handles_edge_cases_and_passages_repeated_across_shards(spread_spark):
    shared_words = random_text("common", 120).split()
    rng = Random(1)
    rows = [
        (n, apply_random_edits(random_text("copied", 200), n, edits=n % 3))
        for n in range(60)
    ]
    for n in range(100, 250):
        passage = shared_words[rng.randrange(50) : rng.randrange(70, 121)]
        rows.append(
            (
                n,
                "\n ".join(
                    [random_text(n, n % 70), *passage, random_text(-n, n % 7, stem="v")]
                ),
            )
        )
    rows += EDGE_CASE_ROWS
    result_df = remove_repeated_passages(
        make_documents_df(spread_spark, rows), shard_words=400
    )
    assert_rows_equal(result_df.drop("removed"), deduplicate_passages(rows, 50))


@pytest.mark.parametrize(
    ("window", "vocabulary", "shard_words"), [(1, 900, 50), (9, 2, 300)]
)
def test_handles_overlapping_windows(spark, window, vocabulary, shard_words):
    rows = [(n * 37 % 101, random_text(n, n % 45, vocabulary)) for n in range(120)]
    rows += [(200, "a " * 40), (201, "a " * 12), (202, "a b " * 20), (199, "b a " * 6)]
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), window, shard_words
    )
    assert_rows_equal(result_df.drop("removed"), deduplicate_passages(rows, window))


def test_removes_only_passages_of_at_least_fifty_words(spark):
    shared = random_text(1, 50).split()
    texts = [
        shared + shared,
        ["x", *shared, "y"],
        shared[1:] + ["z"],
        ["x" + shared[0], *shared[1:]],
    ]
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    result = (
        remove_repeated_passages(make_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_removed for row in result] == [0, 50, 0, 0]
    assert (result[1].text, result[1].removed) == ("x y", [(1, 51, 0)])


def test_job_matches_brute_force_and_shuffles_text_once(spread_spark):
    rows = read_sample_rows("sf0.001", "documents", "doc_id", "text")
    result_df = jobs.repeated_passages(spread_spark, sample_dir("sf0.001"))
    expected = deduplicate_passages(rows, 50)
    assert_rows_equal(
        result_df,
        [(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in expected],
    )
    final_plan = plan_of(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("ReadSchema: struct<doc_id:bigint,text:string>") == 1


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "a b")]])
def test_handles_corpus_with_no_full_window(spark, rows):
    result_df = remove_repeated_passages(make_documents_df(spark, rows))
    assert_rows_equal(result_df.drop("removed"), deduplicate_passages(rows, 50))
