"""Test near-duplicate detection against a brute-force all-pairs comparison."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    make_documents_df,
    apply_random_edits,
    random_text,
    read_sample_rows,
)
from tests.support import sample_dir
from tillhouse.llm import jobs, near_duplicates
from tillhouse.llm.hamming import Layout, find_candidate_groups
from tillhouse.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
)


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_signatures_at_hamming_radius_share_candidate_group(spark, errors):
    layout = Layout(chunks=4, width=5, errors=errors)
    rng = np.random.default_rng(errors)
    symbols = rng.integers(0, 2**layout.bits, (100, layout.chunks, layout.width))
    # Worst case: all but one chunk exceed the per-chunk error limit by one.
    error_counts = errors + (
        np.arange(layout.chunks) != np.arange(100)[:, None] % layout.chunks
    )
    flips = rng.permuted(np.arange(layout.width) < error_counts[:, :, None], axis=2)
    assert (flips.sum(axis=(1, 2)) == layout.radius).all()
    packed = layout.pack(np.concatenate([symbols, symbols ^ flips]))
    assert (layout.unpack(packed)[:100] == symbols.reshape(100, -1)).all()

    signatures_df = spark.createDataFrame(
        enumerate(packed.tolist()), "node long, signature array<long>"
    )
    groups = defaultdict(set)
    for group_id, node in find_candidate_groups(signatures_df, layout).collect():
        groups[group_id].add(node)
    assert groups == {n: {n, n + 100} for n in range(100)}


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_layout_has_negligible_false_negative_rate(threshold):
    assert Similarity(threshold=threshold).layout().miss_rate(threshold) <= 1e-5


def test_signature_distances_match_assumed_binomial_distribution():
    similarity = Similarity(shingle_words=3, threshold=0.85)
    num_pairs = 4000
    texts = [
        random_text(n, num_words).encode()
        for num_words in (42, 36)
        for n in range(num_pairs)
    ]
    ids = list(range(2 * num_pairs))
    layout = similarity.layout()
    batch = pa.record_batch({"doc_id": ids, "row_hash": ids, "text": texts})
    signature_batch = near_duplicates._compute_signatures(batch, similarity, layout)
    symbols = layout.unpack(np.array(signature_batch["signature"]))
    distances = (symbols[:num_pairs] != symbols[num_pairs:]).sum(axis=1)
    assert distances.mean() == pytest.approx(layout.symbols * 0.15, rel=0.02)
    assert distances.var() == pytest.approx(layout.symbols * 0.15 * 0.85, rel=0.08)
    assert distances.max() <= layout.radius


def test_handles_edge_cases_transitive_chains_and_multi_block_groups(spread_spark):
    base_text = random_text("base", 100)
    chain_text = random_text("chain", 100)
    rows = [(n, apply_random_edits(base_text, n, edits=n % 4)) for n in range(90)]
    rows += [
        (100 + n, apply_random_edits(text, 100 + n, edits=2)) for n, text in rows[3::4]
    ]
    for n in range(200, 212):
        rows.append((500 - n, chain_text := apply_random_edits(chain_text, n, edits=2)))
    # 17 of 20 shared shingles is exactly at the threshold; 16 of 19 is just below it.
    rows += [
        (400, random_text(1, 22)),
        (401, random_text(1, 19)),
        (402, random_text(2, 21)),
        (403, random_text(2, 18)),
    ]
    rows += [
        (410, "two words"),
        (411, " TWO\nWords "),
        (412, "É"),
        (413, "é"),
        *EDGE_CASE_ROWS,
    ]
    similarity = Similarity(shingle_words=3, threshold=0.85, block_shingles=6000)
    result_df = find_near_duplicates(make_documents_df(spread_spark, rows), similarity)
    assert_rows_equal(result_df, brute_force.near_duplicate_groups(rows, 3, 85))


def test_keeps_one_unmodified_row_per_group(spark):
    docs_df = make_documents_df(
        spark,
        [
            (2, random_text(1, 200)),
            (1, apply_random_edits(random_text(1, 200), 1, 2)),
            *EDGE_CASE_ROWS,
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected_ids = [1, *range(9001, 9010), 9009, None, None, -(2**63)]
    assert_rows_equal(
        deduped_df.select("doc_id", "kept"), [(doc_id, 7) for doc_id in expected_ids]
    )


def test_job_matches_brute_force(spark):
    rows = read_sample_rows("sf0.001", "documents", "doc_id", "text")
    result_df = jobs.near_duplicate_groups(spark, sample_dir("sf0.001"))
    assert_rows_equal(result_df, brute_force.near_duplicate_groups(rows, 3, 85))


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
