"""Test that source mixing meets its targets with sampling rates as uniform as possible."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tests.llm.brute_force import source_targets, split_words
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    make_documents_df,
    random_text,
)
from tests.support import make_df
from tillhouse.llm.balancing import solve_balancing_dual, capped_rate
from tillhouse.llm.mixing import mix_documents, plan_mix

pytestmark = pytest.mark.filterwarnings("error:Entropy balancing did not converge")


def test_each_source_is_within_half_a_document_of_target(spark, spread_spark):
    rng = Random(1)
    sources = ["hot"] * 12 + ["B", "a", "a", "é", "😀", "", None, None]
    rows = [
        (n, random_text(n, rng.randrange(600)), rng.choice(sources))
        for n in range(1500)
    ]
    rows += [(*row, "hot") for row in EDGE_CASE_ROWS] + [
        (5000, "tiny source", "c"),
        (5001, "", "void"),
    ]
    plan = plan_mix(
        make_documents_df(spread_spark, rows, source="string"), (5, 2, 1)
    ).collect()

    doc_sizes = [
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in plan) == Counter(
        doc_sizes
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
        assert row.taken == row.copies * row.size
        assert 0 <= row.copies <= 3 and abs(row.copies - row.rate) <= 1
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in source_targets(sizes, (5, 2, 1), cap=3).items():
        group = by_source[source]
        assert (group[0].source_size, group[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2
        )
    assert by_source["c"][0].copies == 3

    # The output must match the plan even with a different session, partitioning and row order.
    docs_df = make_documents_df(spark, rows[::-1], source="string")
    mixed_df = mix_documents(docs_df, (5, 2, 1))
    assert mixed_df.dtypes == docs_df.dtypes
    expected = [(row.doc_id, row.source) for row in plan for _ in range(row.copies)]
    assert_rows_equal(mixed_df.select("doc_id", "source"), expected)


def test_named_weights_preserve_length_distribution(spark):
    rng = Random(2)
    lengths = {"brief": (5, 200), "wordy": (20, 800), "unnamed": (5, 400)}
    sources = enumerate(list(lengths) * 200)
    rows = [
        (n, random_text(n, rng.randint(*lengths[source])), source)
        for n, source in sources
    ]
    docs_df = make_documents_df(spark, rows, source="string")
    plan = plan_mix(docs_df, {"brief": 1, "wordy": 1}, share=0.3).toPandas()
    assert plan[plan.source == "unnamed"].copies.sum() == 0

    def mean_log_length(rates) -> float:
        return np.average(np.log1p(plan["size"]), weights=rates * plan["size"])

    baseline_shift = mean_log_length(plan.target / plan.source_size) - mean_log_length(
        1
    )
    assert (
        abs(mean_log_length(plan.rate) - mean_log_length(1)) < abs(baseline_shift) / 2
    )


def test_newton_solver_satisfies_constraints_with_capped_rates(spark):
    rng = Random(3)
    rows = [
        ("ab"[n % 2], rng.randint(1, 99), rng.gauss(n % 2 - 0.3, 1)) for n in range(200)
    ]
    sizes = {source: sum(row[1] for row in rows if row[0] == source) for source in "ab"}
    targets = [("a", sizes["a"], 1.7 * sizes["a"]), ("b", sizes["b"], 0.2 * sizes["b"])]
    cells_df = make_df(spark, rows, source="string", tokens="bigint", x="double")
    targets_df = make_df(
        spark, targets, source="string", source_size="bigint", target="double"
    )
    sources_df, slopes = solve_balancing_dual(
        cells_df, targets_df, ["x"], cap=2, stiffness=1e-6, tolerance=1e-7
    )
    solution = (
        cells_df.join(sources_df, "source")
        .withColumn("rate", capped_rate(2, slopes, ["x"]))
        .toPandas()
    )
    sampled_tokens = solution.tokens * solution.rate
    assert sampled_tokens.groupby(solution.source).sum().tolist() == pytest.approx(
        [t[2] for t in targets]
    )
    assert np.average(solution.x, weights=sampled_tokens) == pytest.approx(0, abs=1e-6)
    assert solution.rate.max() == 2


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_corpus_without_words_has_zero_targets(spark, rows):
    plan_df = plan_mix(make_documents_df(spark, rows, source="string"), (5, 2, 1))
    assert_rows_equal(
        plan_df.select("doc_id", "size", "target", "taken"),
        [(r[0], 0, 0, 0) for r in rows],
    )
