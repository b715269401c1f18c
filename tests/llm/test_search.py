"""Test bit-sliced top-k search against brute-force inner product ranking."""

from random import Random

import numpy as np
import pytest

from tests.llm.brute_force import top_k_inner_products
from tests.llm.samples import assert_rows_equal, read_sample_rows
from tests.support import sample_dir
from tillhouse.llm import bit_slices, jobs
from tillhouse.llm.search import quantise, top_k_by_inner_product


def make_quantised_df(spark, rows):
    schema = "vec_id bigint, embedding array<double>, vector int, score int, query int"
    return quantise(spark.createDataFrame([(*row, 7, 7, 7) for row in rows], schema))


@pytest.mark.parametrize("largest", [1, 300, 2**30])
def test_bit_sliced_arithmetic_matches_numpy(largest):
    rng = np.random.default_rng(1)
    values, factors = (rng.integers(-largest, largest + 1, size) for size in (130, 9))
    column = bit_slices.resize_bit_depth(bit_slices.to_bit_slices(values), 63)
    total = bit_slices.multiply_by_factors(column, factors)
    bit_slices.add(total, bit_slices.multiply_by_factors(column, factors[::-1]))
    actual = bit_slices.read(total, *np.indices((9, 130)).reshape(2, -1))
    assert actual.tolist() == np.outer(factors + factors[::-1], values).ravel().tolist()


def test_handles_edge_case_vectors_and_ties_across_blocks(spread_spark):
    rng = Random(1)
    nan = float("nan")
    infinity = float("inf")
    rows = [
        (n, [rng.choice([-0.5, -0.001, 0.0, 0.3]) for _ in range(4)])
        for n in range(-30, 300)
    ]
    rows += [
        (400, None),
        (410, [1.0, None]),
        (420, [nan]),
        (430, [-infinity]),
        (None, [9.0]),
    ]
    rows += [
        (440, []),
        (450, [1e6, -1e6]),
        (460, [0.1] * 300),
        *[(470, [2.0, 2.0])] * 7,
        (470, [-1.0]),
    ]
    rng.shuffle(rows)
    vectors_df = make_quantised_df(spread_spark, rows)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    result_df = top_k_by_inner_product(
        vectors_df, queries_df, 5, 30, block_segments=1, block_queries=16
    )
    assert_rows_equal(result_df, top_k_inner_products(rows, every=10, k=5))


def test_drops_vectors_that_could_overflow(spark):
    assert make_quantised_df(spark, [(1, [1e300]), (2, [-0.001])]).collect() == [
        (2, [-1])
    ]


def test_ranks_large_magnitude_queries_and_candidates_exactly(spark):
    rows = [
        (0, [0.5, 0.1]),
        (1, [1e7, 0.0]),
        (2, [-1e7, 3.0]),
        (3, [0.2, -0.3]),
        (4, [2e7]),
    ]
    rows += [(5, [3e16, -3e16, 1.0]), (6, [3e16, 3e16, 1.0]), (7, [3e16, 3e16, 2.0])]
    rows += [(8, [2.0**23]), (9, [2.0**24]), (10, [-(2.0**24)]), (11, [-3e16] * 40)]
    rows += [(12, [-3e16] * 40)]
    vectors_df = make_quantised_df(spark, rows)
    expected = [
        (*hit, score if -(2**63) <= score < 2**63 else None)
        for *hit, score in top_k_inner_products(rows, every=1, k=11)
    ]
    assert_rows_equal(
        top_k_by_inner_product(vectors_df, vectors_df, 11, segment_rows=3), expected
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, []), (1, []), (2, [-1.0])]])
def test_handles_fewer_than_k_candidates(spark, rows):
    vectors_df = make_quantised_df(spark, rows)
    assert_rows_equal(
        top_k_by_inner_product(vectors_df, vectors_df, 5),
        top_k_inner_products(rows, 1, 5),
    )


def test_job_matches_brute_force(spark):
    rows = read_sample_rows("sf0.1", "embeddings", "vec_id", "embedding")
    assert_rows_equal(
        jobs.nearest_embeddings(spark, sample_dir("sf0.1")),
        top_k_inner_products(rows, 50, 5),
    )
