"""Test the distributed operators against brute-force reference implementations."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, ntile, rank, row_number

from tests.support import make_df, values
from tillhouse.operators import ordering
from tillhouse.operators.asof import join_as_of
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import find_frequent_items, find_frequent_itemsets
from tillhouse.operators.joins import join_null_safe, lookup
from tillhouse.operators.pagerank import bipartite_pagerank


@pytest.fixture(scope="module")
def tied_rows(spread_spark):
    """Build a skewed DataFrame with one large group, a few small ones and mostly tied values."""
    rng = Random(1)
    rows = [
        (
            row_id,
            rng.choice(["hot"] * 6 + ["a", "", None]),
            rng.choice([5] * 9 + [1, 7, 30]),
        )
        for row_id in range(203)
    ]
    return make_df(spread_spark, rows, id="bigint", group="string", value="bigint")


@pytest.mark.parametrize("groups", [[], ["group"]])
def test_running_totals_match_window_functions(tied_rows, groups):
    order_by = [desc("value"), "id"]
    window = Window.partitionBy(*groups)
    actual = ordering.add_running_totals(
        tied_rows, order_by, {"value": col("value")}, groups
    )
    total = F.sum("value")
    expected = tied_rows.select(
        "id", total.over(window.orderBy(*order_by)), total.over(window)
    )
    assert values(actual, "id", "running_value", "total_value") == values(expected)


@pytest.mark.parametrize("groups", [[], ["group"]])
def test_row_numbers_and_ntiles_match_window_functions(tied_rows, groups):
    window = Window.partitionBy(*groups).orderBy("value", "id")
    ntiles = [
        ordering.ntile_from_position(col("position"), col("row_count"), n)
        for n in (5, 50)
    ]
    numbered = ordering.add_row_numbers(tied_rows, ["value", "id"], groups)
    actual = numbered.select("id", "position", *ntiles)
    expected = tied_rows.select(
        "id", row_number().over(window), *(ntile(n).over(window) for n in (5, 50))
    )
    assert values(actual) == values(expected)


def test_ranks_match_window_function(tied_rows):
    expected = tied_rows.select("id", rank().over(Window.orderBy(desc("value"))))
    actual = ordering.rank_descending(tied_rows, "value", "rank")
    assert values(actual, "id", "rank") == values(expected)


def test_null_keys_match_in_null_safe_join_but_not_in_lookup(spark):
    df = make_df(spark, [(1,), (None,)], key="bigint")
    labels = make_df(spark, [(1, "one"), (None, "none")], key="bigint", label="string")
    assert values(join_null_safe(df, labels, ["key"])) == [(1, "one"), (None, "none")]
    assert values(lookup(df, labels, "key", "left")) == [(1, "one"), (None, None)]


def test_as_of_join_selects_effective_version(spread_spark):
    rng = Random(1)
    days = [date(1969, 12, 1) + timedelta(n) for n in range(90)]
    versions = sorted({(rng.randrange(4), rng.choice(days[10:70])) for _ in range(25)})
    facts = [
        (key, day) for key in (None, 0, 1, 2, 3, 9) for day in (None, date.max, *days)
    ]
    joined = join_as_of(
        make_df(spread_spark, facts, key="bigint", day="date"),
        make_df(spread_spark, versions, key="bigint", since="date").withColumn(
            "v", col("since")
        ),
        "key",
        "day",
        "since",
        bucket_days=7,
    )
    expected = {
        (key, day): valid_from
        for key, day in facts
        for version_key, valid_from in versions
        if day and version_key == key and valid_from <= day
    }
    assert values(joined) == sorted(
        (*fact, valid_from) for fact, valid_from in expected.items()
    )


def test_connected_components_handle_chains_stars_and_duplicate_edges(spread_spark):
    rng = Random(1)
    edges = [(n, n + 1) for n in range(120)] + [
        (-(2**63), n) for n in range(1000, 1100)
    ]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(50)] * 2
    components: list[set] = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        merged = edge.union(
            *(component for component in components if component & edge)
        )
        components = [component for component in components if not component & edge] + [
            merged
        ]
    actual = connected_components(make_df(spread_spark, edges, a="bigint", b="bigint"))
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    assert values(actual, "node", "component", "size") == sorted(expected)


@pytest.mark.parametrize("iterations", [3, 6])
def test_pagerank_with_chunked_hubs_matches_power_iteration(spread_spark, iterations):
    rng = Random(1)
    edges = [(rng.choice([0, 0, *range(9)]), rng.randrange(25)) for _ in range(120)]
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours["left", left].add(("right", right))
        neighbours["right", right].add(("left", left))
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(scores)
            + 0.85 * sum(scores[n] / len(neighbours[n]) for n in adjacent)
            for node, adjacent in neighbours.items()
        }
    edges_df = make_df(spread_spark, edges, left="bigint", right="bigint")
    actual = bipartite_pagerank(edges_df, "left", "right", iterations, chunk_size=3)
    assert values(actual) == [
        (node, len(neighbours[side, node]), pytest.approx(score, rel=1e-12))
        for (side, node), score in sorted(scores.items())
        if side == "left"
    ]


@pytest.mark.parametrize("bulk_pairs", [0, 40, 10**6])
def test_frequent_itemsets_are_exact_for_any_bulk_threshold(spread_spark, bulk_pairs):
    rng, min_support = Random(1), 4
    baskets = {(0, day): rng.sample(range(12), 9) for day in range(3)}
    for owner in range(1, 25):
        for day in range(2):
            baskets[owner, day] = rng.choices([0, 1, 2, 3] * 4 + list(range(14)), k=6)
    owner_itemsets = {
        (owner, items)
        for (owner, _), basket in baskets.items()
        for size in range(2, len(basket) + 1)
        for items in combinations(sorted(set(basket)), size)
    }
    support_counts = Counter(items for _, items in owner_itemsets)
    expected = [
        (*items, count)
        for items, count in support_counts.items()
        if count >= min_support
    ]
    assert max(map(len, expected)) >= 5

    rows = [
        (*basket_key, item) for basket_key, basket in baskets.items() for item in basket
    ]
    basket_items = make_df(
        spread_spark, rows, owner="bigint", basket="bigint", item="bigint"
    )
    items = find_frequent_items(basket_items, min_support)
    itemsets_by_size = find_frequent_itemsets(
        basket_items, items, min_support, bulk_pairs
    )
    assert sorted(
        row for itemsets in itemsets_by_size for row in values(itemsets)
    ) == sorted(expected)
