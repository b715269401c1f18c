"""Exact frequent itemset mining, with support counted by distinct owner rather than by basket.

MLlib's FP-growth counts baskets and cannot stop at pairs, so this uses a level-wise Apriori search
(Agrawal and Srikant, VLDB 1994): only frequent itemsets are extended, and only with frequent
items.

A single shared account can contain nearly every item and generate more combinations than all other
owners combined, so these bulk owners are excluded from candidate generation. Each adds at most one
to an itemset's support, so the candidate threshold is lowered by the number of bulk owners, and
only the candidates that meet it are checked against the bulk baskets. The result is still exact.
Any remaining large baskets are expanded, each across multiple tasks.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
)

from tillhouse.operators.frames import materialize, materialize_with_count, spread
from tillhouse.operators.joins import join_null_safe, lookup

# Above this many pairs per owner, checking candidates is cheaper than enumerating combinations.
BULK_PAIR_THRESHOLD = 250_000
_MAX_BULK_OWNERS = 64


def find_frequent_items(line_items: DataFrame, min_support: int) -> DataFrame:
    """Return each ``item`` with at least ``min_support`` distinct owners, and its ``support``."""
    supports = line_items.groupBy("item").agg(count_distinct("owner").alias("support"))
    return materialize(supports.filter(col("support") >= min_support))


def find_frequent_itemsets(
    line_items: DataFrame,
    items: DataFrame,
    min_support: int,
    bulk_pairs: int = BULK_PAIR_THRESHOLD,
) -> Iterator[DataFrame]:
    """Yield frequent pairs, then triples, and so on until no larger itemset is possible.

    ``line_items`` has the columns ``owner``, ``basket`` and ``item``, and ``items`` is its
    :func:`find_frequent_items` result. Each output has ``item_1``, ``item_2``, ... in ascending
    order and ``support``, the number of owners with all of those items in one basket. Without a
    ``basket`` column, each owner's items form one basket. ``bulk_pairs`` only affects performance.
    """
    owner_count = count_distinct("owner")
    if "basket" not in line_items.columns:
        line_items = line_items.withColumn("basket", lit(0))
        owner_count = F.count("*")
    # At most one item per ``min_support`` input rows is frequent, which bounds the basket size.
    baskets = materialize(
        lookup(line_items, items, "item", "left_semi")
        .groupBy("owner", "basket")
        .agg(sort_array(collect_set("item")).alias("rest"))
        .filter(F.size("rest") > 1)
    )
    bulk_owners = _find_bulk_owners(
        baskets, bulk_pairs, min(min_support // 2, _MAX_BULK_OWNERS)
    )
    is_bulk = col("owner").isin(bulk_owners)

    item_cols = ["item_1"]
    occurrences = explode_first_items(baskets.filter(~is_bulk), bulk_pairs)
    while True:
        item_cols.append(f"item_{len(item_cols) + 1}")
        occurrences = _extend_itemsets(occurrences, item_cols[-1])
        itemsets = (
            occurrences.groupBy(*item_cols)
            .agg(owner_count.alias("support"))
            .filter(col("support") >= min_support - len(bulk_owners))
        )
        if bulk_owners:
            itemsets = _add_bulk_support(itemsets, item_cols, baskets.filter(is_bulk))
        itemsets, count = materialize_with_count(
            itemsets.filter(col("support") >= min_support)
        )
        yield itemsets
        # A frequent (k + 1)-itemset requires k + 1 frequent subsets of size k.
        if count <= len(item_cols):
            return
        extensible = occurrences.filter(F.size("rest") > 0)
        occurrences = materialize(
            join_null_safe(extensible, itemsets, item_cols, "left_semi")
        )


def explode_first_items(baskets: DataFrame, pairs_per_stripe: int) -> DataFrame:
    """Explode each basket into one row per ``item_1``, with the subsequent items in ``rest``.

    Baskets are first split into stripes that each generate about ``pairs_per_stripe`` pairs and
    repartitioned, so neither a large basket nor an owner with many baskets skews a single task.
    """
    size = F.size("rest").cast("bigint")
    num_stripes = least(size, ceil(size * (size - 1) / 2 / max(pairs_per_stripe, 1)))
    striped_df = baskets.withColumn(
        "_stripe", explode(sequence(lit(0), num_stripes - 1))
    )
    return (
        spread(striped_df, "owner", "basket", "_stripe")
        .withColumn(
            "_index",
            explode(sequence("_stripe", size - 1, num_stripes).cast("array<int>")),
        )
        .select(
            "owner",
            get("rest", col("_index")).alias("item_1"),
            F.slice("rest", col("_index") + 2, F.size("rest")).alias("rest"),
        )
    )


def _find_bulk_owners(baskets: DataFrame, bulk_pairs: int, max_owners: int) -> list:
    size = F.size("rest").cast("double")
    ranked_owners = (
        baskets.groupBy("owner")
        .agg(F.sum(size * (size - 1) / 2).alias("pairs"))
        .filter(col("pairs") > bulk_pairs)
        .orderBy(desc("pairs"), "owner")
    )
    return [row.owner for row in ranked_owners.take(max_owners)]


def _extend_itemsets(occurrences: DataFrame, item_col: str) -> DataFrame:
    """Extend each itemset with each item in ``rest``, keeping the subsequent items in ``rest``."""
    return (
        occurrences.select("*", posexplode("rest").alias("_index", item_col))
        .withColumn("rest", F.slice("rest", col("_index") + 2, F.size("rest")))
        .drop("_index")
    )


def _add_bulk_support(
    itemsets: DataFrame, item_cols: list[str], baskets: DataFrame
) -> DataFrame:
    """Add one to an itemset's support for each bulk owner with all of its items in one basket."""
    inverted_index = (
        baskets.select("owner", "basket", explode("rest").alias("item"))
        .groupBy("owner", "item")
        .agg(collect_list("basket").alias("baskets"))
    )
    basket_lists = col("lists")
    common_baskets = aggregate(basket_lists, get(basket_lists, 0), array_intersect)
    has_itemset = (F.size(basket_lists) == len(item_cols)) & (
        F.size(common_baskets) > 0
    )
    return (
        lookup(
            itemsets.withColumn("item", explode(array(*item_cols))),
            inverted_index,
            "item",
            "left",
        )
        .groupBy(*item_cols, "support", "owner")
        .agg(collect_list("baskets").alias("lists"))
        .groupBy(*item_cols)
        .agg((F.max("support") + count_if(has_itemset)).alias("support"))
    )
