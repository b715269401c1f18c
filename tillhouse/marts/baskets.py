"""Market basket analysis: product pairs, same-day itemsets and customer-product PageRank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_join, col, size

from tillhouse.operators.frames import materialize, union_all
from tillhouse.operators.itemsets import find_frequent_items, find_frequent_itemsets
from tillhouse.operators.joins import lookup
from tillhouse.operators.pagerank import bipartite_pagerank

# Itemsets with fewer buyers than this are treated as noise, regardless of the customer count.
MIN_BUYERS = 3


def _get_basket_items(orders: DataFrame, *basket_cols: Column) -> tuple[DataFrame, int]:
    """Return customer-product rows with any basket columns, and the distinct customer count."""
    owner = col("customer_id").alias("owner")
    item = col("product_id").alias("item")
    items = materialize(orders.select(owner, item, *basket_cols).dropna())
    return items, items.select("owner").distinct().count()


def _min_support(n_customers: int, support_divisor: int) -> int:
    return max(MIN_BUYERS, (n_customers + support_divisor - 1) // support_divisor)


def product_pair_affinity(orders: DataFrame, support_divisor: int = 1000) -> DataFrame:
    """Compute confidence and lift for frequent product pairs.

    At least one in ``support_divisor`` customers must have bought both products, at any time.
    """
    items, n_customers = _get_basket_items(orders)
    min_support = _min_support(n_customers, support_divisor)
    products = find_frequent_items(items, min_support)
    pairs = next(find_frequent_itemsets(items, products, min_support))
    pairs = pairs.toDF("product_a", "product_b", "shared_buyers")
    for side in "ab":
        pairs = lookup(
            pairs, products.toDF(f"product_{side}", f"buyers_{side}"), f"product_{side}"
        )
    shared_buyers, buyers_a, buyers_b = (
        col(name).cast("double") for name in ("shared_buyers", "buyers_a", "buyers_b")
    )
    return pairs.withColumns(
        {
            "confidence_ab": shared_buyers / buyers_a,
            "confidence_ba": shared_buyers / buyers_b,
            "lift": (shared_buyers * n_customers) / (buyers_a * buyers_b),
        }
    )


def frequent_product_sets(orders: DataFrame, support_divisor: int = 2000) -> DataFrame:
    """Find frequent itemsets of any size as candidates for product bundles.

    At least one in ``support_divisor`` customers must have bought the whole set in a single day.
    """
    items, n_customers = _get_basket_items(
        orders, col("transaction_date").alias("basket")
    )
    min_support = _min_support(n_customers, support_divisor)
    itemsets_by_size = find_frequent_itemsets(
        items, find_frequent_items(items, min_support), min_support
    )
    itemsets = union_all(
        df.select(array(*df.drop("support").columns).alias("ids"), "support")
        for df in itemsets_by_size
    )
    return itemsets.select(
        array_join(col("ids").cast("array<string>"), ",").alias("product_ids"),
        size("ids").cast("bigint").alias("set_size"),
        col("support").alias("customers"),
    )


def product_affinity_rank(orders: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each product's buyer count and PageRank in the bipartite customer-product graph."""
    edges = orders.select("product_id", "customer_id").dropna()
    scores = bipartite_pagerank(edges, "product_id", "customer_id", iterations)
    return scores.toDF("product_id", "buyers", "score")
