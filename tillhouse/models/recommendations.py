"""Product recommendations based on the purchases of similar customers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    log,
    posexplode,
    rint,
    row_number,
    sequence,
    transform,
    zeroifnull,
)

from tillhouse.functions.dates import days_between
from tillhouse.models.base import Model, QualityMetrics, filter_to_cut_off
from tillhouse.operators.frames import materialize, materialize_with_metrics, spread
from tillhouse.operators.joins import join_null_safe, lookup
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.session import run_in_parallel
from tillhouse.warehouse.snapshots import SnapshotTable

# Cold-start cluster for unseen customers. Its products are ranked by distinct buyers only.
BEST_SELLERS = 0
# Added to the numerator and denominator of the lift to keep it close to 1 for rare products.
_SMOOTHING_PSEUDOCOUNT = 1.0
_POPULARITY_HALF_LIFE = 180
# Rankings are processed in chunks of this size. The first chunk of each ranking is broadcast.
_POSITIONS_PER_ROW = 4096
_CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_id"]


class Recommender(Model):
    """Clusters customers by preference and ranks the catalogue once per cluster (``taste``).

    Each cluster is seeded with the buyers of one best seller. Each iteration reassigns customers
    to the cluster whose other members have the highest affinity for their products. A product's
    score is its time-decayed popularity multiplied by its lift within the cluster. Cost scales
    with the number of purchases, because customers are never compared with each other or with
    the full catalogue. The baseline recommends the best sellers.
    """

    horizon = 90

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        top_k: int = 10,
        tastes: int = 24,
        passes: int = 2,
    ):
        super().__init__(spark, location)
        self.top, self.passes = top_k, passes
        self.tastes = range(1, tastes + 1)
        self.members = SnapshotTable(spark, f"{location}/members")
        self.rankings = SnapshotTable(spark, f"{location}/rankings")

    def summarize(self, orders: DataFrame) -> DataFrame:
        """Return the first purchase date for each customer and product."""
        valid_orders = orders.dropna(
            subset=[*_CUSTOMER_PRODUCT_KEYS, "transaction_date"]
        )
        return valid_orders.groupBy(*_CUSTOMER_PRODUCT_KEYS).agg(
            F.min("transaction_date").alias("transaction_date")
        )

    def train(self, history: DataFrame, cut_off: date) -> None:
        age = days_between("transaction_date", lit(cut_off))
        purchases = filter_to_cut_off(history, cut_off).select(
            *_CUSTOMER_PRODUCT_KEYS, age.alias("age")
        )
        members = self._seed_members(purchases)
        for _ in range(self.passes):
            labelled_df = lookup(purchases, materialize(members), "customer_id", "left")
            members = self._best_tastes(
                labelled_df, *self._product_profiles(labelled_df)
            )
        labelled_df = lookup(
            purchases, self.members.replace(members), "customer_id", "left"
        )
        self.rankings.replace(self._rank_products(*self._product_profiles(labelled_df)))

    def predict(self, history: DataFrame, cut_off: date) -> DataFrame:
        purchases = filter_to_cut_off(history, cut_off)
        customers = _count_purchased_products(purchases).join(
            self.members.read(), "customer_id", "left"
        )
        customers = materialize(customers.fillna(BEST_SELLERS, ["taste"]))
        return self._best_unbought(customers, purchases)

    def evaluate(
        self, predictions: DataFrame, history: DataFrame, cut_off: date
    ) -> QualityMetrics:
        holdout = self.held_out(history, cut_off)
        model_hits = (
            predictions.join(holdout, _CUSTOMER_PRODUCT_KEYS, "left_semi")
            .select("customer_id")
            .distinct()
        )
        baseline_hits = self._took_a_best_seller(
            filter_to_cut_off(history, cut_off), holdout
        )
        hit_counts = run_in_parallel(
            self.spark, lambda df: df.count(), [model_hits, baseline_hits]
        )
        return {"customers_who_bought_one": hit_counts}

    def _took_a_best_seller(
        self, purchases: DataFrame, holdout: DataFrame
    ) -> DataFrame:
        """Return customers who later bought one of the ``top`` best sellers they did not own."""
        ranking = self.rankings.read().filter(col("taste") == BEST_SELLERS)
        positions = materialize(ranking.select("product_id", "position"))
        past_ranks, new_ranks = (
            lookup(df, positions, "product_id") for df in (purchases, holdout)
        )
        best_new_ranks = new_ranks.groupBy("customer_id").agg(
            F.min("position").alias("best")
        )
        return (
            lookup(past_ranks, best_new_ranks, "customer_id")
            .groupBy("customer_id", "best")
            .agg(count_if(col("position") < col("best")).alias("owned_above"))
            .filter(col("best") - col("owned_above") <= self.top)
        )

    def _seed_members(self, purchases: DataFrame) -> DataFrame:
        buyer_counts = (
            purchases.groupBy("product_id").count().orderBy(desc("count"), "product_id")
        )
        seed_products = [row.product_id for row in buyer_counts.take(len(self.tastes))]
        taste = array_position(
            lit(seed_products).cast("array<bigint>"), col("product_id")
        )
        seed_purchases = purchases.filter(col("product_id").isin(seed_products))
        return seed_purchases.groupBy("customer_id").agg(F.max(taste).alias("taste"))

    def _product_profiles(
        self, labelled_df: DataFrame
    ) -> tuple[DataFrame, dict[int, float]]:
        """Return each product's buyer counts by cluster and each cluster's share of purchases."""
        profiles, totals = materialize_with_metrics(
            labelled_df.groupBy("product_id").agg(
                count("*").alias("buyers"),
                count("taste").alias("labelled_buyers"),
                F.sum(F.pow(0.5, col("age") / _POPULARITY_HALF_LIFE)).alias(
                    "popularity"
                ),
                *(
                    count_if(col("taste") == t).alias(f"buyers_{t}")
                    for t in self.tastes
                ),
            ),
            **{
                f"buyers_{taste}": zeroifnull(F.sum(f"buyers_{taste}"))
                for taste in self.tastes
            },
        )
        grand_total = max(sum(totals.values()), 1)
        return profiles, {
            taste: totals[f"buyers_{taste}"] / grand_total for taste in self.tastes
        }

    def _best_tastes(
        self, labelled_df: DataFrame, profiles: DataFrame, shares: dict[int, float]
    ) -> DataFrame:
        # Exclude the customer's own purchase to avoid a bias toward their current cluster.
        affinities = [
            F.sum(log(_lift(taste, share, col("taste").eqNullSafe(taste).cast("int"))))
            for taste, share in shares.items()
        ]
        by_customer = lookup(labelled_df, profiles, "product_id").groupBy("customer_id")
        scored = by_customer.agg(
            transform(array(*affinities), _round_for_determinism).alias("fits")
        )
        best_taste = array_position("fits", array_max("fits"))
        return scored.select("customer_id", best_taste.alias("taste"))

    def _rank_products(
        self, profiles: DataFrame, shares: dict[int, float]
    ) -> DataFrame:
        scores = [
            col("popularity") * _lift(taste, share) for taste, share in shares.items()
        ]
        scored = profiles.select(
            "product_id", posexplode(array("buyers", *scores)).alias("taste", "score")
        ).withColumn("score", _round_for_determinism(col("score")))
        return add_row_numbers(scored, [desc("score"), "product_id"], ["taste"]).drop(
            "row_count"
        )

    def _best_unbought(self, customers: DataFrame, purchases: DataFrame) -> DataFrame:
        """Return the ``top`` highest-ranked products that each customer has not purchased.

        For a customer with n purchased products, only the first n + ``top`` positions are needed.
        """
        max_position = col("owned") + self.top
        chunk_start = col("first")
        chunk_end = least(max_position, chunk_start + _POSITIONS_PER_ROW - 1)
        chunk_starts = sequence(lit(1), max_position, lit(_POSITIONS_PER_ROW))
        chunks = customers.withColumn("first", explode(chunk_starts))

        def get_candidates(chunks: DataFrame, rankings: DataFrame) -> DataFrame:
            positions = explode(sequence(chunk_start, chunk_end))
            positions_df = spread(chunks, "customer_id", "first").withColumn(
                "position", positions
            )
            return join_null_safe(positions_df, rankings, ["taste", "position"])

        # Nearly all candidates are in the first chunk, so broadcast it to avoid join skew. Only
        # heavy buyers reach later chunks. Force a sort-merge join there, because Spark would
        # estimate their candidates' size from the customer rows and might broadcast them.
        rankings = self.rankings.read()
        in_head = col("position") <= _POSITIONS_PER_ROW
        head_candidates = get_candidates(
            chunks.filter(chunk_start == 1), broadcast(rankings.filter(in_head))
        )
        tail_candidates = get_candidates(
            chunks.filter(chunk_start > 1), rankings.filter(~in_head).hint("merge")
        )
        rank = row_number().over(Window.partitionBy("customer_id").orderBy("position"))
        return (
            head_candidates.unionByName(tail_candidates)
            .join(purchases, _CUSTOMER_PRODUCT_KEYS, "left_anti")
            .withColumn("place", rank)
            .filter(col("place") <= self.top)
            .select("customer_id", col("place").cast("bigint"), "product_id", "score")
        )


def _count_purchased_products(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer_id").agg(count("*").alias("owned"))


def _lift(taste: int, share: float, excluded_count: Column | int = 0) -> Column:
    """Return the smoothed ratio of a product's observed to expected buyers in a cluster."""
    expected = col("labelled_buyers") * share
    return (col(f"buyers_{taste}") - excluded_count + _SMOOTHING_PSEUDOCOUNT) / (
        expected + _SMOOTHING_PSEUDOCOUNT
    )


def _round_for_determinism(value: Column) -> Column:
    """Round to six decimals so that floating-point summation order does not affect ties."""
    return rint(value * 1e6) / 1e6
