"""K-means customer segmentation, as an alternative to the fixed RFM rules."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
)

from tillhouse.functions.dates import days_between
from tillhouse.functions.money import sum_revenue_cents, cents_to_amount
from tillhouse.operators.frames import create_literal_df, materialize
from tillhouse.operators.periods import latest_date
from tillhouse.warehouse.snapshots import SnapshotTable

MEASURES = ("recency", "frequency", "monetary")
_MODEL_FIELDS = {
    "measure": "string",
    "mean": "double",
    "deviation": "double",
    "centres": "array<double>",
}


def compute_customer_measures(orders: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value per customer from dated orders.

    Recency is the number of days from the customer's last order to the latest order overall.
    """
    customer_totals = materialize(
        orders.filter(col("transaction_date").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("transaction_date").alias("last"),
            count("*").alias("orders"),
            sum_revenue_cents(),
        )
    )
    return customer_totals.filter(col("customer_id").isNotNull()).select(
        "customer_id",
        days_between("last", latest_date(customer_totals, "last")).alias("recency"),
        col("orders").alias("frequency"),
        cents_to_amount("cents").alias("monetary"),
    )


def _log_standardize(measure: str, mean: float, stddev: float) -> Column:
    return (log1p(measure) - mean) / stddev if stddev else lit(0.0)


class CustomerClusters:
    """K-means model over the log-standardized output of :func:`compute_customer_measures`.

    Clusters are numbered by ascending spend. The stored model has one row per measure, holding
    its scaling parameters and its coordinate in each centroid.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.model = SnapshotTable(spark, f"{location}/model")

    def train(self, measures: DataFrame, num_clusters: int = 7, seed: int = 1) -> None:
        """Fit and persist the scaling parameters and centroids."""
        moments = [array(avg(log1p(m)), stddev_pop(log1p(m))) for m in MEASURES]
        customer_count, *stats = measures.agg(count("*"), *moments).first()
        scaling = [
            (measure, *mean_stddev) for measure, mean_stddev in zip(MEASURES, stats)
        ]
        centroids = [[0.0] * len(MEASURES)]
        if customer_count:
            features = array_to_vector(
                array(*(_log_standardize(*params) for params in scaling))
            )
            kmeans = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01)
            model = kmeans.fit(measures.select(features.alias("features")))
            centroids = sorted(
                (c.tolist() for c in model.clusterCenters()), key=lambda c: c[::-1]
            )
        rows = [
            (*params, list(coords)) for params, coords in zip(scaling, zip(*centroids))
        ]
        self.model.replace(create_literal_df(self.spark, rows, _MODEL_FIELDS))

    def assign(self, measures: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` of the nearest stored centroid, including for unseen customers."""
        squared_diffs = [
            [(_log_standardize(*params) - coord) ** 2 for coord in coords]
            for *params, coords in self.model.read().collect()
        ]
        squared_distances = array(*map(sum, zip(*squared_diffs)))
        nearest_cluster = (
            array_position(squared_distances, array_min(squared_distances)) - 1
        )
        return measures.withColumn("cluster_id", nearest_cluster)
