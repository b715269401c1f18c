"""Linear models that predict product or customer outcomes from time-decayed features."""

from abc import abstractmethod
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import PRIOR_YEAR_DAYS, days_between
from tillhouse.models.base import Model, filter_to_cut_off
from tillhouse.operators.frames import create_literal_df, materialize_with_metrics
from tillhouse.warehouse.snapshots import SnapshotTable

INTERCEPT = "intercept"
_COEFFICIENT_FIELDS = {"feature": "string", "coefficient": "double"}


def decayed_sum(value: Column, half_life: int) -> Column:
    """Sum a value with exponential decay, halving its weight every ``half_life`` days of age."""
    return F.sum(value * F.pow(0.5, col("age") / half_life))


class Regression(Model):
    """A generalized linear model with one training example per ``key``.

    It is trained on the same weeks of the prior year, so its coefficients capture seasonality.
    If that period has no sales, it falls back to the last complete horizon, and then to
    ``default_coefficients``.
    """

    key: str
    default_coefficients: dict[str, float]

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.coefficients = SnapshotTable(spark, f"{location}/coefficients")

    @abstractmethod
    def features(self) -> dict[str, Column]:
        """Return feature aggregates over a key's history rows, which include ``age`` in days."""

    @abstractmethod
    def outcome(self) -> Column:
        """Return the label aggregate over a key's rows in the horizon. Keys with no rows get 0."""

    @abstractmethod
    def estimator(self) -> GeneralizedLinearRegression:
        """Return the unfitted estimator."""

    def example_weight(self) -> Column:
        return lit(1.0)

    def train(self, history: DataFrame, cut_off: date) -> None:
        coefficients = self.default_coefficients
        for lookback_days in (PRIOR_YEAR_DAYS, self.horizon):
            as_of = cut_off - timedelta(lookback_days)
            features_df = self._describe(history, as_of, self.features())
            examples, metrics = materialize_with_metrics(
                self.with_outcome(features_df, history, as_of),
                any_sales=F.max("outcome") > 0,
            )
            if metrics["any_sales"]:
                coefficients = self._fit(examples)
                break
        rows = list(coefficients.items())
        self.coefficients.replace(
            create_literal_df(self.spark, rows, _COEFFICIENT_FIELDS)
        )

    def score(
        self, history: DataFrame, cut_off: date, **extra_aggs: Column
    ) -> DataFrame:
        """Return the stored model's linear ``score`` and any ``extra_aggs`` for each key."""
        features = self.features() | {INTERCEPT: lit(1.0)}
        terms = [
            features[name] * coef for name, coef in self.coefficients.read().collect()
        ]
        return self._describe(history, cut_off, extra_aggs | {"score": sum(terms)})

    def with_outcome(
        self, df: DataFrame, history: DataFrame, cut_off: date
    ) -> DataFrame:
        """Add each key's actual ``outcome`` in the holdout period after the cut-off."""
        holdout = self.held_out(history, cut_off)
        outcomes = holdout.groupBy(self.key).agg(
            self.outcome().cast("double").alias("outcome")
        )
        return df.join(outcomes, self.key, "left").fillna(0, ["outcome"])

    def _describe(
        self, history: DataFrame, as_of: date, aggs: dict[str, Column]
    ) -> DataFrame:
        age = days_between("transaction_date", lit(as_of))
        past_df = filter_to_cut_off(history, as_of).withColumn("age", age)
        return past_df.groupBy(self.key).agg(
            *(expr.alias(name) for name, expr in aggs.items())
        )

    def _fit(self, examples: DataFrame) -> dict[str, float]:
        feature_names = list(self.features())
        vectors = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(examples)
        estimator = self.estimator().setLabelCol("outcome").setWeightCol("weight")
        model = estimator.fit(vectors.withColumn("weight", self.example_weight()))
        return dict(zip(feature_names, map(float, model.coefficients))) | {
            INTERCEPT: model.intercept
        }
