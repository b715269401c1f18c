"""Base class for predictive models, with backtesting on a time-based train/test split."""

import logging
from abc import ABC, abstractmethod
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators.frames import create_literal_df, materialize
from tillhouse.warehouse.snapshots import SnapshotTable

logger = logging.getLogger(__name__)

# Maps each metric name to (model value, baseline value).
QualityMetrics = dict[str, tuple[float | None, float | None]]
_QUALITY_FIELDS = {"metric": "string", "model": "double", "baseline": "double"}


def filter_to_cut_off(history: DataFrame, cut_off: date) -> DataFrame:
    """Return the history dated on or before the cut-off."""
    return history.filter(col("transaction_date") <= cut_off)


class Model(ABC):
    """Base class for models that predict over the ``horizon`` days after a cut-off."""

    horizon: int

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.predictions = SnapshotTable(spark, f"{location}/predictions")
        self.quality = SnapshotTable(spark, f"{location}/quality")

    @abstractmethod
    def summarize(self, orders: DataFrame) -> DataFrame:
        """Reduce orders to the dated ``history`` that the other methods take as input."""

    @abstractmethod
    def train(self, history: DataFrame, cut_off: date) -> None:
        """Fit the model on the history up to the cut-off and persist it."""

    @abstractmethod
    def predict(self, history: DataFrame, cut_off: date) -> DataFrame:
        """Apply the stored model to the history up to the cut-off."""

    @abstractmethod
    def evaluate(
        self, predictions: DataFrame, history: DataFrame, cut_off: date
    ) -> QualityMetrics:
        """Evaluate the predictions and a baseline against actual outcomes after the cut-off."""

    def held_out(self, history: DataFrame, cut_off: date) -> DataFrame:
        """Return the holdout set: the ``horizon`` days of history after the cut-off."""
        start_date = cut_off + timedelta(1)
        end_date = cut_off + timedelta(self.horizon)
        return history.filter(col("transaction_date").between(start_date, end_date))

    def backtest(self, orders: DataFrame, cut_off: date) -> DataFrame:
        """Train and predict as of the cut-off, store quality metrics and return the predictions."""
        history = materialize(self.summarize(orders))
        self.train(history, cut_off)
        predictions = self.predictions.replace(self.predict(history, cut_off))
        metrics = self.evaluate(predictions, history, cut_off)
        rows = [(metric, *values) for metric, values in metrics.items()]
        self.quality.replace(create_literal_df(self.spark, rows, _QUALITY_FIELDS))
        for row in rows:
            logger.info(
                "%s, %s: %s against a baseline of %s.", type(self).__name__, *row
            )
        return predictions
