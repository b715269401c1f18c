"""Forecast unit sales per product over a four-week horizon."""

import math
from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, greatest, lit, try_divide, when

from tillhouse.models.base import QualityMetrics
from tillhouse.models.regression import Regression, decayed_sum

_SHORT_MEMORY, _LONG_MEMORY = 28, 112


class DemandForecast(Regression):
    """Linear regression of units sold on exponentially smoothed sales rates.

    Most products sell too rarely for four weeks of history to be informative, and order counts
    are more stable than units, which one bulk order can dominate. The baseline is the units sold
    in the last 28 days.
    """

    key = "product_id"
    horizon = 28
    default_coefficients = {"units_long": horizon * math.log(2) / _LONG_MEMORY}

    def summarize(self, orders: DataFrame) -> DataFrame:
        sales = orders.select(self.key, "transaction_date", "quantity").dropna()
        return sales.filter(col("quantity") > 0)

    def features(self) -> dict[str, Column]:
        return {
            "orders_short": decayed_sum(lit(1), _SHORT_MEMORY),
            "orders_long": decayed_sum(lit(1), _LONG_MEMORY),
            "units_long": decayed_sum(col("quantity"), _LONG_MEMORY),
        }

    def outcome(self) -> Column:
        return F.sum("quantity")

    def estimator(self) -> GeneralizedLinearRegression:
        return GeneralizedLinearRegression(fitIntercept=False)

    def example_weight(self) -> Column:
        """Downweight high-volume products, since variance grows with the sales rate.

        Without weights, the best sellers would dominate the fit.
        """
        return 1 / (1 + col("orders_long"))

    def predict(self, history: DataFrame, cut_off: date) -> DataFrame:
        recent_units = F.sum(
            when(col("age") < self.horizon, col("quantity")).otherwise(0)
        )
        forecast = F.round(greatest("score", lit(0.0)), 4)
        scored = self.score(history, cut_off, units_last_28=recent_units)
        return scored.select(
            self.key, "units_last_28", forecast.alias("forecast_units")
        )

    def evaluate(
        self, predictions: DataFrame, history: DataFrame, cut_off: date
    ) -> QualityMetrics:
        forecasts = (col("forecast_units"), col("units_last_28"))
        actual = col("outcome")
        metrics = self.with_outcome(predictions, history, cut_off).agg(
            array(*(avg(F.abs(forecast - actual)) for forecast in forecasts)),
            array(
                *(try_divide(F.sum(forecast), F.sum(actual)) for forecast in forecasts)
            ),
        )
        return dict(
            zip(("mean_absolute_error", "share_of_true_total"), metrics.first())
        )
