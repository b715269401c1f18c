"""Customer churn and spend prediction over a 90-day horizon."""

import math
from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    percentile_approx,
    try_divide,
    var_pop,
    when,
)

from tillhouse.functions.money import sum_revenue_cents, cents_to_amount
from tillhouse.models.base import QualityMetrics
from tillhouse.models.regression import INTERCEPT, Regression, decayed_sum
from tillhouse.operators.frames import materialize

_MONTH, _QUARTER, _THREE_QUARTERS = 30, 90, 270


def area_under_roc(df: DataFrame, score: Column, is_positive: Column) -> Column:
    """Compute ROC AUC: the probability that a positive row scores higher than a negative one.

    Ties count as half. The calculation uses a histogram, so ``score`` should have low cardinality.
    """
    histogram = df.groupBy(score.alias("score")).agg(
        count_if(is_positive).cast("double").alias("positives"),
        count_if(~is_positive).alias("negatives"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("score")) - col("negatives") / 2
    )
    auc = try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives"))
    return (
        histogram.withColumn("wins", col("positives") * negatives_below)
        .agg(auc)
        .scalar()
    )


class _CustomerRegression(Regression):
    key = "customer_id"
    horizon = 90

    def summarize(self, orders: DataFrame) -> DataFrame:
        """Aggregate orders into visits: one row per customer and order date."""
        valid_orders = orders.dropna(subset=[self.key, "transaction_date"])
        return valid_orders.groupBy(self.key, "transaction_date").agg(
            count("*").alias("orders"), sum_revenue_cents()
        )


class ChurnModel(_CustomerRegression):
    """Logistic regression on a customer's visit frequency and recency.

    The baselines are recency alone for ranking and the best constant prediction for calibration.
    """

    default_coefficients = {INTERCEPT: 0.0}

    def features(self) -> dict[str, Column]:
        recency = F.min("age")
        tenure = F.max("age")
        visits = count("*")
        # Add two months to smooth the visit rate of customers with only one or two visits.
        missed_visits = recency * visits / (tenure - recency + 2 * _MONTH)
        measures = {
            "recency": recency,
            "tenure": tenure,
            "visits": visits,
            "visits_missed": missed_visits,
        }
        for half_life in (_MONTH, _QUARTER, _THREE_QUARTERS):
            measures[f"visits_{half_life}"] = decayed_sum(lit(1), half_life)
        return {f"log_{name}": log1p(value) for name, value in measures.items()}

    def outcome(self) -> Column:
        """Return whether the customer ordered again within the horizon."""
        return count("*") > 0

    def estimator(self) -> GeneralizedLinearRegression:
        return GeneralizedLinearRegression(family="binomial", regParam=1e-4)

    def predict(self, history: DataFrame, cut_off: date) -> DataFrame:
        churn_probability = F.round(1 / (1 + exp("score")), 6)
        scored = self.score(history, cut_off, recency=F.min("age"))
        return scored.select(
            self.key, "recency", churn_probability.alias("churn_probability")
        )

    def evaluate(
        self, predictions: DataFrame, history: DataFrame, cut_off: date
    ) -> QualityMetrics:
        eval_df = materialize(self.with_outcome(predictions, history, cut_off))
        probability = col("churn_probability")
        churned = 1 - col("outcome")
        mse = array(avg((probability - churned) ** 2), var_pop(churned))
        scores = (F.round(probability, 4), col("recency"))
        auc = array(*(area_under_roc(eval_df, score, churned == 1) for score in scores))
        metrics = eval_df.agg(mse.alias("mean_squared_error")).withColumn(
            "area_under_roc", auc
        )
        return metrics.first().asDict()


class SpendModel(_CustomerRegression):
    """Linear regression of future spend on time-decayed visits, orders and spend.

    The count features shrink the prediction for a customer with one expensive order toward the
    typical spend of similar customers. The baseline is total historical spend.
    """

    default_coefficients = {"spend": math.log(2)}

    def features(self) -> dict[str, Column]:
        values = {
            "visits": lit(1),
            "orders": col("orders"),
            "spend": cents_to_amount("cents"),
        }
        return {name: decayed_sum(value, _QUARTER) for name, value in values.items()}

    def outcome(self) -> Column:
        return cents_to_amount(F.sum("cents"))

    def estimator(self) -> GeneralizedLinearRegression:
        return GeneralizedLinearRegression(fitIntercept=False)

    def example_weight(self) -> Column:
        """Downweight customers with many orders, since variance grows with the order count.

        Without weights, a shared account would dominate the fit.
        """
        return 1 / (1 + col("orders"))

    def predict(self, history: DataFrame, cut_off: date) -> DataFrame:
        predicted_spend = F.round(greatest("score", lit(0.0)), 2)
        scored = self.score(
            history, cut_off, past_spend=cents_to_amount(F.sum("cents"))
        )
        return scored.select(
            self.key, "past_spend", predicted_spend.alias("predicted_spend")
        )

    def evaluate(
        self, predictions: DataFrame, history: DataFrame, cut_off: date
    ) -> QualityMetrics:
        eval_df = materialize(self.with_outcome(predictions, history, cut_off))
        estimates = (col("predicted_spend"), col("past_spend"))
        actual = col("outcome")

        def is_in_top_decile(estimate: Column) -> Column:
            return estimate > eval_df.agg(percentile_approx(estimate, 0.9)).scalar()

        flagged_df = eval_df.withColumn("top", array(*map(is_in_top_decile, estimates)))
        metrics = flagged_df.agg(
            array(*(F.sum(when(col("top")[index], actual)) for index in (0, 1))),
            array(
                *(try_divide(F.sum(estimate), F.sum(actual)) for estimate in estimates)
            ),
        )
        return dict(zip(("top_tenth_spend", "share_of_true_total"), metrics.first()))
