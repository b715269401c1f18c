"""Jobs that train a model, save it under ``location`` and return its predictions.

The default cut-offs hold out just enough of the reporting calendar to backtest each model.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.clusters import CustomerClusters, compute_customer_measures
from tillhouse.models.customers import ChurnModel, SpendModel
from tillhouse.models.demand import DemandForecast
from tillhouse.models.recommendations import Recommender
from tillhouse.plans.dataset import Dataset
from tillhouse.session import new_scratch_path

DEMAND_CUT_OFF = date(2023, 12, 3)
CUSTOMER_CUT_OFF = date(2023, 10, 2)


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cut_off: date = DEMAND_CUT_OFF,
) -> DataFrame:
    """Forecast each product's unit sales for the four weeks after the cut-off."""
    model = DemandForecast(spark, location or new_scratch_path(spark, "model"))
    return model.backtest(Dataset(spark, data_dir).orders(), cut_off)


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cut_off: date = CUSTOMER_CUT_OFF,
) -> DataFrame:
    """Predict each buyer's probability of placing no order in the 90 days after the cut-off."""
    model = ChurnModel(spark, location or new_scratch_path(spark, "model"))
    return model.backtest(Dataset(spark, data_dir).orders(), cut_off)


def customer_value_prediction(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cut_off: date = CUSTOMER_CUT_OFF,
) -> DataFrame:
    """Predict each buyer's spend in the 90 days after the cut-off."""
    model = SpendModel(spark, location or new_scratch_path(spark, "model"))
    return model.backtest(Dataset(spark, data_dir).orders(), cut_off)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cut_off: date = CUSTOMER_CUT_OFF,
) -> DataFrame:
    """Recommend ten products per buyer, excluding those they had purchased by the cut-off."""
    model = Recommender(spark, location or new_scratch_path(spark, "model"))
    return model.backtest(Dataset(spark, data_dir).orders(), cut_off)


def customer_clusters(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Assign each buyer to one of seven clusters based on recency, frequency and spend."""
    model = CustomerClusters(spark, location or new_scratch_path(spark, "model"))
    features = compute_customer_measures(Dataset(spark, data_dir).orders())
    model.train(features)
    return model.assign(features)
