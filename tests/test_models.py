"""Models beat their baselines on held-out orders, see nothing of them, and can be reused."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import bronze, connect_duckdb, sample_dir, values
from tillhouse.entities import ORDER
from tillhouse.models.clusters import MEASURES, CustomerClusters
from tillhouse.models.customers import ChurnModel, SpendModel
from tillhouse.models.demand import DemandForecast
from tillhouse.models.recommendations import Recommender
from tillhouse.plans import models
from tillhouse.plans.dataset import Dataset
from tillhouse.plans.models import CUSTOMER_CUT_OFF, DEMAND_CUT_OFF
from tillhouse.session import run_in_parallel

MODELS = [DemandForecast, ChurnModel, SpendModel, Recommender]
CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]


def split_orders(data_dir: str, cut_off: date, condition: str) -> list[pd.DataFrame]:
    """The orders that meet the condition: those up to the cut-off, and the rest of 2023."""
    connection = connect_duckdb(data_dir, "current_orders")
    periods = (
        f"<= '{cut_off}'",
        f"BETWEEN '{cut_off + timedelta(1)}' AND '2023-12-31'",
    )
    return [
        connection.sql(
            f"FROM current_orders WHERE {condition} AND transaction_date {period}"
        ).df()
        for period in periods
    ]


def to_indexed_pandas(result, key: str) -> pd.DataFrame:
    return result.toArrow().to_pandas().set_index(key).sort_index()


def quality(model) -> dict:
    return {metric: figures for metric, *figures in model.quality.read().collect()}


def area_under_roc(scores: pd.Series, positive: np.ndarray) -> float:
    return (scores.rank()[positive].mean() - (positive.sum() + 1) / 2) / (
        ~positive
    ).sum()


def assert_valid_offers(offers: pd.DataFrame, past: pd.DataFrame) -> None:
    offers = offers.sort_values(["customer_id", "place"])
    by_customer = offers.groupby("customer_id")
    owned = past.groupby("customer_id").product_id
    available = (past.product_id.nunique() - owned.nunique()).clip(upper=10)
    assert (
        by_customer.product_id.nunique().to_dict() == available[available > 0].to_dict()
    )
    assert len(offers) == available.sum()
    assert (offers.place == by_customer.cumcount() + 1).all()
    assert np.isfinite(offers.score).all() and not (by_customer.score.diff() > 0).any()
    assert offers.product_id.isin(past.product_id).all()
    assert offers.merge(past, on=CUSTOMER_PRODUCT_KEY).empty


def test_the_demand_forecast_beats_the_last_four_weeks(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    past, later = split_orders(
        data_dir, DEMAND_CUT_OFF, "product_id NOTNULL AND quantity > 0"
    )
    found = to_indexed_pandas(
        models.demand_forecast(spark, data_dir, str(tmp_path)), "product_id"
    )
    recent = past.quantity.where(past.transaction_date >= "2023-11-06", 0)
    assert (
        found.units_last_28.to_dict() == recent.groupby(past.product_id).sum().to_dict()
    )

    sold = later.groupby("product_id").quantity.sum().reindex(found.index, fill_value=0)
    errors = [
        (guess - sold).abs().mean()
        for guess in (found.forecast_units, found.units_last_28)
    ]
    assert errors[0] <= 0.9 * errors[1]
    assert found.forecast_units.sum() == pytest.approx(sold.sum(), rel=0.2)
    reported = quality(DemandForecast(spark, str(tmp_path)))
    assert reported["mean_absolute_error"] == pytest.approx(errors)


def test_churn_is_ranked_as_well_as_by_recency_and_is_calibrated(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    past, later = split_orders(data_dir, CUSTOMER_CUT_OFF, "customer_id NOTNULL")
    found = to_indexed_pandas(
        models.churn_prediction(spark, data_dir, str(tmp_path)), "customer_id"
    )
    idle = (
        pd.Timestamp(CUSTOMER_CUT_OFF)
        - past.groupby("customer_id").transaction_date.max()
    )
    assert found.recency.to_dict() == idle.dt.days.to_dict()

    churned = ~found.index.isin(later.customer_id)
    areas = [
        area_under_roc(score, churned)
        for score in (found.churn_probability, found.recency)
    ]
    errors = [((found.churn_probability - churned) ** 2).mean(), churned.var()]
    assert areas[0] >= areas[1] - 0.005
    assert errors[0] <= 0.75 * errors[1]
    assert quality(ChurnModel(spark, str(tmp_path))) == {
        "area_under_roc": pytest.approx(areas, abs=1e-3),
        "mean_squared_error": pytest.approx(errors),
    }


def test_predicted_spend_finds_better_customers_than_past_spend(spark, tmp_path):
    data_dir = sample_dir("sf0.1")
    past, later = split_orders(data_dir, CUSTOMER_CUT_OFF, "customer_id NOTNULL")
    found = to_indexed_pandas(
        models.customer_value_prediction(spark, data_dir, str(tmp_path)), "customer_id"
    )
    assert (
        found.past_spend.to_dict()
        == (past.groupby("customer_id").cents.sum() / 100).to_dict()
    )

    spent = (
        later.groupby("customer_id")
        .total_amount.sum()
        .reindex(found.index, fill_value=0)
    )
    captured = [
        spent[guess.nlargest(len(found) // 10).index].sum()
        for guess in (found.predicted_spend, found.past_spend)
    ]
    assert captured[0] > 1.05 * captured[1]
    assert found.predicted_spend.sum() == pytest.approx(spent.sum(), rel=0.25)
    reported = quality(SpendModel(spark, str(tmp_path)))
    assert reported["top_tenth_spend"] == pytest.approx(captured, rel=0.01)


def test_recommendations_are_bought_more_often_than_best_sellers(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    identified = "customer_id NOTNULL AND product_id NOTNULL"
    past, later = split_orders(data_dir, CUSTOMER_CUT_OFF, identified)
    offers = (
        models.product_recommendations(spark, data_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert_valid_offers(offers, past)

    buyers = past.groupby("product_id").customer_id.nunique()
    best_sellers = buyers.sort_values(ascending=False, kind="stable").index
    popular = [
        (customer, product)
        for customer, owned in past.groupby("customer_id").product_id
        for product in best_sellers[~best_sellers.isin(owned)][:10]
    ]
    hits = [
        offered.merge(later, on=CUSTOMER_PRODUCT_KEY).customer_id.nunique()
        for offered in (offers, pd.DataFrame(popular, columns=CUSTOMER_PRODUCT_KEY))
    ]
    assert hits[0] >= 1.4 * hits[1]
    assert quality(Recommender(spark, str(tmp_path))) == {
        "customers_who_bought_one": hits
    }


def test_customers_who_own_nearly_everything_get_what_is_left(spread_spark, odd_dir):
    identified = "customer_id NOTNULL AND product_id NOTNULL"
    past, _ = split_orders(odd_dir, CUSTOMER_CUT_OFF, identified)
    offers = models.product_recommendations(spread_spark, odd_dir).toArrow().to_pandas()
    assert_valid_offers(offers, past)
    assert len(offers) < 10 * past.customer_id.nunique()


def test_clusters_are_tighter_than_the_fixed_segments(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    result = models.customer_clusters(spark, data_dir, str(tmp_path))
    found = to_indexed_pandas(result, "customer_id")
    statement = """
        SELECT customer_id, min(days_ago) AS recency, frequency, monetary, customer_segment
        FROM current_orders JOIN rfm_segmentation USING (customer_id) GROUP BY ALL ORDER BY 1
    """
    connection = connect_duckdb(data_dir, "current_orders", "rfm_segmentation")
    expected = connection.sql(statement).df().set_index("customer_id")
    pd.testing.assert_frame_equal(found[list(MEASURES)], expected[list(MEASURES)])

    logs = np.log1p(found[list(MEASURES)])
    points = (logs - logs.mean()) / logs.std(ddof=0)
    learned, fixed = (
        ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        for labels in (found.cluster_id, expected.customer_segment)
    )
    assert learned <= 0.75 * fixed
    means = points.groupby(found.cluster_id).mean()
    assert list(means.index) == list(range(7))
    nearest = (
        ((points.to_numpy()[:, None] - means.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (nearest == found.cluster_id).mean() >= 0.98

    few = result.orderBy("customer_id").limit(20)
    reassigned = CustomerClusters(spark, str(tmp_path)).assign(few.drop("cluster_id"))
    assert values(reassigned) == values(few)


@pytest.mark.parametrize("model", MODELS)
def test_later_orders_change_nothing_and_the_stored_model_scores_alike(
    spark, odd_dir, tmp_path, model
):
    orders = Dataset(spark, odd_dir).orders()
    inputs = {
        "all": orders,
        "past": orders.where(col("transaction_date") <= CUSTOMER_CUT_OFF),
    }

    def backtest(name: str) -> list:
        return values(
            model(spark, str(tmp_path / name)).backtest(inputs[name], CUSTOMER_CUT_OFF)
        )

    from_all, from_past = run_in_parallel(spark, backtest, inputs)
    assert from_all == from_past
    assert all(0 <= row[-1] < float("inf") for row in from_all)
    stored = model(spark, str(tmp_path / "all"))
    assert (
        values(stored.predict(stored.summarize(orders), CUSTOMER_CUT_OFF)) == from_all
    )


@pytest.mark.parametrize("days_of_history", [[], [0], [0, 100], [0, 300, 400], [400]])
def test_models_cope_with_next_to_no_history(spark, tmp_path, days_of_history):
    days = [
        {"transaction_date": CUSTOMER_CUT_OFF - timedelta(n)} for n in days_of_history
    ]
    orders = bronze(spark, ORDER, days)

    def predicted_rows(model) -> int:
        trained = model(spark, str(tmp_path / model.__name__))
        return trained.backtest(orders, CUSTOMER_CUT_OFF).dropna().count()

    assert run_in_parallel(spark, predicted_rows, MODELS) == [min(len(days), 1)] * 3 + [
        0
    ]


def test_a_placeholder_date_does_not_pass_for_a_year_of_history(spark, tmp_path):
    days = [date(1970, 1, 1), *(DEMAND_CUT_OFF - timedelta(n) for n in range(200))]
    sales = [
        {"transaction_date": day, "product_id": id_}
        for day in days
        for id_ in (1, 2, 2, 2)
    ]
    model = DemandForecast(spark, str(tmp_path))
    forecast = model.backtest(bronze(spark, ORDER, sales), DEMAND_CUT_OFF)
    assert values(forecast, "forecast_units") == pytest.approx([28, 84], rel=0.15)


def test_clustering_copes_with_odd_and_empty_tables(spark, odd_dir, empty_dir):
    assert set(values(models.customer_clusters(spark, odd_dir), "cluster_id")) <= set(
        range(7)
    )
    assert models.customer_clusters(spark, empty_dir).isEmpty()
