"""Test that sketch-based estimates stay within their error bounds of the exact results."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.support import connect_duckdb, sample_dir
from tillhouse.plans import customers


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, odd_dir, empty_dir) -> str:
    return {"sample": sample_dir("sf0.1"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


@pytest.fixture(scope="module")
def exact(data_dir):
    """Return a SQL runner for ``orders``: current orders with customer and product attributes."""
    connection = connect_duckdb(data_dir, "described_orders")
    connection.execute("CREATE TABLE orders AS FROM described_orders")
    return lambda query: connection.sql(query).fetchall()


def assert_within_tolerance(estimate: int, exact_count: int) -> None:
    assert abs(estimate - exact_count) <= (
        max(2, 0.05 * exact_count) if exact_count else 0
    )


def test_approx_rfm_scores_are_within_error_bounds(spark, data_dir, exact):
    expected_metrics = exact("""
        SELECT customer_id, DATE '2023-12-31' - max(transaction_date), count(*), sum(cents) / 100
        FROM orders WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
        GROUP BY 1 ORDER BY 1
        """)
    result = customers.approx_rfm_scores(spark, data_dir)
    rows = sorted(result.collect())
    assert [row[:4] for row in rows] == expected_metrics
    scores_pdf = pd.DataFrame(rows, columns=result.columns)
    tolerance = 0.01 + 1 / max(len(rows), 1)
    metrics = {
        "r_score": -scores_pdf.recency,
        "f_score": scores_pdf.frequency,
        "m_score": scores_pdf.monetary,
    }
    for score_col, metric in metrics.items():
        pct_rank = (metric.rank(method="min") - 1) / len(rows)
        lower, upper = (
            np.clip(1 + (5 * (pct_rank + offset)) // 1, 1, 5)
            for offset in (-tolerance, tolerance)
        )
        assert scores_pdf[score_col].between(lower, upper).all()
        scores_by_metric = scores_pdf[score_col].groupby(metric)
        assert (scores_by_metric.nunique() == 1).all()
        assert scores_by_metric.first().is_monotonic_increasing
