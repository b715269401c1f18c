"""Models trained on orders: demand, churn, customer value, recommendations and clustering.

Each model persists its fitted parameters in small Parquet tables under its location, so that
another job can load them for scoring.
"""
