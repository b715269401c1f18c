"""Tillhouse: a PySpark retail data warehouse, from file ingestion to reports and models."""

__version__ = "0.1.0"
