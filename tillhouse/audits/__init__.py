"""Audit reports for data quality, change history and reconciliation between layers."""
