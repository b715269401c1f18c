"""Warehouse layers: bronze (raw data), silver (current state) and gold (star schema)."""
