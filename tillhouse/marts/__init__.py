"""Business reports over the star schema.

Every mart is a function that takes DataFrames and returns a DataFrame. ``orders`` has one row per
transaction; ``customers`` and ``products`` have one row per non-null id. A mart that takes a
dimension includes only the orders that match it, unless its docstring says otherwise. Marts that
share aggregates take them as input from :mod:`tillhouse.marts.totals`.
"""
