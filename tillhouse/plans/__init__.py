"""Ready-to-run jobs over a directory of bronze and landing tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist tables write
them under ``location``, which defaults to a new directory in the shared scratch space.
"""
