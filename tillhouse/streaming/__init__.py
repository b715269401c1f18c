"""Tables maintained incrementally from the bronze change feeds.

There are no watermarks, because a correction may arrive years after its order. State is stored in
keyed Parquet tables, and results do not depend on batch sizes, arrival order or restarts.
"""
