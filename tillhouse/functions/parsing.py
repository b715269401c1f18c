"""Strict casting of raw values to their target column types.

Spark's casts are lenient: they read ``2020`` as a date, ``y`` as true and ``1d`` as a number.
Ingestion should reject such values, so strings must first match the target type's regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

_PATTERNS = {
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"true|false",
}


def parse_as(text: Column, target_type: str) -> Column:
    """Parse a string as the Spark type ``target_type``, returning null if it is invalid."""
    value = text.try_cast(target_type)
    is_valid = text.rlike(rf"\A({_PATTERNS[target_type]})\z")
    if target_type == "double":
        is_valid &= F.abs(value) < float("inf")
    if target_type == "date":
        is_valid &= ~text.startswith("0000")
    return when(is_valid, value)


def convert_type(value: Column, source_type: str, target_type: str) -> Column:
    """Convert a value from any source type to ``target_type``, returning null if it is invalid.

    Timestamps are truncated to dates. Numbers convert to integers only without a fractional part.
    """
    if source_type == target_type or target_type == "string":
        return value.cast(target_type)
    if target_type == "date" and source_type.startswith("timestamp"):
        return value.cast(target_type)
    if target_type == "bigint" and source_type.startswith(
        ("float", "double", "decimal")
    ):
        return when(value.try_cast(target_type) == value, value.try_cast(target_type))
    return parse_as(value.cast("string"), target_type)
