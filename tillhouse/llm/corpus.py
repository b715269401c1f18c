"""Corpus table reader and column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, xxhash64

WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``conversations`` or ``embeddings`` from a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    """Return the document ID as a bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the text as binary so Python tasks do not fail on invalid UTF-8."""
    return text_or_empty().cast("binary").alias("text")


def row_hash() -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64(text_or_empty()).alias("row_hash")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check fold membership using the CRC-32 of the ID string. Null IDs belong to no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: list[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns with the same names."""
    return df.withColumns({name: struct_col[name] for name in field_names})
