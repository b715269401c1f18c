"""Readers for bronze history stored as ``raw_<entity>.parquet`` tables in one directory."""

import re

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import Entity, to_ddl
from tillhouse.operators.frames import read_parquet

# By default, a file stream skips files timestamped over a week before the newest it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def get_bronze_path(data_dir: str, entity: Entity) -> str:
    """Return the path of the entity's bronze table under ``data_dir``."""
    return f"{data_dir}/raw_{entity.name}.parquet"


def read_bronze(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read a bronze table with its declared schema."""
    return read_parquet(spark, get_bronze_path(data_dir, entity), entity.bronze_fields)


def stream_bronze(
    spark: SparkSession, path: str, entity: Entity, **options: str
) -> DataFrame:
    """Read a bronze file, directory or glob pattern as an append-only stream.

    ``options`` are passed to the file source, for example ``maxBytesPerTrigger``.
    """
    # The file source accepts a single file only when its path is a glob pattern.
    glob_pattern = re.sub(r"(\w)/*$", r"[\1]", path)
    reader = spark.readStream.schema(to_ddl(entity.bronze_fields)).options(
        **UNLIMITED_FILE_AGE_OPTIONS | options
    )
    return reader.parquet(glob_pattern)


def get_loaded_files(bronze_df: DataFrame) -> DataFrame:
    """Return the distinct source files of the bronze rows as ``file_name``."""
    return bronze_df.select(bronze_df["source_file_name"].alias("file_name")).distinct()
