"""Register tables and views in the Spark catalog so they can be queried by name, not path."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import to_ddl
from tillhouse.session import run_in_parallel

BUCKETED_DATABASE = "silver"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _location_clause(path: str) -> str:
    return "LOCATION '" + path.replace("'", r"\'") + "'"


def parquet_relation(path: str) -> str:
    """Format a Parquet path for use in a SQL FROM clause."""
    return f"parquet.{_quote_identifier(path)}"


def _create_database(spark: SparkSession, database: str, root: str) -> None:
    path = f"{root}/{database}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {_location_clause(path)}"
    )


def publish_views(
    spark: SparkSession, database: str, root: str, views: dict[str, str]
) -> None:
    """Create or replace a view for each query, creating the database under ``root`` if needed."""
    _create_database(spark, database, root)
    statements = [
        f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{_quote_identifier(name)} AS {query}"
        for name, query in views.items()
    ]
    run_in_parallel(spark, spark.sql, statements)


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int, root: str
) -> None:
    """Write a new Parquet folder for the table at ``root``, with one file per bucket.

    Spark only supports bucketing for catalog tables, so the write goes through a staging table.
    The staging table is external, so dropping it preserves the data files.
    """
    _create_database(df.sparkSession, BUCKETED_DATABASE, f"{root}/catalog")
    staging_table = f"{BUCKETED_DATABASE}.staged_{uuid.uuid4().hex}"
    writer = df.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
    writer.saveAsTable(staging_table, "parquet", path=path)
    df.sparkSession.sql(f"DROP TABLE {staging_table}")


def get_bucketed_table_name(root: str, subdir: str) -> str:
    """Return the catalog name for a bucketed folder under ``root``. Names sort by version."""
    table_id = uuid.uuid5(uuid.NAMESPACE_URL, root).hex
    return f"{BUCKETED_DATABASE}.base_{table_id}_{subdir.partition('/')[0]}"


def register_bucketed_table(
    spark: SparkSession,
    root: str,
    subdir: str,
    fields: dict[str, str],
    keys: Sequence[str],
    num_buckets: int,
) -> str:
    """Register :func:`write_bucketed` output as a table so joins on its keys do not shuffle it.

    The previous version stays registered because views may still reference it. Older catalog
    entries are dropped.
    """
    name = get_bucketed_table_name(root, subdir)
    if not spark.catalog.tableExists(name):
        _create_database(spark, BUCKETED_DATABASE, f"{root}/catalog")
        pattern = get_bucketed_table_name(root, "*").partition(".")[2]
        existing = spark.sql(
            f"SHOW TABLES IN {BUCKETED_DATABASE} LIKE '{pattern}'"
        ).collect()
        for stale_table in sorted(row.tableName for row in existing)[:-1]:
            spark.sql(f"DROP TABLE IF EXISTS {BUCKETED_DATABASE}.{stale_table}")
        layout = f"CLUSTERED BY ({', '.join(keys)}) INTO {num_buckets} BUCKETS"
        location = _location_clause(f"{root}/{subdir}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(fields)}) USING parquet {layout} {location}"
        )
    return name
