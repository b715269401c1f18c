"""Standardize country, category, channel and payment method labels across the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    lower,
    nullif,
    struct,
    trim,
)

from tillhouse.entities import CUSTOMER, ORDER, PRODUCT
from tillhouse.operators.frames import materialize, union_all
from tillhouse.operators.joins import lookup
from tillhouse.session import run_in_parallel
from tillhouse.warehouse.gold import StarSchema
from tillhouse.warehouse.snapshots import SnapshotStore

MAPPING_TABLE_NAME = "label_mapping"
_LABEL_COLUMNS = {
    ORDER: ["store_type", "payment_method"],
    CUSTOMER: ["country"],
    PRODUCT: ["category"],
}


def build_label_mapping(spellings_df: DataFrame) -> DataFrame:
    """Map each ``attribute`` and ``spelling`` pair to a ``standard_label``.

    Spellings are grouped ignoring case and surrounding spaces. Each group's label is its most
    frequent spelling, trimmed, with ties broken in ascending order. Blank spellings map to null.
    """
    counts_df = materialize(
        spellings_df.dropna()
        .groupBy("attribute", "spelling")
        .agg(count("*").alias("row_count"))
    ).withColumn("alike", lower(trim("spelling")))
    most_frequent = F.min(struct(-col("row_count"), "spelling"))["spelling"]
    labels_df = counts_df.groupBy("attribute", "alike").agg(
        nullif(trim(most_frequent), lit("")).alias("standard_label"),
        F.sum("row_count").alias("label_rows"),
    )
    return counts_df.join(labels_df, ["attribute", "alike"]).drop("alike")


def write_conformed_tables(star: StarSchema, store: SnapshotStore) -> None:
    """Write the label mapping and the conformed orders, customers and products as one snapshot."""
    dfs = run_in_parallel(
        store.spark, materialize, [star.orders, star.customers, star.products]
    )
    tables = dict(zip(_LABEL_COLUMNS, dfs))
    spellings_df = union_all(
        df.filter(isnotnull(entity.key)).unpivot(
            [], _LABEL_COLUMNS[entity], "attribute", "spelling"
        )
        for entity, df in tables.items()
    )
    with store.writing() as write_table:
        mapping_df = write_table(MAPPING_TABLE_NAME, build_label_mapping(spellings_df))
        for entity, df in tables.items():
            for name in _LABEL_COLUMNS[entity]:
                lookup_df = mapping_df.filter(col("attribute") == name).select(
                    "spelling", "standard_label"
                )
                df = lookup(df, lookup_df.toDF(name, "label"), name, "left")
                df = df.withColumn(name, col("label")).drop("label")
            write_table(entity.gold_name, df)
