"""An SCD Type 2 star schema linking each order to the dimension versions effective on its date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    greatest,
    isnull,
    lit,
    unix_date,
    when,
)

from tillhouse.entities import CUSTOMER, ORDER, PRODUCT, Entity
from tillhouse.operators.asof import join_as_of
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import find_frequent_keys
from tillhouse.warehouse.snapshots import SnapshotStore

_DIMENSION_ATTRIBUTES = {
    CUSTOMER: ["country", "customer_type"],
    PRODUCT: ["category", "price"],
}


def write_scd2_tables(
    orders_df: DataFrame,
    histories: dict[Entity, DataFrame],
    snapshot_store: SnapshotStore,
    traffic: DataFrame | None = None,
) -> None:
    """Write the SCD Type 2 dimensions and the order facts that reference them as one snapshot.

    Hot customer and product keys are detected from ``traffic`` (default: ``orders_df``). If the
    orders are not materialized, pass the bronze rows, which only require a two-column scan.
    """
    fact_df = orders_df.select(*ORDER.gold_columns)
    hot_keys = find_frequent_keys(
        orders_df if traffic is None else traffic, [dim.key for dim in histories]
    )
    with snapshot_store.writing() as write_table:
        for entity, history_df in histories.items():
            fact_df = join_dimension_version(
                fact_df,
                write_table(entity.gold_name, history_df),
                entity,
                hot_keys[entity.key],
            )
        write_table(ORDER.gold_name, fact_df)


def join_dimension_version(
    orders_df: DataFrame,
    history_df: DataFrame,
    entity: Entity,
    hot_keys: Sequence | None = None,
) -> DataFrame:
    """Join each order to one customer or product version and record the match type.

    ``in_force`` orders get the latest version starting on or before the order date. Orders that
    predate the first version (``arrived_late``) get that version, ``undated`` orders get the
    latest, and ``unknown`` orders get none.

    A single as-of join covers every case: first versions are backdated to before the start of the
    history, and undated orders are looked up at its end. For ``hot_keys``, see :func:`join_as_of`.
    """
    valid_from, valid_to = (
        col(name).cast("date") for name in ("valid_from", "valid_to")
    )
    date_bounds = history_df.agg(
        F.min(unix_date(valid_from)), F.max(unix_date(valid_from))
    ).first()
    min_date, max_date = (
        date_from_unix_date(lit(epoch_day or 0)) for epoch_day in date_bounds
    )
    version_col = f"{entity.name}_version"
    order_date = col("transaction_date")

    def select_versions(condition: Column, effective_date: Column) -> DataFrame:
        return history_df.filter(condition).select(
            entity.key,
            effective_date.alias("listed_on"),
            valid_from.alias("began_on"),
            col("version_number").alias(version_col),
            *_DIMENSION_ATTRIBUTES[entity],
        )

    is_first = col("version_number") == 1
    # The join only distributes a hot key up to the latest listed_on, so always emit a row at max_date.
    use_valid_from = (~is_first | (valid_from == max_date)) & ~valid_to.eqNullSafe(
        valid_from
    )
    timeline_dfs = [
        select_versions(is_first, min_date - 1),
        select_versions(use_valid_from, valid_from),
    ]
    lookup_date = greatest(coalesce(order_date, max_date), min_date - 1)
    joined_df = join_as_of(
        orders_df,
        union_all(timeline_dfs),
        entity.key,
        lookup_date,
        "listed_on",
        how="left",
        hot_keys=hot_keys,
    )
    match_type = (
        when(isnull(version_col), "unknown")
        .when(order_date.isNull(), "undated")
        .when(col("began_on") <= order_date, "in_force")
        .otherwise("arrived_late")
    )
    return joined_df.select(
        *orders_df.columns,
        match_type.alias(f"{entity.name}_match"),
        version_col,
        *_DIMENSION_ATTRIBUTES[entity],
    )
