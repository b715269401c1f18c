"""Track out-of-stock episodes for active products from the inventory feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull

from tillhouse.entities import LINEAGE_FIELDS, LOAD_ORDER, to_ddl
from tillhouse.functions.cleansing import floor_count
from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import lookup
from tillhouse.operators.latest import load_position
from tillhouse.operators.ordering import add_row_numbers, add_running_totals
from tillhouse.streaming.live import LiveTable
from tillhouse.warehouse.tables import KeyedTable

_UPDATE_FIELDS = {"product_id": "bigint", "is_out": "boolean"} | LINEAGE_FIELDS
_EPISODE_FIELDS = {
    "product_id": "bigint",
    "episode_number": "bigint",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "updates": "bigint",
}
# Load position of the update that started an episode.
_START_FIELD = {
    "start": f"struct<{to_ddl({name: LINEAGE_FIELDS[name] for name in LOAD_ORDER})}>"
}


def extract_stock_updates(bronze_products_df: DataFrame) -> DataFrame:
    """Return updates with a non-null product ID, flagging active products that are out of stock."""
    is_out = col("is_active").eqNullSafe(True) & (
        floor_count(col("stock_quantity")) == 0
    )
    valid_df = bronze_products_df.filter(col("product_id").isNotNull())
    return valid_df.withColumn("is_out", is_out).select(*_UPDATE_FIELDS)


def build_stock_out_episodes(updates_df: DataFrame) -> DataFrame:
    """Group each product's consecutive out-of-stock updates into numbered episodes.

    Expects deduplicated output of :func:`extract_stock_updates`. Uses gaps and islands: an
    episode's updates, and the one that ends it, share the same count of preceding in-stock updates.
    That count is a distributed running total, so a hot key's history is never sorted in one task.
    """
    is_out = col("is_out")
    ingested_at = col("ingestion_timestamp")
    in_stock = (~is_out).cast("int")
    episodes_df = (
        add_running_totals(
            updates_df, LOAD_ORDER, {"in_stock": in_stock}, ["product_id"]
        )
        .groupBy("product_id", (col("running_in_stock") - in_stock).alias("run"))
        .agg(
            F.min(load_position()).alias("start"),
            F.max(when(~is_out, ingested_at)).alias("ended_at"),
            count_if(is_out).alias("updates"),
        )
        .filter(col("updates") > 0)
    )
    numbered_df = add_row_numbers(episodes_df, ["run"], ["product_id"])
    derived_columns = {
        "episode_number": col("position"),
        "started_at": col("start.ingestion_timestamp"),
    }
    return numbered_df.withColumns(derived_columns).select(*_EPISODE_FIELDS, "start")


class StockOuts(LiveTable):
    """Out-of-stock episodes per product; ``ended_at`` is null for an ongoing episode.

    A late update can split an old episode, so the update history is retained. Each product in a
    batch is recomputed from the last in-stock update before its earliest update in that batch;
    earlier episodes are unaffected. Episodes never merge, so an upsert is sufficient.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.updates = KeyedTable(
            spark, f"{location}/updates", _UPDATE_FIELDS, ["product_id", *LOAD_ORDER]
        )
        fields = _EPISODE_FIELDS | _START_FIELD
        keys = ["product_id", "episode_number"]
        self.episodes = KeyedTable(spark, f"{location}/episodes", fields, keys)

    def prepare(self, bronze_products_df: DataFrame) -> DataFrame:
        return extract_stock_updates(bronze_products_df)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.updates.merge(batch_df.distinct(), batch_id)
        if self.updates.version(batch_id - 1).rows:
            self.episodes.merge(self._unsettled_episodes(batch_id), batch_id)
        else:
            self.episodes.merge(
                build_stock_out_episodes(self.updates.changes(batch_id)), batch_id
            )

    def read(self) -> DataFrame:
        return self.episodes.read().select(*_EPISODE_FIELDS)

    def _unsettled_episodes(self, batch_id: int) -> DataFrame:
        key = "product_id"
        position = load_position()
        restart_position = col("restart")
        min_position = F.min(position).alias("earliest")
        affected_df = materialize(
            self.updates.changes(batch_id).groupBy(key).agg(min_position)
        )
        history_df = self.updates.matching(affected_df, batch_id, [key])
        restarts_df = materialize(
            lookup(history_df.filter(~col("is_out")), affected_df, key)
            .filter(position < col("earliest"))
            .groupBy(key)
            .agg(F.max(position).alias("restart"))
        )
        replay_df = lookup(history_df, restarts_df, key, "left").filter(
            restart_position.isNull() | (position > restart_position)
        )
        prior_counts_df = (
            lookup(
                self.episodes.matching(restarts_df, batch_id - 1, [key]),
                restarts_df,
                key,
            )
            .groupBy(key)
            .agg(count_if(col("start") < restart_position).alias("settled"))
        )
        episodes_df = lookup(
            build_stock_out_episodes(materialize(replay_df)),
            prior_counts_df,
            key,
            "left",
        )
        return episodes_df.withColumn(
            "episode_number", col("episode_number") + zeroifnull("settled")
        )
