"""Live revenue by country and category, from the order, customer and product feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.entities import CUSTOMER, ORDER, PRODUCT
from tillhouse.operators.frames import materialize, materialize_with_count, union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.upsert import get_unmatched_rows
from tillhouse.session import run_in_parallel, new_scratch_path
from tillhouse.streaming.live import LatestRecordsTable, LiveTable, OrderTotals


class CountryCategorySales(LiveTable):
    """Order count and revenue by current customer country and product category.

    An order is counted once both dimension rows exist, however late they arrive, and is reassigned
    when either attribute changes. Each batch retracts the affected orders from their old groups and
    adds them to their new ones; other orders are not reprocessed.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        order_columns = ["customer_id", "product_id", "total_amount"]
        group_fields = {"country": "string", "category": "string"}
        self.orders = LatestRecordsTable(
            spark, f"{location}/orders", ORDER, order_columns
        )
        self.customers = LatestRecordsTable(
            spark, f"{location}/customers", CUSTOMER, ["country"]
        )
        self.products = LatestRecordsTable(
            spark, f"{location}/products", PRODUCT, ["category"]
        )
        self.totals = OrderTotals(spark, f"{location}/totals", group_fields)
        self._feeds = (self.orders, self.customers, self.products)

    def prepare(
        self, orders_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
    ) -> DataFrame:
        """Union the feeds so the totals have a single writer. Each feed keeps its own offset."""
        orders_df, customers_df, products_df = (
            table.candidates(stream_df).withColumn("feed", lit(table.entity.name))
            for table, stream_df in zip(
                self._feeds, (orders_df, customers_df, products_df)
            )
        )
        combined_df = orders_df.unionByName(customers_df, allowMissingColumns=True)
        return combined_df.unionByName(products_df, allowMissingColumns=True)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stage the batch partitioned by feed so its sources are read once, not once per table.
        staging_path = new_scratch_path(self.spark, "batch")
        batch_df.write.parquet(staging_path, partitionBy="feed")
        batch_df = self.spark.read.schema(batch_df.schema).parquet(staging_path)

        def upsert_feed(table: LatestRecordsTable) -> None:
            feed_df = batch_df.filter(col("feed") == table.entity.name)
            table.absorb(feed_df.select(*table.fields), batch_id)

        run_in_parallel(self.spark, upsert_feed, self._feeds)
        reassigned_dfs = self._moved_orders(batch_id)
        after_df = self._labelled(
            union_all([self.orders.changes(batch_id), *reassigned_dfs]), batch_id
        )
        before_df = self._labelled(
            union_all([self.orders.replaced(batch_id), *reassigned_dfs]), batch_id - 1
        )
        self.totals.adjust(after_df, before_df, batch_id)

    def read(self) -> DataFrame:
        return self.totals.occupied()

    def _moved_orders(self, batch_id: int) -> list[DataFrame]:
        """Return unchanged orders whose country or category changed, without duplicates.

        Stored orders are scanned only for dimensions with at least one changed attribute.
        """
        if not self.orders.version(batch_id - 1).rows:
            return []
        affected_dfs = [self.orders.changes(batch_id)]
        for table, attribute in (
            (self.customers, "country"),
            (self.products, "category"),
        ):
            # Most updates, such as stock changes, do not affect the grouping attribute.
            key, version_dfs = table.entity.key, (
                table.changes(batch_id),
                table.replaced(batch_id),
            )
            after_df, before_df = (df.select(key, attribute) for df in version_dfs)
            changed_keys_df, count = materialize_with_count(
                after_df.subtract(before_df).select(key)
            )
            if count:
                key_filter = partial(
                    lookup, dimension=changed_keys_df, key=key, how="left_semi"
                )
                orders_df = self.orders.read(batch_id - 1, key_filter)
                affected_dfs.append(
                    materialize(
                        get_unmatched_rows(
                            orders_df, union_all(affected_dfs), [ORDER.key]
                        )
                    )
                )
        return affected_dfs[1:]

    def _labelled(self, orders_df: DataFrame, batch_id: int) -> DataFrame:
        countries_df = self.customers.read(batch_id).select("customer_id", "country")
        categories_df = self.products.read(batch_id).select("product_id", "category")
        return lookup(
            lookup(orders_df, countries_df, "customer_id"), categories_df, "product_id"
        )
