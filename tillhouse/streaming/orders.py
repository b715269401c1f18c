"""Live tables built from the order feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from tillhouse.audits.reconciliation import ON_TIME_DAYS
from tillhouse.entities import ORDER
from tillhouse.functions.dates import days_between, load_date
from tillhouse.functions.money import percent
from tillhouse.operators.frames import materialize
from tillhouse.streaming.live import LatestRecordsTable, LiveTable, OrderTotals
from tillhouse.warehouse.silver import is_valid, get_validation_rules
from tillhouse.warehouse.tables import KeyedTable


class SilverOrders(LiveTable):
    """Current orders with their lineage. A late-arriving older row never overwrites a newer one."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.orders = LatestRecordsTable(
            spark, f"{location}/orders", ORDER, ORDER.silver_columns
        )

    def prepare(self, bronze_orders_df: DataFrame) -> DataFrame:
        return self.orders.candidates(bronze_orders_df)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.orders.absorb(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.orders.read()


class DailyChannelSales(LiveTable):
    """Orders, units and revenue per day and channel. A correction retracts the previous version."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        group_fields = {"transaction_date": "date", "store_type": "string"}
        columns = [*group_fields, "quantity", "total_amount"]
        self.orders = LatestRecordsTable(spark, f"{location}/orders", ORDER, columns)
        self.totals = OrderTotals(spark, f"{location}/totals", group_fields, ["units"])

    def prepare(self, bronze_orders_df: DataFrame) -> DataFrame:
        return self.orders.candidates(bronze_orders_df)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.orders.absorb(batch_df, batch_id)
        units = {"units": col("quantity")}
        added_df = self.orders.changes(batch_id).withColumns(units)
        self.totals.adjust(
            added_df, self.orders.replaced(batch_id).withColumns(units), batch_id
        )

    def read(self) -> DataFrame:
        return self.totals.occupied()


class CustomerValue(LiveTable):
    """Each customer's first and last purchase date, order count and spend, from dated orders.

    Min and max dates cannot be retracted when an order is corrected, so each batch updates daily
    totals per customer and recomputes the affected customers from those. The work per customer is
    bounded by the number of days, regardless of order volume.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        columns = ["customer_id", "transaction_date", "total_amount"]
        fields = {
            "customer_id": "bigint",
            "first_purchase_date": "date",
            "last_purchase_date": "date",
            "frequency": "bigint",
            "monetary": "double",
        }
        group_fields = {"customer_id": "bigint", "transaction_date": "date"}
        self.orders = LatestRecordsTable(spark, f"{location}/orders", ORDER, columns)
        self.days = OrderTotals(spark, f"{location}/days", group_fields)
        self.totals = KeyedTable(spark, f"{location}/totals", fields, ["customer_id"])

    def prepare(self, bronze_orders_df: DataFrame) -> DataFrame:
        return self.orders.candidates(bronze_orders_df)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.orders.absorb(batch_df, batch_id)
        version_dfs = (self.orders.changes(batch_id), self.orders.replaced(batch_id))
        self.days.adjust(
            *(df.dropna(subset=self.days.groups) for df in version_dfs), batch_id
        )
        daily_df = self.days.changes(batch_id)
        if self.days.version(batch_id - 1).rows:
            affected_customers_df = materialize(
                daily_df.select("customer_id").distinct()
            )
            daily_df = self.days.matching(
                affected_customers_df, batch_id, ["customer_id"]
            )
        purchase_date = when(col("order_count") > 0, col("transaction_date"))
        customers_df = daily_df.groupBy("customer_id").agg(
            F.min(purchase_date).alias("first_purchase_date"),
            F.max(purchase_date).alias("last_purchase_date"),
            F.sum("order_count").cast("bigint").alias("frequency"),
            self.days.revenue().alias("monetary"),
        )
        self.totals.merge(customers_df, batch_id)

    def read(self) -> DataFrame:
        return self.totals.read().filter(col("frequency") > 0)


class QualityMonitor(LiveTable):
    """Counts of invalid, incomplete and late order rows per load date, including duplicates.

    The counts only increase and there is one row per day, so they are kept in Spark's state store.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        validation_rules = get_validation_rules(ORDER)
        self._counted = {
            "total_rows": lit(True),
            "null_id_rows": ~validation_rules["null_id"],
            "bad_amount_rows": ~validation_rules["bad_amount"],
            "incomplete_rows": (
                isnull("customer_id")
                | isnull("product_id")
                | isnull("transaction_date")
            ),
            "late_rows": days_between("transaction_date", load_date()) > ON_TIME_DAYS,
            "valid_rows": is_valid(ORDER),
        }
        fields = {"load_date": "date"} | dict.fromkeys(self._counted, "bigint")
        self.days = KeyedTable(spark, f"{location}/days", fields, ["load_date"])

    def prepare(self, bronze_orders_df: DataFrame) -> DataFrame:
        count_exprs = (
            count_if(rule).alias(name) for name, rule in self._counted.items()
        )
        return bronze_orders_df.groupBy(load_date().alias("load_date")).agg(
            *count_exprs
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark updates its state only when the batch is read, so force an action on a replay too.
        if self.days.batch_count() > batch_id:
            batch_df.count()
        self.days.merge(batch_df, batch_id)

    def read(self) -> DataFrame:
        valid_pct = percent("valid_rows", "total_rows")
        return self.days.read().withColumn("valid_pct", valid_pct).drop("valid_rows")
