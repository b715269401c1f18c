"""Write the standard marts and register them in the catalog for reporting tools."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_from_unix_date, lit, unix_date, zeroifnull

from tillhouse.entities import CUSTOMER, ENTITIES, PRODUCT, Entity
from tillhouse.marts import customers, growth, products, retention, rfm, sales, totals
from tillhouse.operators.frames import (
    create_literal_df,
    materialize,
    materialize_with_metrics,
)
from tillhouse.operators.joins import key_frequencies_from_counts
from tillhouse.operators.periods import last_days
from tillhouse.session import run_in_parallel
from tillhouse.sources.landing import Landing
from tillhouse.warehouse.gold import CALENDAR_END, StarSchema
from tillhouse.warehouse.snapshots import SnapshotStore
from tillhouse.warehouse.store import Warehouse

MART_DATABASE = "mart"

# A table's builder function and the names of its input tables and settings.
MartSpec = tuple[Callable[..., DataFrame], list[str]]
# Precomputed inputs passed by keyword. Builders otherwise derive them from the orders.
_KEYWORD_INPUTS = ("buyers", "latest", "traffic")


def _aggregate_buyer_totals(orders: DataFrame, rfm_date: date) -> DataFrame:
    """Aggregate spend, RFM and inactivity measures per customer id, including the null id."""
    return orders.groupBy("customer_id").agg(
        *totals.order_aggregates(),
        *rfm.dated_rfm_aggregates(rfm_date),
        retention.last_order_date(),
    )


# Unpublished intermediates, materialized once so that several marts avoid rescanning the orders.
_SHARED_INPUTS: dict[str, MartSpec] = {
    "recent": (
        partial(last_days, days=2 * retention.LIFECYCLE_DAYS),
        ["orders", "latest"],
    ),
    "buyers": (_aggregate_buyer_totals, ["orders", "rfm_date"]),
    "month_totals": (totals.month_totals, ["day_totals"]),
    "customer_totals": (totals.customer_totals, ["orders", "customers", "buyers"]),
    "product_totals": (totals.product_totals, ["orders", "products"]),
}
# Neither published nor materialized: only read when the customers are too large to broadcast.
_ON_DEMAND_INPUTS: dict[str, MartSpec] = {
    "traffic": (
        lambda buyers: key_frequencies_from_counts(buyers, "customer_id", "orders"),
        ["buyers"],
    ),
}
_STAR_INPUTS = ["orders", "customers", "products", "traffic"]
_RECENT_SALES_INPUTS = ["recent", "products", "latest"]

MARTS: dict[str, MartSpec] = {
    "rfm_segmentation": (rfm.rfm_segmentation, ["orders", "rfm_date", "buyers"]),
    "rfm_revenue_concentration": (rfm.rfm_revenue_concentration, ["rfm_segmentation"]),
    "product_value_performance": (
        products.product_value_performance,
        _RECENT_SALES_INPUTS,
    ),
    "product_revenue_contribution": (
        products.product_revenue_contribution,
        ["product_totals"],
    ),
    "category_pareto_analysis": (products.category_pareto_analysis, ["product_totals"]),
    "monthly_top_revenue_category": (
        products.monthly_top_revenue_category,
        ["orders", "products"],
    ),
    "top_products_by_category": (products.top_products_by_category, ["product_totals"]),
    "category_revenue_share": (products.category_revenue_share, ["product_totals"]),
    "product_revenue_growth": (growth.product_revenue_growth, _RECENT_SALES_INPUTS),
    "top_growing_products": (growth.top_growing_products, ["product_revenue_growth"]),
    "top_declining_products": (
        growth.top_declining_products,
        ["product_revenue_growth"],
    ),
    "customer_product_affinity": (customers.customer_product_affinity, _STAR_INPUTS),
    "customer_segment_performance": (
        customers.customer_segment_performance,
        ["customer_totals"],
    ),
    "age_group_spending": (customers.age_group_spending, ["customer_totals"]),
    "demographic_sales_drivers": (customers.demographic_sales_drivers, ["customers"]),
    "inactive_customers_90_days": (
        retention.inactive_customers,
        ["orders", "customers", "buyers", "latest"],
    ),
    "customer_retention_cohort": (retention.customer_retention_cohort, ["orders"]),
    "customer_activity_trend": (
        retention.customer_activity_trend,
        ["recent", "latest"],
    ),
    "customer_lifecycle_snapshot": (
        retention.customer_lifecycle_snapshot,
        ["recent", "latest"],
    ),
    "daily_sales_analysis": (sales.daily_sales_analysis, _STAR_INPUTS),
    "sales_overview": (sales.sales_overview, ["orders"]),
    "sales_overview_calendar": (
        sales.sales_overview_calendar,
        ["sales_overview", "calendar"],
    ),
    "sales_yearly_summary": (sales.sales_yearly_summary, ["month_totals"]),
    "sales_monthly_summary": (sales.sales_monthly_summary, ["month_totals"]),
    "sales_monthly_seasonality": (sales.sales_monthly_seasonality, ["month_totals"]),
    "payment_method_performance": (sales.payment_method_performance, ["day_totals"]),
    "country_sales_performance": (sales.country_sales_performance, ["customer_totals"]),
}

# Wide columns of the star schema that no mart reads.
_UNUSED_COLUMNS = ("transaction_id", "store_type", "email")


def write_marts(
    star: StarSchema,
    store: SnapshotStore,
    rfm_date: date = CALENDAR_END,
    scan_only_tables: Collection[str] = (),
    **origin,
) -> None:
    """Write all marts as a new snapshot from one consistent state of the star schema.

    The snapshot is committed atomically, so a failed run leaves the previous one current.
    ``scan_only_tables`` names the star tables that are simple scans and need no materialization.
    """
    spark = star.orders.sparkSession
    specs = _SHARED_INPUTS | _ON_DEMAND_INPUTS | MARTS
    resolved = {
        name: table.drop(*_UNUSED_COLUMNS) for name, table in vars(star).items()
    }
    # Materialize the remaining tables once so that downstream marts read them as plain Parquet.
    derived_names = [name for name in resolved if name not in scan_only_tables]
    materialized = run_in_parallel(
        spark, materialize, [resolved[name] for name in derived_names]
    )
    resolved.update(zip(derived_names, materialized), rfm_date=rfm_date)
    resolved["day_totals"], metrics = materialize_with_metrics(
        totals.aggregate_order_totals(
            resolved["orders"], "transaction_date", "payment_method"
        ),
        latest=F.max(unix_date("transaction_date")),
    )
    resolved["latest"] = date_from_unix_date(lit(metrics["latest"]).cast("int"))
    with store.writing(**origin) as write_table:

        def build_table(name: str) -> DataFrame:
            builder, dependencies = specs[name]
            kwargs = {
                dep: resolved[dep] for dep in dependencies if dep in _KEYWORD_INPUTS
            }
            df = builder(
                *(resolved[dep] for dep in dependencies if dep not in kwargs), **kwargs
            )
            if name in MARTS:
                return write_table(name, df)
            return materialize(df) if name in _SHARED_INPUTS else df

        while pending := [name for name in specs if name not in resolved]:
            ready = [name for name in pending if not set(specs[name][1]) & set(pending)]
            resolved.update(zip(ready, run_in_parallel(spark, build_table, ready)))


def publish_marts(
    star: StarSchema, location: str, database: str = MART_DATABASE
) -> DataFrame:
    """Write all marts, register them in the catalog and return their published row counts."""
    spark = star.orders.sparkSession
    store = SnapshotStore(spark, location)
    write_marts(star, store)
    store.publish(database)
    counts = run_in_parallel(
        spark, lambda name: spark.table(f"{database}.{name}").count(), MARTS
    )
    schema = {"mart_name": "string", "row_count": "bigint"}
    return create_literal_df(spark, list(zip(MARTS, counts)), schema)


def update_marts(warehouse: Warehouse, database: str = MART_DATABASE) -> None:
    """Bring the published marts up to date with the warehouse.

    A snapshot records the merges and settings it was built from, and is reused until they change.
    """
    store = SnapshotStore(warehouse.spark, warehouse.marts_location)
    settings = warehouse.settings()
    origin = {"silver": warehouse.state(), "settings": asdict(settings)}
    if store.origin() != origin:
        star = warehouse.star(origin["silver"])
        scan_only_tables = warehouse.plain_tables(origin["silver"])
        write_marts(
            star,
            store,
            date.fromisoformat(settings.rfm_date),
            scan_only_tables,
            **origin,
        )
    store.publish(database)


def refresh_through_marts(
    warehouse: Warehouse,
    landing: Landing,
    run_time: datetime | None = None,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Load newly landed files through bronze, silver and gold, then update all marts."""
    report = warehouse.refresh(landing, run_time, entities)
    update_marts(warehouse)
    return report


def compute_mart_control_totals(
    spark: SparkSession, database: str = MART_DATABASE
) -> DataFrame:
    """Eagerly compute each published mart's row count and sum of absolute measure values."""

    def summarize_mart(name: str) -> tuple:
        mart = spark.table(f"{database}.{name}").drop(CUSTOMER.key, PRODUCT.key)
        numeric_cols = [
            column for column, dtype in mart.dtypes if dtype in ("bigint", "double")
        ]
        sums = (
            zeroifnull(F.sum(F.abs(mart[column].cast("double"))))
            for column in numeric_cols
        )
        return (name, *mart.agg(count("*"), sum(sums, lit(0.0))).first())

    schema = {"mart_name": "string", "row_count": "bigint", "control_total": "double"}
    return create_literal_df(
        spark, run_in_parallel(spark, summarize_mart, MARTS), schema
    )
