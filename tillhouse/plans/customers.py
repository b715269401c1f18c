"""Customer reports computed directly from the bronze history."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import CUSTOMER, ORDER
from tillhouse.marts import customers, profile, retention, rfm
from tillhouse.marts.retention import ACTIVITY_DAYS, LIFECYCLE_DAYS
from tillhouse.plans.dataset import Dataset


def customer_product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases and spend by customer, product and month."""
    data = Dataset(spark, data_dir)
    return customers.customer_product_affinity(
        data.orders(), data.customers(), data.products(), traffic=data.bronze(ORDER)
    )


def customer_segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers and revenue for regular and premium customers."""
    return customers.customer_segment_performance(
        Dataset(spark, data_dir).customer_totals()
    )


def age_group_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total spend and average order value by age group."""
    return customers.age_group_spending(Dataset(spark, data_dir).customer_totals())


def demographic_sales_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer counts and average lifetime purchases by country, gender and type."""
    return customers.demographic_sales_drivers(Dataset(spark, data_dir).customers())


def cross_channel_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer counts and revenue by country and sales channel mix."""
    data = Dataset(spark, data_dir)
    return customers.cross_channel_customers(data.orders(), data.customers())


def rfm_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer recency, frequency and monetary (RFM) quintiles and a segment."""
    return rfm.rfm_segmentation(Dataset(spark, data_dir).orders())


def rfm_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each RFM segment's share of customers and revenue."""
    return rfm.rfm_revenue_concentration(rfm_segmentation(spark, data_dir))


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transitions between RFM segments from the end of 2022 to the end of 2023."""
    return rfm.compute_rfm_segment_migration(Dataset(spark, data_dir).orders())


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign RFM segments from approximate quintile boundaries. Tied buyers get equal scores."""
    return rfm.compute_approx_rfm_scores(Dataset(spark, data_dir).orders())


def inactive_customers_90_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past buyers with no orders in 90 days, for win-back campaigns."""
    data = Dataset(spark, data_dir)
    return retention.inactive_customers(data.orders(), data.customers())


def customer_retention_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly acquisition cohort's retention for each of the next twelve months."""
    return retention.customer_retention_cohort(Dataset(spark, data_dir).orders())


def customer_activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each buyer's order count in the last 30 days with the previous 30."""
    orders = Dataset(spark, data_dir).recent_orders(2 * ACTIVITY_DAYS)
    return retention.customer_activity_trend(orders)


def customer_frequency_drop_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten buyers with the largest drop in order count in the last 30 days."""
    data = Dataset(spark, data_dir)
    orders = data.recent_orders(2 * ACTIVITY_DAYS)
    return retention.rank_customers_by_frequency_drop(orders, data.customers())


def customer_lifecycle_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify buyers as Active, Churned or New based on the last 60 days and the previous 60."""
    orders = Dataset(spark, data_dir).recent_orders(2 * LIFECYCLE_DAYS)
    return retention.customer_lifecycle_snapshot(orders)


def customer_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, churned and new buyers by country, with the associated spend."""
    data = Dataset(spark, data_dir)
    orders = data.recent_orders(2 * LIFECYCLE_DAYS)
    return retention.count_customers_by_status(orders, data.customers())


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repeat buyer's typical repurchase interval and flag overdue buyers."""
    return retention.compute_repurchase_intervals(Dataset(spark, data_dir).orders())


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile row per customer from the order, customer and product feeds."""
    data = Dataset(spark, data_dir)
    return profile.build_customer_360(data.orders(), data.customers(), data.products())


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer identities by grouping accounts that have shared an email address."""
    return profile.resolve_customer_identities(
        Dataset(spark, data_dir).bronze(CUSTOMER)
    )
