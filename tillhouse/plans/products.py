"""Product reports computed directly from the bronze history."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import PRODUCT
from tillhouse.marts import baskets, growth, inventory, products
from tillhouse.plans.dataset import Dataset
from tillhouse.streaming.stock import build_stock_out_episodes, extract_stock_updates


def product_value_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by average transaction value over the last 60 days."""
    dataset = Dataset(spark, data_dir)
    orders = dataset.recent_orders(products.VALUE_DAYS)
    return products.product_value_performance(orders, dataset.products())


def monthly_top_revenue_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-revenue category for each month."""
    dataset = Dataset(spark, data_dir)
    return products.monthly_top_revenue_category(dataset.orders(), dataset.products())


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three product names by revenue in each category."""
    return products.top_products_by_category(Dataset(spark, data_dir).product_totals())


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's revenue and share of total revenue."""
    return products.category_revenue_share(Dataset(spark, data_dir).product_totals())


def product_revenue_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's revenue and cumulative revenue share, in descending revenue order."""
    return products.product_revenue_contribution(
        Dataset(spark, data_dir).product_totals()
    )


def category_pareto_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's products into those earning the top 80% of revenue and the long tail."""
    return products.category_pareto_analysis(Dataset(spark, data_dir).product_totals())


def category_pareto_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the 80/20 rule holds in each category."""
    return products.category_pareto_summary(Dataset(spark, data_dir).product_totals())


def product_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's revenue in the last 30 days with the previous 30 days."""
    dataset = Dataset(spark, data_dir)
    orders = dataset.recent_orders(2 * growth.GROWTH_DAYS)
    return growth.product_revenue_growth(orders, dataset.products())


def top_growing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with sales in both of the last two 30-day periods whose revenue grew."""
    return growth.top_growing_products(product_revenue_growth(spark, data_dir))


def top_declining_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with sales in both of the last two 30-day periods whose revenue declined."""
    return growth.top_declining_products(product_revenue_growth(spark, data_dir))


def product_movers_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top-ten product rankings for revenue increase, growth and decline."""
    return growth.product_movers(product_revenue_growth(spark, data_dir))


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of stock cover for each active product at its recent sales rate."""
    dataset = Dataset(spark, data_dir)
    return inventory.compute_stock_cover(
        dataset.recent_orders(inventory.COVER_DAYS), dataset.products()
    )


def price_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices paid with list prices as of the order date, per month and category."""
    dataset = Dataset(spark, data_dir)
    return inventory.compute_price_realization(
        dataset.orders(), dataset.bronze(PRODUCT)
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with many buyers in common, for cross-selling."""
    return baskets.product_pair_affinity(Dataset(spark, data_dir).orders())


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets in customers' same-day purchases, for product bundling."""
    return baskets.frequent_product_sets(Dataset(spark, data_dir).orders())


def product_affinity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by centrality in the purchase graph."""
    return baskets.product_affinity_rank(Dataset(spark, data_dir).orders())


def stock_out_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lost revenue per stock-out, using the preceding 30 days as the baseline."""
    dataset = Dataset(spark, data_dir)
    episodes = build_stock_out_episodes(
        extract_stock_updates(dataset.bronze(PRODUCT)).distinct()
    )
    return inventory.estimate_stock_out_lost_sales(episodes, dataset.orders())


def revenue_price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each category's yearly revenue change to price, volume, new and lost products."""
    dataset = Dataset(spark, data_dir)
    return growth.revenue_price_volume_bridge(dataset.orders(), dataset.products())
