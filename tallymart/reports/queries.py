"""Entry points for running the sales reports on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.reports import (
    categories,
    category_changes,
    customers,
    estimates,
    products,
    staff,
)
from tallymart.sources.tables import DataFolder


def category_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly, prior-month and YTD sales per category, with line and customer counts."""
    return categories.monthly_sales(DataFolder(spark, data_dir))


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard totals by category, year and month, with all subtotals and a grand total."""
    return categories.subtotals(DataFolder(spark, data_dir))


def top_products_per_category(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the best-selling products for each category and year."""
    return categories.top_products(DataFolder(spark, data_dir), count)


def price_volume_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year growth into price, volume and assortment effects."""
    return category_changes.price_and_volume_effects(DataFolder(spark, data_dir))


def category_reclassification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return past revenue the next extracts move between categories, or into or out of the mart."""
    return category_changes.reclassified_revenue(DataFolder(spark, data_dir))


def customer_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly statement for each customer and year with sales."""
    return customers.monthly_statement(DataFolder(spark, data_dir))


def customer_monthly_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue change by customers who started, stopped, grew or shrank."""
    return customers.monthly_movement(DataFolder(spark, data_dir))


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by yearly revenue to show revenue concentration."""
    return customers.revenue_concentration(DataFolder(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention by monthly acquisition cohort."""
    return customers.cohort_retention(DataFolder(spark, data_dir))


def product_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's monthly and year-to-date sales with the same period a year earlier."""
    return products.year_over_year(DataFolder(spark, data_dir))


def product_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's year-to-date revenue, accumulated line by line in time order."""
    return products.running_total(DataFolder(spark, data_dir))


def product_monthly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's realized selling price by month."""
    return products.monthly_price(DataFolder(spark, data_dir))


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in orders, with their lift."""
    return products.bought_together(DataFolder(spark, data_dir), min_orders)


def salesman_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank salesmen by revenue in each month, with their year-to-date totals."""
    return staff.monthly_ranking(DataFolder(spark, data_dir))


def salesman_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders where a customer's salesman changed, which resets their running amounts."""
    return staff.find_salesman_changes(DataFolder(spark, data_dir)["order_headers"])


def manager_team_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales through the reporting hierarchy, to any depth."""
    return staff.team_sales(DataFolder(spark, data_dir))


def approx_ytd_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and year-to-date distinct buyers per category."""
    return estimates.estimate_ytd_buyers(DataFolder(spark, data_dir))


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of line amounts per category and year."""
    return estimates.estimate_amount_percentiles(DataFolder(spark, data_dir))


def approx_dominant_keys(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find the customers, salesmen and products that account for a large share of order lines."""
    return estimates.estimate_dominant_keys(DataFolder(spark, data_dir), share)
