"""Model queries over a data folder. The default dates assume data through the end of 2025."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymart.models.anomalies import find_anomalies
from tallymart.models.categories import predict_categories
from tallymart.models.forecast import forecast_product_sales
from tallymart.models.next_products import recommend_products
from tallymart.models.reorder import predict_reorders
from tallymart.models.segments import segment_customers
from tallymart.sources.tables import DataFolder


def product_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from product text, to suggest one for products that the mart drops."""
    return predict_categories(DataFolder(spark, data_dir))


def product_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    first_month: str = "202201",
    last_month: str = "202512",
) -> DataFrame:
    """Fit a trend to each product's monthly revenue and forecast the next month."""
    return forecast_product_sales(DataFolder(spark, data_dir), first_month, last_month)


def customer_reorder_prediction(
    spark: SparkSession, data_dir: str, cut_off: date = date(2025, 10, 1)
) -> DataFrame:
    """Predict which customers reorder in the next quarter; return scores and actual outcomes."""
    return predict_reorders(DataFolder(spark, data_dir)["order_headers"], cut_off)


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 1, 1)
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(DataFolder(spark, data_dir), as_of)


def customer_next_products(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 7, 1)
) -> DataFrame:
    """Recommend the ten products each customer is most likely to order next."""
    return recommend_products(DataFolder(spark, data_dir), as_of)


def monthly_sales_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Flag monthly customer and category sales that deviate from their trend and seasonality."""
    return find_anomalies(DataFolder(spark, data_dir), threshold)
