"""Mart queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession
from tallymart.marts.sales import mask_employees, build_traceable_sales
from tallymart.sources.stores import store_in_scratch
from tallymart.sources.tables import DataFolder


def employees_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all employees, even those without sales, with a full name and masked phone number."""
    return mask_employees(DataFolder(spark, data_dir)["employees"])


def sales_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mart lines with order id and exact date, for tracing a metric back to its orders."""
    tables = DataFolder(spark, data_dir)
    return build_traceable_sales(tables["order_items"], tables)
