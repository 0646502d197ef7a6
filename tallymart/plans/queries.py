"""Run the load or its individual stages from a data directory into scratch targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.marts.sales import SALES_MART
from tallymart.plans.run_log import RUN_LOG
from tallymart.plans.verification import verify_load
from tallymart.sources.schemas import SOURCE_TABLES, WAREHOUSE_TABLES
from tallymart.sources.stores import extract_tables
