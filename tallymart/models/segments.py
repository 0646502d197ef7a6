"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.numbers import sum_amount, line_amount
from tallymart.functions.times import start_of_day
from tallymart.marts.lines import get_mart_items
from tallymart.sources.scratch import materialize_and_count
from tallymart.sources.tables import Tables

_RFM_FEATURES = ("days_idle", "order_count", "amount")


def compute_rfm_features(tables: Tables, as_of: date) -> DataFrame:
    """Compute each customer's days since last order, order count and amount before ``as_of``."""
    orders = (
        get_mart_items(tables)
        .groupBy("order_id")
        .agg(F.sum(line_amount()).alias("amount"))
    )
    headers = tables["order_headers"].where(
        F.col("customer_id").isNotNull() & (F.col("order_date") < start_of_day(as_of))
    )
    return (
        orders.join(headers, "order_id")
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("days_idle"),
            F.count("*").alias("order_count"),
            sum_amount("amount").alias("amount"),
        )
    )


def segment_customers(tables: Tables, as_of: date, num_segments: int = 5) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardised RFM features."""
    customers, customer_count = materialize_and_count(
        compute_rfm_features(tables, as_of)
    )
    if customer_count < 2:
        return customers.withColumn("segment", F.lit(0))
    log_features = F.array(
        [F.log1p(F.greatest(name, F.lit(0))) for name in _RFM_FEATURES]
    )
    features = customers.withColumn("logarithms", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
    scaled = scaler.fit(features).transform(features)
    kmeans = KMeans(
        k=num_segments, predictionCol="segment", seed=1, maxIter=100, tol=0.01
    )
    return kmeans.fit(scaled).transform(scaled).select(*customers.columns, "segment")
