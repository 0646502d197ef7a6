"""Sales by salesman and by team."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.months import order_month
from tallymart.functions.numbers import sum_amount, as_amount, null_to_zero
from tallymart.marts.lines import NO_SALESMAN, get_dated_lines, mart_lines
from tallymart.marts.sales import salesmen
from tallymart.operators.hierarchy import roll_up
from tallymart.operators.lookups import lookup_join
from tallymart.operators.ordered import Lag, RunningSum, scan_groups, scan_large_groups
from tallymart.operators.periods import year_to_date
from tallymart.sources.scratch import materialize
from tallymart.sources.tables import Tables


def monthly_ranking(tables: Tables) -> DataFrame:
    """Return each salesman's monthly revenue, year-to-date total and rank. Ties share a rank."""
    monthly = materialize(
        get_dated_lines(tables)
        .where(F.col("salesman_id") != NO_SALESMAN)
        .groupBy("salesman_id", "month")
        .agg(sum_amount("amount").alias("amount"))
    )
    cumulative_counts = scan_large_groups(
        monthly.groupBy("month", "amount")
        .count()
        .withColumn("descending", -F.col("amount")),
        keys=["month"],
        order=["descending"],
        measures={"at_or_above": RunningSum("count")},
    )
    rank = (F.col("at_or_above") - F.col("count") + 1).alias("sales_rank")
    ranks = cumulative_counts.select("month", "amount", rank)
    ytd_amount = as_amount(year_to_date(F.sum("amount"), ["salesman_id"])).alias(
        "ytd_amount"
    )
    return (
        lookup_join(monthly, ranks, ["month", "amount"])
        .join(salesmen(tables), "salesman_id", "left")
        .select(
            "salesman_id",
            order_month(),
            "salesman_name",
            "amount",
            ytd_amount,
            "sales_rank",
        )
    )


def team_sales(tables: Tables) -> DataFrame:
    """Return each employee's own sales, plus team size and sales rolled up the hierarchy."""
    own_sales = (
        mart_lines(tables)
        .groupBy(F.col("salesman_id").alias("employee_id"))
        .agg(F.sum("amount").alias("amount"))
    )
    nodes = (
        tables["employees"]
        .join(own_sales, "employee_id", "left")
        .select(
            F.col("employee_id").alias("node"),
            F.col("manager_id").alias("parent"),
            as_amount(null_to_zero("amount")).alias("value"),
        )
    )
    return roll_up(nodes).toDF("employee_id", "own_amount", "team_size", "team_amount")


def find_salesman_changes(headers: DataFrame) -> DataFrame:
    """Return orders whose salesman differs from that of the customer's previous order.

    Orders without a customer, date or salesman are ignored.
    """
    valid_orders = headers.dropna(subset=["customer_id", "order_date"]).where(
        F.col("salesman_id") != NO_SALESMAN
    )
    lag_measures = {
        "from_salesman_id": Lag("salesman_id"),
        "last_served": Lag("order_date"),
    }
    return (
        scan_groups(
            valid_orders, ["customer_id"], ["order_date", "order_id"], lag_measures
        )
        .where(F.col("salesman_id") != F.col("from_salesman_id"))
        .withColumnRenamed("salesman_id", "to_salesman_id")
        .select(
            "customer_id", "order_id", "order_date", "to_salesman_id", *lag_measures
        )
    )
