"""Next-product recommendations for each customer.

Customers mostly reorder what they usually buy and occasionally try popular products. The model
blends the two signals:

    P(product | customer) = (own + prior * popularity) / (sum of the customer's own + prior)

``own`` is the time-decayed count of days on which the customer ordered the product, and
``popularity`` is the product's share of all customer-product pairs. The decay half-life and the
prior are tuned by maximising the likelihood of the most recent history (the validation period).
"""

from datetime import date, timedelta
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.times import start_of_day
from tallymart.marts.lines import get_customer_lines
from tallymart.operators.lookups import lookup_join
from tallymart.sources.scratch import materialize, materialize_all
from tallymart.sources.tables import Tables

_HALF_LIVES = (120, 365, 1460)
_OWN_COLUMNS = [
    f"{name}_{days}" for name in ("own", "earlier_own") for days in _HALF_LIVES
]
_PRIORS = (1, 3, 10, 30, 100)
_VALIDATION_PERIOD = timedelta(days=180)


class BlendParams(NamedTuple):
    """Model hyperparameters: the decay half-life and the weight of the popularity prior."""

    half_life_days: int = 365
    prior: int = 10


def recommend_products(tables: Tables, as_of: date, top_k: int = 10) -> DataFrame:
    """Return each customer's ``top_k`` most likely products, using only lines before ``as_of``."""
    histories = materialize(_build_purchase_histories(tables, as_of))
    totals = materialize_all(
        {
            "customers": histories.groupBy("customer_id").agg(
                *(F.sum(name).alias(f"all_{name}") for name in _OWN_COLUMNS)
            ),
            "products": histories.groupBy("product_id").agg(
                F.count_if("is_known").alias("earlier_buyers"),
                F.count("*").alias("buyers"),
            ),
        }
    )
    customers = totals["customers"]
    products = _with_popularity(totals["products"])
    params = _fit_blend_params(histories, customers, products)
    return _rank_products(histories, customers, products, params, top_k)


def _build_purchase_histories(tables: Tables, as_of: date) -> DataFrame:
    """Compute ``own`` per customer, product and half-life at ``as_of`` and the validation split."""
    split_date = as_of - _VALIDATION_PERIOD
    day = F.col("day")
    return (
        get_customer_lines(tables)
        .where(F.col("order_date") < start_of_day(as_of))
        .select(
            "customer_id", "product_id", F.col("order_date").cast("date").alias("day")
        )
        .distinct()
        .groupBy("customer_id", "product_id")
        .agg(
            F.bool_or(day < split_date).alias("is_known"),
            F.bool_or(day >= split_date).alias("is_bought_later"),
            *(
                _decayed_purchase_days(as_of, days).alias(f"own_{days}")
                for days in _HALF_LIVES
            ),
            *(
                _decayed_purchase_days(split_date, days).alias(f"earlier_own_{days}")
                for days in _HALF_LIVES
            ),
        )
    )


def _decayed_purchase_days(cut_off: date, half_life_days: int) -> Column:
    """Return the exponentially decayed count of purchase days before ``cut_off``."""
    age = F.datediff(F.lit(cut_off), "day")
    return F.sum(F.when(age > 0, F.pow(0.5, age / half_life_days)).otherwise(0.0))


def _with_popularity(products: DataFrame) -> DataFrame:
    train_pair_count, pair_count = products.agg(
        F.sum("earlier_buyers"), F.sum("buyers")
    ).first()
    return products.select(
        "product_id",
        (F.col("earlier_buyers") / (train_pair_count or 1)).alias("earlier_popularity"),
        (F.col("buyers") / (pair_count or 1)).alias("popularity"),
    )


def _fit_blend_params(
    histories: DataFrame, customers: DataFrame, products: DataFrame
) -> BlendParams:
    """Grid-search the hyperparameters in one pass, maximising the validation log-likelihood."""

    def log_likelihood(params: BlendParams) -> Column:
        own_col = f"earlier_own_{params.half_life_days}"
        weight = F.col(own_col) + params.prior * F.col("earlier_popularity")
        return F.sum(F.log(weight / (F.col(f"all_{own_col}") + params.prior)))

    holdout = histories.where("is_bought_later")
    param_grid = [BlendParams(*values) for values in product(_HALF_LIVES, _PRIORS)]
    likelihoods = (
        lookup_join(
            lookup_join(holdout, customers, "customer_id"),
            products,
            "product_id",
            stored=holdout,
        )
        .where(F.col("earlier_popularity") > 0)
        .agg(*map(log_likelihood, param_grid))
        .first()
    )
    return (
        BlendParams()
        if None in tuple(likelihoods)
        else max(zip(likelihoods, param_grid))[1]
    )


def _rank_products(
    histories: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    params: BlendParams,
    top_k: int,
) -> DataFrame:
    """Return each customer's exact ``top_k`` products without scoring the whole catalogue.

    A product the customer never bought is scored on popularity alone, so it cannot outrank any of
    the ``top_k`` most popular. Those and the customer's top purchases are the only candidates.
    """
    own_col = f"own_{params.half_life_days}"

    def build_candidate(own_weight: Column) -> Column:
        """Build a candidate struct that sorts the most likely product first."""
        weight = own_weight + params.prior * F.col("popularity")
        return F.struct((-weight).alias("minus_weight"), "product_id").alias("entry")

    most_popular = (
        products.select(build_candidate(F.lit(0.0))).orderBy("entry").limit(top_k)
    )
    rank_window = Window.partitionBy("customer_id").orderBy("entry")
    top_purchased = (
        lookup_join(histories, products, "product_id")
        .select("customer_id", build_candidate(F.col(own_col)))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_k)
        .groupBy("customer_id")
        .agg(F.collect_list("entry").alias("own_best"))
        .withColumn("popular", most_popular.agg(F.collect_list("entry")).scalar())
    )
    popular_only = F.filter(
        "popular", lambda p: ~F.array_contains("own_best.product_id", p.product_id)
    )
    recommendations = F.slice(
        F.sort_array(F.concat("own_best", popular_only)), 1, top_k
    )
    total_weight = (F.col(f"all_{own_col}") + params.prior).alias("total_weight")
    return (
        top_purchased.join(customers, "customer_id")
        .select(
            "customer_id",
            total_weight,
            F.posexplode(recommendations).alias("place", "entry"),
        )
        .select(
            "customer_id",
            (F.col("place") + 1).alias("list_rank"),
            "entry.product_id",
            (-F.col("entry.minus_weight") / F.col("total_weight")).alias("score"),
        )
    )
