"""Customer reorder prediction."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.sources.scratch import materialize_and_count

_DAYS_PER_MONTH = 365.25 / 12
# Exponential decay time scales for order weights, as multiples of the training horizon.
_DECAY_SCALES = (0.5, 2, 8)
# The oldest orders may have placeholder dates, so use this quantile of age as the history length.
_HISTORY_QUANTILE = 0.98


def predict_reorders(
    headers: DataFrame,
    cut_off: date,
    horizon_months: int = 3,
    training_cut_offs: int = 4,
    prior_weight: float = 20,
) -> DataFrame:
    """Predict each customer's probability of ordering within the horizon after ``cut_off``.

    Trains a logistic regression on snapshots of all customers at ``training_cut_offs`` earlier
    dates. Their labels are known by ``cut_off``, so later orders cannot leak into the scores.
    Snapshots are one horizon apart, or a third of the history if that is shorter; the probability
    is then extrapolated to the full horizon. The regression is shrunk towards each customer's own
    order rate, a prior weighted as ``prior_weight`` examples in total, which dominates when there
    is little history. ``reordered`` holds the actual outcome.
    """
    orders = headers.dropna(subset=["customer_id", "order_date"]).withColumn(
        "age", F.datediff(F.lit(cut_off), F.col("order_date").cast("date"))
    )
    horizon_days = horizon_months * _DAYS_PER_MONTH
    age_counts = orders.where(F.col("age") > 0).groupBy("age").count()
    history_days = (
        age_counts.agg(F.percentile("age", _HISTORY_QUANTILE, F.col("count"))).first()[
            0
        ]
        or 0
    )
    step_days = max(round(min(horizon_days, history_days / 3)), 1)
    snapshots, customer_count = materialize_and_count(
        _build_feature_snapshots(
            orders,
            F.add_months(F.lit(cut_off), horizon_months),
            step_days,
            training_cut_offs,
        ),
        F.col("steps_back") == 0,
    )
    scored = _predict_reorder_probabilities(snapshots, customer_count, prior_weight)
    score = 1 - (1 - F.col("probability")) ** (horizon_days / step_days)
    return scored.select(
        "customer_id", "last_order_date", "reordered", score.alias("score")
    )


def _build_features(age: Column, step_days: int) -> dict[str, Column]:
    """Build per-customer feature aggregates; ``age`` is null for orders on or after the cut-off.

    Time since the first order is excluded: in a short history it is only a proxy for the cut-off.
    """
    features = {"log_orders": F.log1p(F.count(age))}
    for index, decay_scale in enumerate(_DECAY_SCALES):
        decay_weight = F.exp(-age / (decay_scale * step_days))
        features[f"recency_{index}"] = F.max(decay_weight)
        features[f"frequency_{index}"] = F.log1p(F.sum(decay_weight))
    return features


def _build_feature_snapshots(
    orders: DataFrame, horizon_end: Column, step_days: int, training_cut_offs: int
) -> DataFrame:
    """Build a row per customer and cut-off, with features from earlier orders and a ``label``.

    For training cut-offs, the label is whether the customer ordered within ``step_days``. For the
    prediction cut-off, it is the probability implied by the customer's own order rate.
    """
    days_before = F.col("age") - F.col("steps_back") * step_days
    age = F.when(days_before > 0, days_before)
    prior_probability = 1 - F.exp(
        -step_days * F.count(age) / (F.max(age) + _DAYS_PER_MONTH)
    )
    outcome = F.bool_or(days_before.between(1 - step_days, 0)).cast("double")
    is_reorder = (F.col("age") <= 0) & (F.col("order_date").cast("date") < horizon_end)
    return (
        orders.withColumn(
            "steps_back", F.explode(F.lit(list(range(training_cut_offs + 1))))
        )
        .groupBy("customer_id", "steps_back")
        .agg(
            F.max(F.when(days_before > 0, F.col("order_date"))).alias(
                "last_order_date"
            ),
            F.bool_or(is_reorder).alias("reordered"),
            F.when(F.col("steps_back") > 0, outcome)
            .otherwise(prior_probability)
            .alias("label"),
            *(
                feature.alias(name)
                for name, feature in _build_features(age, step_days).items()
            ),
        )
        .where(F.col("last_order_date").isNotNull())
    )


def _predict_reorder_probabilities(
    snapshots: DataFrame, customer_count: int, prior_weight: float
) -> DataFrame:
    """Fit the model and score current snapshots with the ``probability`` of an order in one step."""
    is_current = F.col("steps_back") == 0
    if not customer_count:
        return snapshots.withColumnRenamed("label", "probability")
    assembler = VectorAssembler(
        inputCols=list(_build_features(F.lit(0), 1)), outputCol="features"
    )
    weight = F.when(is_current, prior_weight / customer_count).otherwise(1.0)
    examples = assembler.transform(snapshots.withColumn("weight", weight))
    regression = GeneralizedLinearRegression(
        family="binomial",
        regParam=0.001,
        weightCol="weight",
        predictionCol="probability",
    )
    return regression.fit(examples).transform(examples.where(is_current))
