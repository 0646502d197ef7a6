"""Predict a product's category from its text with multinomial naive Bayes.

The model consists only of word counts per category. Subtracting a product's words from its own
category gives exactly the model trained without it, so every labelled product gets a
leave-one-out prediction at no extra cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.numbers import null_to_zero
from tallymart.operators.lookups import lookup_join
from tallymart.sizing import estimate_task_count
from tallymart.sources.scratch import materialize, materialize_and_count
from tallymart.sources.tables import Tables

# Words are hashed to this many features, which bounds the model size for any catalogue.
_NUM_FEATURES = 2**16
# Additive smoothing: the pseudocount for each observed feature in every category.
_SMOOTHING = 0.5


def predict_categories(tables: Tables) -> DataFrame:
    """Return each product's most likely known category and its predicted probability.

    A product is labelled if its own category is known. Products without text get the most frequent
    category. The prediction is null only if no other product is labelled.
    """
    products = materialize(_with_features(tables))
    labelled = products.where(F.col("label").isNotNull())
    categories = (
        labelled.groupBy("label").agg(F.count("*"), F.sum(F.size("features"))).collect()
    )
    model, vocab_size = materialize_and_count(_count_products_per_feature(products))
    leave_one_out_count = F.col("count") - _own_label_indicator(F.col("candidate"))
    features = products.select(
        "product_id", "label", F.explode("features").alias("feature")
    )
    evidence = (
        lookup_join(features, model, "feature")
        .select("product_id", "label", F.inline("counts"))
        .groupBy("product_id", "candidate")
        .agg(F.sum(F.log1p(leave_one_out_count / _SMOOTHING)).alias("weight"))
        .groupBy("product_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("candidate", "weight"))).alias(
                "evidence"
            )
        )
    )
    scores = _category_log_probabilities(categories, vocab_size)
    scored = products.join(evidence, "product_id", "left").withColumn("scores", scores)
    best = F.col("best")
    sum_exp = F.aggregate(
        "scores", F.lit(0.0), lambda acc, x: acc + F.exp(x.score - best.score)
    )
    return scored.withColumn("best", F.array_max("scores")).select(
        "product_id",
        "category_id",
        F.col("label").isNotNull().alias("is_labelled"),
        best.category.alias("predicted_category_id"),
        null_to_zero(F.try_divide(F.lit(1.0), sum_exp)).alias("confidence"),
    )


def _with_features(tables: Tables) -> DataFrame:
    """Return the products with their ``label``, if any, and their distinct hashed words."""
    labels = tables["product_categories"].select(
        "category_id", F.col("category_id").alias("label")
    )
    text = F.lower(F.concat_ws(" ", "product_name", "description"))
    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    features = F.array_distinct(
        F.transform(words, lambda word: F.pmod(F.hash(word), _NUM_FEATURES))
    )
    return (
        lookup_join(tables["products"], labels, "category_id")
        # Repartition, as text processing costs far more per byte than file split sizing assumes.
        .repartition(estimate_task_count(tables["products"]), "product_id").select(
            "product_id", "category_id", "label", features.alias("features")
        )
    )


def _count_products_per_feature(products: DataFrame) -> DataFrame:
    """Return each observed feature with its product ``counts`` per ``candidate`` category."""
    category_count = F.when(
        F.col("candidate").isNotNull(), F.struct("candidate", "count")
    )
    return (
        products.select(
            F.col("label").alias("candidate"), F.explode("features").alias("feature")
        )
        .groupBy("feature", "candidate")
        .count()
        .groupBy("feature")
        .agg(F.collect_list(category_count).alias("counts"))
    )


def _own_label_indicator(category: Column) -> Column:
    """Return 1 if the category is the product's own label, otherwise 0."""
    return F.col("label").eqNullSafe(category).cast("int")


def _category_log_probabilities(
    categories: list[tuple[int, int, int]], vocab_size: int
) -> Column:
    """Return a product's log-probability per category, given as (id, product count, word count)."""
    feature_count = F.size("features")

    def score_category(category: Column) -> Column:
        is_own = _own_label_indicator(category[0])
        product_count = category[1] - is_own
        word_count = category[2] - is_own * feature_count
        # log(0) is null, which excludes a category that contains only this product.
        log_probability = (
            F.log(product_count)
            + null_to_zero(F.try_element_at("evidence", category[0]))
            - feature_count * F.log(word_count / _SMOOTHING + max(vocab_size, 1))
        )
        return F.struct(
            F.round(log_probability, 6).alias("score"), category[0].alias("category")
        )

    category_stats = F.lit([list(category) for category in categories]).cast(
        "array<array<bigint>>"
    )
    return F.filter(
        F.transform(category_stats, score_category), lambda x: x.score.isNotNull()
    )
