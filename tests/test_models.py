"""Tests for model accuracy on held-out data and for data leakage."""

from datetime import date, datetime
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymart.models import queries
from tallymart.models.anomalies import find_anomalies
from tallymart.models.categories import predict_categories
from tallymart.models.forecast import forecast_product_sales
from tallymart.models.next_products import recommend_products
from tallymart.models.reorder import predict_reorders
from tallymart.models.segments import segment_customers
from tallymart.sources.tables import DataFolder
from tests.support.frames import row_multiset, make_df, make_dfs
from tests.support.shop import SHOP
from tests.support.sql import connect


def predict_categories_by_product(spark, products):
    predictions = predict_categories(
        make_dfs(spark, SHOP | {"products": products})
    ).collect()
    assert all(0 <= row.confidence <= 1 for row in predictions)
    return {
        row.product_id: (row.predicted_category_id, row.confidence)
        for row in predictions
    }


def test_category_accuracy_on_labelled_products_exceeds_threshold(spark, sample_data):
    predictions = queries.product_category_prediction(spark, sample_data).toPandas()
    labelled = predictions[predictions.is_labelled]
    assert len(predictions) == DataFolder(spark, sample_data)["products"].count()
    assert predictions.predicted_category_id.isin(labelled.category_id).all()
    assert (labelled.predicted_category_id == labelled.category_id).mean() > 0.7


def test_category_prediction_has_no_label_leakage(spark):
    other_products = [
        (1, "Steel bolt", None, 1),
        (2, "long BOLT", "", 1),
        (3, None, "brass nut", 2),
    ]
    predictions = {
        predict_categories_by_product(
            spark, [*other_products, (9, "rare nut", "brass", label)]
        )[9]
        for label in (1, 2, 3, None, 404)
    }
    assert [category for category, _ in predictions] == [2]


def test_predicts_majority_category_without_text_and_null_without_labels(spark):
    labelled = [(1, "bolt", None, 1), (2, "nut", None, 2), (3, "nut", None, 2)]
    assert (
        predict_categories_by_product(spark, [*labelled, (9, None, None, None)])[9][0]
        == 2
    )
    single_label_predictions = predict_categories_by_product(
        spark, [labelled[0], (9, "x", None, 404)]
    )
    assert single_label_predictions == {1: (None, 0), 9: (1, 1)}


def test_category_prediction_distinguishes_names_by_digits(spark):
    labelled = [
        (1, "M8", None, 1),
        (2, "M12", None, 2),
        (3, "M12", None, 2),
        (4, "M8", None, 1),
    ]
    predictions = predict_categories_by_product(
        spark, [*labelled, (8, "m8", None, None), (9, "m12", "", None)]
    )
    assert (predictions[8][0], predictions[9][0]) == (1, 2)


def test_forecast_fits_linear_trend_of_large_amounts_exactly(spark):
    orders = {
        "order_headers": [
            (n, 10, 7, datetime(2022 + n // 12, 1 + n % 12, 1)) for n in range(48)
        ],
        "order_items": [(n, 1, 500, n + 1, 9_876_543_210.07) for n in range(48)],
    }
    (forecast,) = forecast_product_sales(
        make_dfs(spark, SHOP | orders), "202201", "202512"
    ).collect()
    assert forecast.intercept == 0
    assert (forecast.slope, forecast.forecast_amount / 49) == pytest.approx(
        [9_876_543_210.07] * 2, 1e-14
    )


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_reorder_scores_beat_recency_baseline_and_ignore_future_orders(
    spark, sample_data
):
    def score_customers(df):
        return predict_reorders(df, date(2025, 10, 1)).orderBy("customer_id").toPandas()

    headers_df = DataFolder(spark, sample_data)["order_headers"]
    full = score_customers(headers_df)
    truncated = score_customers(headers_df.where("order_date < '2025-10-01'"))
    assert full.score.between(0, 1).all() and not truncated.reordered.any()
    assert np.allclose(full.score, truncated.score, atol=1e-9)
    recency_auc = compute_roc_auc(full.last_order_date, full.reordered)
    assert compute_roc_auc(full.score, full.reordered) > recency_auc


@pytest.mark.parametrize(
    ("first_day", "cut_off"),
    [
        ("2025-07-01", date(2025, 10, 1)),
        ("2025-08-01", date(2025, 10, 1)),
        ("1900-01-01", date(2022, 4, 1)),
    ],
)
def test_reorder_scores_are_robust_to_short_history(
    spark, sample_data, first_day, cut_off
):
    headers_df = DataFolder(spark, str(Path(sample_data).with_name("sf0.1")))[
        "order_headers"
    ]
    predictions = predict_reorders(
        headers_df.where(F.col("order_date") >= first_day), cut_off
    ).toPandas()
    recency_auc = compute_roc_auc(predictions.last_order_date, predictions.reordered)
    # A few months of history provide little signal beyond recency.
    assert (
        compute_roc_auc(predictions.score, predictions.reordered) > recency_auc - 0.01
    )


def test_reorder_scores_fall_back_to_customer_order_rates_without_labels(spark):
    headers = [
        (n, customer_id, None, datetime(2025, 9, 30))
        for n, customer_id in enumerate([1, 2, 2])
    ]
    predictions_df = predict_reorders(
        make_df(spark, "order_headers", headers), date(2025, 10, 1)
    )
    one_order_score, two_order_score = (
        row.score for row in predictions_df.orderBy("customer_id").collect()
    )
    assert 0 < one_order_score < two_order_score < 1
    single_customer = predict_reorders(
        make_df(spark, "order_headers", headers[:1]), date(2025, 10, 1)
    ).first()
    assert 0 < single_customer.score < 1


def test_segments_are_compact_and_match_nearest_centroids(spark, sample_data):
    customers = queries.customer_segments(spark, sample_data).toPandas()
    features = np.log1p(
        customers[["days_idle", "order_count", "amount"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(customers.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() > 0.97
    assert (
        squared_distances[customers.index, customers.segment].sum()
        < 0.4 * (features**2).to_numpy().sum()
    )


def test_identical_customers_share_one_segment(spark):
    orders = {
        "order_headers": [(n, n, None, datetime(2025, 1, 1)) for n in range(9)],
        "order_items": [(n, 1, 500, -1, 1) for n in range(9)],
    }
    segments_df = segment_customers(make_dfs(spark, SHOP | orders), date(2026, 1, 1))
    assert row_multiset(segments_df, "segment") == {(0,): 9}


def test_recommendations_beat_best_seller_baseline_and_ignore_future_orders(
    spark, sample_data
):
    recs_df = queries.customer_next_products(spark, sample_data)
    hits, best_seller_hits, rec_count, customer_count, rank_inversions = (
        connect(sample_data, lists=recs_df).execute("""
        WITH pairs AS (
            SELECT DISTINCT customer_id, product_id, order_date >= '2025-07-01' AS is_later
            FROM mart_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
        ),
        history AS (FROM pairs WHERE NOT is_later),
        later AS (FROM pairs SEMI JOIN history USING (customer_id) WHERE is_later),
        best_sellers AS (
            SELECT product_id FROM history GROUP BY ALL ORDER BY count(*) DESC, product_id LIMIT 10
        )
        SELECT (SELECT count(*) FROM later JOIN lists USING (customer_id, product_id)),
               (SELECT count(*) FROM later JOIN best_sellers USING (product_id)),
               (SELECT count(DISTINCT (customer_id, product_id)) FROM lists WHERE list_rank <= 10),
               (SELECT count(DISTINCT customer_id) FROM history),
               (SELECT count(*) FROM lists a JOIN lists b USING (customer_id)
                WHERE a.list_rank < b.list_rank AND a.score < b.score)
        """).fetchone()
    )
    assert (
        hits > best_seller_hits
        and rec_count == 10 * customer_count
        and not rank_inversions
    )

    tables = dict(DataFolder(spark, sample_data))
    tables["order_headers"] = tables["order_headers"].where("order_date < '2025-07-01'")
    assert row_multiset(
        recommend_products(tables, date(2025, 7, 1)).drop("score")
    ) == row_multiset(recs_df.drop("score"))


def test_recommendation_count_is_limited_by_distinct_products_sold(spark):
    recs_df = recommend_products(make_dfs(spark, SHOP), date(2017, 1, 1))
    assert set(row_multiset(recs_df.drop("score"))) == {
        (10, 1, 500),
        (10, 2, 501),
        (99, 1, 501),
        (99, 2, 500),
    }


def make_seasonal_orders():
    """Generate one customer's orders with growth, 3x December volume and four injected faults."""
    rng = Random(6)
    headers = [(999, 10, None, datetime(1900, 1, 1))]
    lines = [(999, 1, 500, 1, 1)]
    for order_id in range(48):
        year = 2022 + order_id // 12
        month = 1 + order_id % 12
        line_count = round(200 * 1.02**order_id * (3 if month == 12 else 1))
        order_lines = [
            (order_id, n, 500, rng.randint(1, 9), 10) for n in range(line_count)
        ]
        faults = {
            (2022, 5): order_lines * 2,
            (2023, 8): [],
            (2024, 2): [*order_lines, (order_id, line_count, 500, 5000, 10)],
            (2024, 12): order_lines[: line_count // 3],
        }
        headers.append((order_id, 10, None, datetime(year, month, 15)))
        lines += faults.get((year, month), order_lines)
    return {"order_headers": headers, "order_items": lines}


@pytest.mark.parametrize("series_type", ["customer", "category"])
def test_flags_injected_faults_but_not_trend_or_seasonality(spark, series_type):
    months_df = find_anomalies(make_dfs(spark, SHOP | make_seasonal_orders()))
    rows = months_df.where(F.col("series_type") == series_type).collect()
    assert len(rows) == 49
    assert {row.order_month: row.likely_cause for row in rows if row.is_anomaly} == {
        "190001": "stray_date",
        "202205": "extra_rows",
        "202308": "missing_rows",
        "202402": "mistyped_line",
        "202412": "missing_rows",
    }


def test_flags_missing_year_and_mistyped_line_in_short_series(spark, sample_data):
    # Synthetic faults: 2024 is missing, and a new customer's second order has a mistyped quantity.
    new_rows = {
        "order_headers": [(-n, -1, None, datetime(2025, n, 1)) for n in (1, 2, 3)],
        "order_items": [(-n, 1, -1, 2000 if n == 2 else 2, 150) for n in (1, 2, 3)],
        "products": [(-1, None, None, -1)],
        "product_categories": [(-1, None)],
    }
    tables = dict(DataFolder(spark, sample_data))
    tables |= {
        name: tables[name].union(df) for name, df in make_dfs(spark, new_rows).items()
    }
    tables["order_headers"] = tables["order_headers"].where("year(order_date) <> 2024")
    months = (
        find_anomalies(tables)
        .toPandas()
        .set_index(["series_type", "series_id"])
        .sort_index()
    )
    new_customer = months.loc["customer", -1].sort_values("order_month")
    assert new_customer.likely_cause.tolist() == [None, "mistyped_line", None]
    categories = months.loc["category"]
    largest_category = categories.loc[
        categories.groupby("series_id").line_count.sum().idxmax()
    ]
    causes_by_year = largest_category.groupby(
        largest_category.order_month.str[:4]
    ).likely_cause
    assert causes_by_year.get_group("2024").tolist() == ["missing_rows"] * 12
    assert len(causes_by_year.get_group("2025")) == 12


def test_anomaly_rate_is_low_on_sample_data(spark, sample_data):
    months = queries.monthly_sales_anomalies(spark, sample_data).toPandas()
    assert not months.duplicated(["series_type", "series_id", "order_month"]).any()
    assert months.deviation.notna().all() and 0 < months.is_anomaly.mean() < 0.02
    customer_count_sql = "SELECT count(DISTINCT customer_id) FROM mart_lines WHERE order_date IS NOT NULL"
    scored_customer_count = months[months.series_type == "customer"].series_id.nunique()
    assert (scored_customer_count,) == connect(sample_data).execute(
        customer_count_sql
    ).fetchone()
