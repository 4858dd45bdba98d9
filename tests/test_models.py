"""Evaluate models on held-out data against simple baselines."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.comparing import assert_same_rows, sorted_rows, run_sql, sql_rows
from tests.made_up import item, order, table
from tillstream.models import addons, demand, payments, unusual_orders
from tillstream.models.segments import segment_stores
from tillstream.plans import predictions
from tillstream.schemas import (
    MENU_SCHEMA,
    PAYMENT_METHODS,
    STORED_ITEMS_SCHEMA,
    STORED_ORDERS_SCHEMA,
    STORES_SCHEMA,
)
from tillstream.sources.dataset import Dataset

STORE_DAYS_SCHEMA = (
    "country string, store_id bigint, order_day date, order_count bigint"
)
HELD_OUT_DAYS_SQL = """
    SELECT country, store_id, order_day, order_count AS actual_orders,
        coalesce(avg(order_count) FILTER (NOT held_out) OVER (PARTITION BY country, store_id), 0) AS baseline_orders
    FROM (SELECT *, max(order_day) OVER () - order_day < 14 AS held_out FROM {store_days})
    QUALIFY held_out
"""
PAYABLE_ORDERS_SQL = """(
    SELECT DISTINCT * FROM {listed_orders}
    WHERE order_id IS NOT NULL AND total_amount > 0 AND payment_method IN ('Credit Card', 'Cash', 'Mobile Payment')
)"""


def test_forecast_covers_every_store_and_held_out_day(spark, any_data):
    forecast = predictions.store_demand_forecast(spark, any_data).toArrow()
    assert_same_rows(
        forecast.drop_columns("predicted_orders"), run_sql(any_data, HELD_OUT_DAYS_SQL)
    )
    assert all(
        0 <= predicted < math.inf
        for predicted in forecast["predicted_orders"].to_pylist()
    )


@pytest.mark.parametrize(
    ("scale", "error_ratio"), [("sf0.001", 1.1), ("sf0.01", 1.1), ("sf0.1", 0.97)]
)
def test_forecast_beats_mean_baseline_with_enough_data(
    spark, data_root, scale, error_ratio
):
    forecast = (
        predictions.store_demand_forecast(spark, str(data_root / scale))
        .toArrow()
        .to_pandas()
    )
    assert forecast.predicted_orders.sum() == pytest.approx(
        forecast.baseline_orders.sum(), rel=0.25
    )
    error = (forecast.predicted_orders - forecast.actual_orders).abs().sum()
    assert (
        error
        <= error_ratio * (forecast.baseline_orders - forecast.actual_orders).abs().sum()
    )


def test_forecast_learns_weekly_seasonality_without_holdout_leakage(spark):
    def predict_orders(held_out_count):
        counts = [900 if day % 7 == 5 else 300 for day in range(56)] + [
            held_out_count
        ] * 14
        rows = [
            ("UK", 1, date(2024, 1, 1) + timedelta(day), count)
            for day, count in enumerate(counts)
        ]
        daily_orders = table(spark, STORE_DAYS_SCHEMA, rows)
        return [
            row[-1] for row in sorted_rows(demand.backtest_order_forecast(daily_orders))
        ]

    assert predict_orders(0) == pytest.approx(
        [300, 300, 300, 300, 300, 900, 300] * 2, rel=0.01
    )
    assert predict_orders(5000) == pytest.approx(predict_orders(0))


def test_forecast_is_less_sensitive_to_outliers_than_mean_baseline(spark):
    rows = [
        ("UK", 1, date(2024, 1, 1) + timedelta(day), 5000 if day == 30 else 100)
        for day in range(70)
    ]
    forecast = (
        demand.backtest_order_forecast(table(spark, STORE_DAYS_SCHEMA, rows))
        .toArrow()
        .to_pandas()
    )
    assert (forecast.predicted_orders - 100).abs().sum() < 0.6 * (
        forecast.baseline_orders - 100
    ).abs().sum()


def test_stores_are_assigned_to_nearest_centroid(spark, every_data):
    store_sales = sql_rows(
        every_data,
        """SELECT country, store_id, list(item_id), list(quantity) FROM {lines_at_stores}
        SEMI JOIN menu USING (item_id) WHERE quantity > 0 GROUP BY ALL""",
    )
    rows = sorted_rows(predictions.store_segments(spark, every_data))
    assert [row[:3] for row in rows] == [
        (country, store, sum(units)) for country, store, _, units in store_sales
    ]
    if not rows:
        return
    num_features = max(max(ids) for _, _, ids, _ in store_sales) + 1
    profiles = np.array(
        [
            np.bincount(ids, units, num_features) / sum(units)
            for _, _, ids, units in store_sales
        ]
    )
    labels = np.array([row[3] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row[4] for row in rows] == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 0.001).all()
    if sum(row[2] for row in rows) >= 100_000:
        assert (assigned_distances**2).sum() <= 0.7 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


def test_segmentation_is_deterministic(spark, data_root):
    assert_same_rows(
        *(
            predictions.store_segments(spark, str(data_root / "sf0.001"))
            for _ in range(2)
        )
    )


def test_segmentation_raises_if_not_converged(spark):
    profiles = spark.range(200).selectExpr(
        "'UK' AS country", "id AS store_id", "array(sin(id), cos(id*3)) AS shares"
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        segment_stores(profiles, restarts=1, max_iterations=1)


def test_recommender_hit_rate_beats_popularity_baseline(spark, every_data):
    menu = [item_id for (item_id,) in sql_rows(every_data, "SELECT item_id FROM menu")]
    baskets = sql_rows(
        every_data,
        """SELECT order_id, first(item_id ORDER BY order_item_id DESC NULLS LAST, item_id DESC), list(DISTINCT item_id)
        FROM order_items SEMI JOIN menu USING (item_id) WHERE order_id IS NOT NULL GROUP BY order_id""",
    )
    popularity = Counter(
        i
        for order_id, _, ids in baskets
        if not order_id.endswith(tuple("def"))
        for i in ids
    )
    best_sellers = sorted(menu, key=lambda item_id: (-popularity[item_id], item_id))
    test_baskets = [
        basket
        for basket in baskets
        if basket[0].endswith(tuple("def")) and len(basket[2]) > 1
    ]

    hits = baseline_hits = 0
    rows = sorted_rows(predictions.basket_addon_recommender(spark, every_data))
    for (*test_case, recommendations, is_hit), (order_id, held_out_item, ids) in zip(
        rows, test_baskets, strict=True
    ):
        candidates = [
            item_id
            for item_id in best_sellers
            if item_id == held_out_item or item_id not in ids
        ]
        assert test_case == [order_id, held_out_item] and is_hit == (
            held_out_item in recommendations
        )
        assert (
            len(recommendations)
            == len(set(recommendations) & set(candidates))
            == min(3, len(candidates))
        )
        hits += is_hit
        baseline_hits += held_out_item in candidates[:3]
    assert len(rows) < 400 or hits >= 1.3 * baseline_hits


def test_recommendations_fall_back_to_popularity_and_are_limited_to_remaining_menu_items(
    spark,
):
    menu = table(spark, MENU_SCHEMA, made_up.MENU[:4])
    purchases = [("a", 1), ("a", 3), ("b", 4), ("c", 4), ("c", 900), (None, 2)]
    model = addons.fit_addon_model(
        table(spark, "order_id string, item_id bigint", purchases), menu
    )
    baskets = spark.range(1).select(
        F.explode(F.lit([[1], [2], [1, 2, 3, 4]])).alias("basket")
    )
    recommendations = addons.recommend_addons(
        baskets.select(F.col("basket").cast("array<bigint>")), model
    )
    assert dict(sorted_rows(recommendations)) == {
        (1,): (3, 4, 2),
        (2,): (4, 1, 3),
        (1, 2, 3, 4): (),
    }


def test_payment_model_log_loss_beats_class_prior_baseline(spark, every_data):
    test_sql = f"""SELECT order_id, country, store_id, total_amount, payment_method
        FROM {PAYABLE_ORDERS_SQL} WHERE order_day >= '2024-04-08'"""
    train_sql = f"SELECT payment_method FROM {PAYABLE_ORDERS_SQL} WHERE order_day < '2024-04-08'"
    predicted = predictions.payment_method_model(spark, every_data).toArrow()
    assert_same_rows(
        predicted.drop_columns(payments.PROBABILITY_COLUMNS),
        run_sql(every_data, test_sql),
    )

    rows = sorted_rows(predicted)
    counts = Counter(method for (method,) in sql_rows(every_data, train_sql))
    assert all(min(row[5:]) > 0 and math.isclose(sum(row[5:]), 1) for row in rows)
    log_loss = -sum(math.log(row[5 + PAYMENT_METHODS.index(row[4])]) for row in rows)
    assert len(rows) < 400 or log_loss <= 0.97 * -sum(
        math.log(counts[row[4]] / counts.total()) for row in rows
    )


def test_payment_model_fit_on_empty_data_predicts_uniform_probabilities(
    spark, awkward_data
):
    data = Dataset(spark, awkward_data)
    orders = payments.filter_eligible_orders(data.orders, data.stores)
    predicted = payments.predict_payment(
        orders.drop("payment_method"), payments.fit_payment_model(orders.limit(0))
    )
    assert set(sorted_rows(predicted.select(*payments.PROBABILITY_COLUMNS))) == {
        (1 / 3, 1 / 3, 1 / 3)
    }


def test_anomaly_score_is_sum_of_feature_scores_for_every_order(spark, any_data):
    scores = predictions.unusual_order_scores(spark, any_data).toArrow()
    expected_sql = "SELECT order_id FROM (SELECT DISTINCT * FROM store_orders WHERE order_id IS NOT NULL)"
    assert_same_rows(scores.select(["order_id"]), run_sql(any_data, expected_sql))
    for row in scores.to_pylist():
        feature_scores = [
            row[f"{feature}_surprise"] for feature in unusual_orders.FEATURES
        ]
        assert min(feature_scores) >= 0 and math.isclose(
            row["score"], sum(feature_scores)
        )


def test_per_store_anomalies_score_highest_with_correct_reason(spark):
    # Behavior that is anomalous at the daytime cash store is normal at the nighttime card store.
    night = {"order_date": "2024-04-27 02:00:00"}
    card = {"payment_method": "Credit Card"}
    normal_orders = [order(f"day{n}", store_id=2) for n in range(500)]
    normal_orders += [
        order(f"night{n}", store_id=40, **night, **card) for n in range(100)
    ]
    anomalies = {
        "amount": {"total_amount": 9000},
        "hour": night,
        "payment": card,
        "basket": {},
        "balance": {},
    }
    item_overrides = {
        "amount": {"total_price": 9000},
        "basket": {"quantity": 60},
        "balance": {"total_price": 170},
    }
    orders = normal_orders + [
        order(feature, store_id=2, **overrides)
        for feature, overrides in anomalies.items()
    ]
    items = [
        item(order_id=order_id, **item_overrides.get(order_id, {}))
        for order_id, *_ in orders
    ]
    scores = unusual_orders.score_orders(
        table(spark, STORED_ORDERS_SCHEMA, orders),
        table(spark, STORED_ITEMS_SCHEMA, items),
        table(spark, STORES_SCHEMA, made_up.STORES),
    )
    top_scores = scores.orderBy(F.desc("score")).limit(len(anomalies))
    assert sorted_rows(top_scores.select("order_id", "main_reason")) == [
        (feature, feature) for feature in sorted(anomalies)
    ]
