"""Plans for models trained on the order history. Predictive models are evaluated on held-out data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.models import addons, demand, payments, segments, unusual_orders
from tillstream.operators.store_activity import compute_daily_store_sales
from tillstream.schemas import STORE_KEY_COLUMNS
from tillstream.sources.dataset import Dataset
from tillstream.sources.lake import Lake


def item_demand_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day units per item and store with exponential smoothing, for kitchen preparation."""
    data = Dataset(spark, data_dir)
    return demand.forecast_item_demand(data.items, data.orders, data.stores)


def store_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each store's daily order forecast against the last two weeks of actuals, training on earlier days."""
    data = Dataset(spark, data_dir)
    return demand.backtest_order_forecast(
        compute_daily_store_sales(data.orders, data.stores)
    )


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by item sales mix."""
    data = Dataset(spark, data_dir)
    result = segments.segment_stores(
        segments.build_store_profiles(data.items, data.orders, data.stores, data.menu)
    )
    Lake.scratch(spark, "segments").replace(result.mean_profiles, "segment_profiles")
    return result.stores


def basket_addon_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three add-ons per held-out order (id ending in d, e or f), training on all other orders."""
    data = Dataset(spark, data_dir)
    is_test = F.substring("order_id", -1, 1).isin("d", "e", "f")
    model = addons.fit_addon_model(data.items.filter(~is_test), data.menu)
    model = Lake.scratch(spark, "addons").replace(model, "addon_model")
    return addons.evaluate_leave_one_out(data.items.filter(is_test), data.menu, model)


def payment_method_model(
    spark: SparkSession, data_dir: str, first_test_day: str = "2024-04-08"
) -> DataFrame:
    """Predict payment method probabilities for orders on or after `first_test_day`, training on earlier orders."""
    data = Dataset(spark, data_dir)
    orders = payments.filter_eligible_orders(data.orders, data.stores)
    is_train = F.col("order_day") < first_test_day
    model = payments.fit_payment_model(orders.filter(is_train))
    model = Lake.scratch(spark, "payments").replace(model, "payment_model")
    predictions = payments.predict_payment(orders.filter(~is_train), model)
    return predictions.select(
        "order_id",
        *STORE_KEY_COLUMNS,
        "total_amount",
        "payment_method",
        *payments.PROBABILITY_COLUMNS
    )


def unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's anomaly score from its amount, basket, hour and payment, relative to its store."""
    data = Dataset(spark, data_dir)
    return unusual_orders.score_orders(data.orders, data.items, data.stores)
