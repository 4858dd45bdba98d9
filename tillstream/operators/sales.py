"""Sales, order volume and payment reports. Window functions run only on pre-aggregated rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import (
    DAY,
    HOUR,
    day_start,
    floor_time,
    week_start,
    utc_day,
)
from tillstream.functions.measures import share_within, top_value, total
from tillstream.operators.orders import (
    filter_dated_orders,
    aggregate_lines_by,
    deduplicate_stores,
)
from tillstream.operators.percentiles import (
    percentile,
    build_ranked_histogram,
    sample_stddev,
)
from tillstream.operators.relational import join_null_safe, union_all
from tillstream.schemas import STORE_KEY_COLUMNS


def sales_measures() -> list[Column]:
    """Return aggregate expressions for order count, revenue and the mean of non-null order amounts."""
    return [
        F.count("*").alias("order_count"),
        total("total_amount").alias("revenue"),
        F.try_divide(F.sum("total_amount"), F.count("total_amount")).alias(
            "mean_order_value"
        ),
    ]


def sales_performance(
    orders: DataFrame, keys: Sequence[str] = ("country", "global_id")
) -> DataFrame:
    """Aggregate sales per store. The default key includes country because two countries can share a global id."""
    return orders.groupBy(*keys).agg(*sales_measures())


def compute_order_volume(orders: DataFrame) -> DataFrame:
    """Count orders per country and UTC hour, day and week. Days and weeks are rolled up from the hourly counts."""
    hour = F.col("hour")
    bucket_starts = {
        "hour": hour,
        "day": floor_time(hour, DAY),
        "week": day_start(week_start(utc_day(hour))),
    }
    buckets = [
        F.struct(F.lit(grain).alias("grain"), start.alias("bucket_start"))
        for grain, start in bucket_starts.items()
    ]
    return (
        filter_dated_orders(orders)
        .groupBy("country", floor_time(F.col("order_ts"), HOUR).alias("hour"))
        .count()
        .select("country", "count", F.inline(F.array(*buckets)))
        .groupBy("grain", "country", "bucket_start")
        .agg(F.sum("count").alias("order_count"))
    )


def compute_payment_preferences(orders: DataFrame) -> DataFrame:
    """Count orders per country and payment method, with each method's share of the country's orders."""
    counts = orders.groupBy("country", "payment_method").agg(
        F.count("*").alias("order_count")
    )
    return counts.withColumn("order_share", share_within("order_count", "country"))


def compute_order_value_percentiles(orders: DataFrame) -> DataFrame:
    """Compute exact quartiles, p99, range and standard deviation of order value per country and payment method."""
    keys = ["country", "payment_method"]
    return (
        build_ranked_histogram(orders, keys, F.col("total_amount"))
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("order_count"),
            F.min("value").alias("min_amount"),
            *(percentile(percent).alias(f"p{percent}") for percent in (25, 50, 75, 99)),
            F.max("value").alias("max_amount"),
            sample_stddev().alias("stddev_amount"),
        )
    )


def build_regional_rollup(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up sales by listed store, region, country and chain, with each row's share of its parent's revenue."""
    store_sales = deduplicate_stores(stores, "sales_region").join(
        sales_performance(orders, STORE_KEY_COLUMNS), STORE_KEY_COLUMNS, "left"
    )
    measures = [
        F.count("*").alias("store_count"),
        total("order_count").alias("order_count"),
        total("revenue").alias("revenue"),
    ]
    keys = ["country", "sales_region", "store_id"]
    level = F.when(F.grouping("sales_region") == 1, "country").when(
        F.grouping("store_id") == 1, "region"
    )
    grouped_sales = store_sales.groupingSets([keys[:1], keys[:2], keys], *keys)
    rollup = union_all(
        [
            grouped_sales.agg(
                level.otherwise("store").alias("rollup_level"), *measures
            ),
            store_sales.agg(F.lit("chain").alias("rollup_level"), *measures),
        ]
    )
    # Parent revenue is the sum over all rows at the same level that share the parent's keys.
    parent_window = Window.partitionBy(
        "rollup_level",
        F.when(F.col("rollup_level").isin("store", "region"), F.col("country")),
        F.when(F.col("rollup_level") == "store", F.col("sales_region")),
    )
    parent_share = F.try_divide("revenue", F.sum("revenue").over(parent_window))
    return rollup.select(
        "rollup_level",
        *keys,
        "store_count",
        "order_count",
        "revenue",
        F.when(F.col("rollup_level") != "chain", parent_share).alias("parent_share"),
    )


def build_daily_dashboard(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Summarize sales, volume, top item and top payment method per country and day."""
    keys = ["country", "order_day"]
    orders = filter_dated_orders(orders)
    daily_sales = (
        orders.groupBy(*keys, "payment_method", "store_id")
        .agg(*sales_measures())
        # Each day now has one row per store and method. The window and both aggregates below reuse this shuffle.
        .repartition(*keys)
        .withColumn(
            "method_orders",
            F.sum("order_count").over(Window.partitionBy(*keys, "payment_method")),
        )
        .groupBy(*keys)
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("revenue").alias("revenue"),
            F.count_distinct("store_id").alias("active_stores"),
            top_value("payment_method", "method_orders").alias("top_payment_method"),
        )
    )
    daily_units = (
        aggregate_lines_by(
            items.dropna(subset=["item_id", "quantity"]),
            orders,
            keys,
            {"item_units": "quantity"},
        )
        .groupBy(*keys)
        .agg(
            F.sum("item_units").alias("units"),
            top_value("item_id", "item_units").alias("top_item_id"),
        )
    )
    return join_null_safe(daily_sales, daily_units, keys, "left").select(
        *keys,
        "order_count",
        "revenue",
        "active_stores",
        F.coalesce("units", F.lit(0)).alias("units"),
        "top_item_id",
        "top_payment_method",
    )
