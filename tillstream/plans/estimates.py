"""Plans for sketch-based approximate queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import sketches
from tillstream.operators.layers import parse_messages
from tillstream.schemas import ORDERS
from tillstream.sources.dataset import Dataset
from tillstream.sources.lake import Lake


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct orders per topic from persisted daily sketches."""
    daily = sketches.build_daily_order_sketches(Dataset(spark, data_dir).messages)
    return sketches.estimate_distinct_orders_to_date(
        Lake.scratch(spark, "sketches").replace(daily, "order_sketches")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per store in bounded memory."""
    return sketches.estimate_order_value_quantiles(Dataset(spark, data_dir).orders)


def approx_popular_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complete baskets that account for at least 0.5% of orders, without counting every combination."""
    return sketches.estimate_frequent_baskets(Dataset(spark, data_dir).items)


def approx_known_order_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check incoming order ids against a Bloom filter so that only likely duplicates need a lookup."""
    data = Dataset(spark, data_dir)
    bloom_filter = Lake.scratch(spark, "screen").replace(
        sketches.build_order_bloom_filter(data.orders), "known_orders"
    )
    incoming = parse_messages(data.messages, ORDERS.only("order_id")).dropna(
        subset="order_id"
    )
    return sketches.probe_order_bloom_filter(
        incoming.groupBy("order_id").agg(F.count("*").alias("message_count")),
        bloom_filter,
    )
