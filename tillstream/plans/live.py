"""Plans for incrementally updated tables. Each processes the full message log and returns the result."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.daily_sales import DailySales
from tillstream.sources.dataset import Dataset
from tillstream.sources.lake import Lake
from tillstream.streaming import metrics, orders
from tillstream.streaming.live_table import LiveTable
from tillstream.streaming.price_alerts import PriceAlerts


def _catch_up_table(
    table: type[LiveTable], spark: SparkSession, data_dir: str
) -> DataFrame:
    return table(Lake.scratch(spark, table.name)).catch_up(Dataset(spark, data_dir).log)


def stream_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running sales totals per store."""
    return _catch_up_table(metrics.StoreSales, spark, data_dir)


def stream_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per country and hour, separating late orders sent over 30 minutes after the hour ends."""
    return _catch_up_table(metrics.HourlyVolume, spark, data_dir)


def stream_sliding_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment method's order share per country over a one-hour sliding window, to detect outages."""
    return _catch_up_table(metrics.PaymentMix, spark, data_dir)


def stream_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling items per hour."""
    return _catch_up_table(metrics.TopItems, spark, data_dir)


def stream_store_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each store's till activity, closing a session after more than 30 minutes of inactivity."""
    return _catch_up_table(metrics.StoreSessions, spark, data_dir)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput per topic in 15-minute windows, alerting when over 1% of messages are malformed."""
    return _catch_up_table(metrics.FeedHealth, spark, data_dir)


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered orders from the topic. Different orders that share an id are all kept."""
    return _catch_up_table(orders.DistinctOrders, spark, data_dir)


def stream_order_item_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each item message to order messages with the same order id sent within an hour of it."""
    return _catch_up_table(orders.ItemOrderJoin, spark, data_dir)


def stream_order_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track, per order id, whether and when the item amounts summed to the order total."""
    return _catch_up_table(orders.OrderCompletion, spark, data_dir)


def stream_menu_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item messages with an unknown item, a missing price or a price that differs from the menu."""
    data = Dataset(spark, data_dir)
    return PriceAlerts(Lake.scratch(spark, PriceAlerts.name), data.menu).catch_up(
        data.log
    )


def warehouse_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected orders from the topic into the stored orders and return the result."""
    data = Dataset(spark, data_dir)
    table = orders.CurrentOrders(Lake.scratch(spark, "current-orders"))
    table.create(data.orders)
    return table.catch_up(data.log)


def daily_sales_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving orders found only in the topic into the daily summary of the stored orders."""
    data = Dataset(spark, data_dir)
    summary = DailySales(Lake.scratch(spark, "daily-sales"), data.orders)
    summary.merge(data.messages)
    return summary.read()
