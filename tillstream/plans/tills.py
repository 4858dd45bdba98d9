"""Plans for pricing till lines, assembling and generating orders, and publishing them to topics."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.lake_tables import upsert_menu
from tillstream.jobs.publish import (
    publish_orders,
    publish_records,
    publish_till_lines,
    published_records,
)
from tillstream.operators import pricing
from tillstream.operators.generate import SyntheticOrders
from tillstream.operators.relational import union_all
from tillstream.schemas import COUNTRIES, FEEDS, ITEMS
from tillstream.sources.dataset import Dataset
from tillstream.sources.lake import Lake
from tillstream.sources.log import FileLog

SYNTHETIC_BASE_TIME = datetime(2024, 5, 6, 12)


def price_till_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rung-up line with its menu name, price and total. Lines that are not on the menu are kept."""
    data = Dataset(spark, data_dir)
    return pricing.price_lines(data.till_lines, data.menu).select(
        *ITEMS.columns, "on_menu"
    )


def assemble_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate till lines into orders with a due time, global store ID and total."""
    data = Dataset(spark, data_dir)
    return pricing.assemble_orders(pricing.price_lines(data.till_lines, data.menu))


def _read_published_feeds(log: FileLog) -> DataFrame:
    return union_all(
        published_records(log, feed).select("topic", *feed.columns) for feed in FEEDS
    )


def publish_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the till lines and their orders to a new log and return the decoded records."""
    data = Dataset(spark, data_dir)
    lake = Lake.scratch(spark, "order-feed")
    log = FileLog(spark, lake.path("log"))
    publish_till_lines(data.till_lines, data.menu, log, lake)
    return _read_published_feeds(log)


def republish_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored items to a new topic and return each message with its decoded fields."""
    items = Dataset(spark, data_dir).items
    log = FileLog(spark, Lake.scratch(spark, "republish").path("log"))
    publish_records(items, ITEMS, log)
    replayed = published_records(log, ITEMS).drop("topic")
    return replayed.withColumn(
        "total_price",
        replayed["total_price"].cast(items.schema["total_price"].dataType),
    )


def menu_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next price list into the menu and return each item with its previous price and change type."""
    data = Dataset(spark, data_dir)
    return upsert_menu(data.menu, data.menu_file, Lake.scratch(spark, "menu"))


def _build_synthetic_orders(data: Dataset) -> SyntheticOrders:
    return SyntheticOrders(
        data.menu, math.ceil(data.orders.count() / len(COUNTRIES)), SYNTHETIC_BASE_TIME
    )


def generate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic orders to match the stored order count, rounded up to split evenly across countries."""
    return _build_synthetic_orders(Dataset(spark, data_dir)).orders()


def generate_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the line items for the orders returned by `generate_orders`."""
    return _build_synthetic_orders(Dataset(spark, data_dir)).items()


def publish_generated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish synthetic orders and their line items as a load test and return the decoded records."""
    generator = _build_synthetic_orders(Dataset(spark, data_dir))
    log = FileLog(spark, Lake.scratch(spark, "generated-feed").path("log"))
    publish_orders(generator.orders(), generator.items(), log)
    return _read_published_feeds(log)
