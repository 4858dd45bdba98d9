"""Plans for ingestion: topic subscriptions, bronze and silver loads, and the warehouse export."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.jobs.lake_tables import refresh_dashboard_from_silver
from tillstream.operators.layers import (
    filter_by_topics,
    with_column_names,
    with_key_names,
    with_silver_types,
)
from tillstream.operators.relational import empty_table, union_all, union_labelled
from tillstream.schemas import (
    BRONZE_SCHEMA,
    FEEDS,
    ITEMS,
    ORDERS,
    POSITION_COLUMNS,
    TOPICS,
    Feed,
)
from tillstream.sources.dataset import Dataset
from tillstream.sources.lake import Lake
from tillstream.sources.log import EARLIEST, Subscription
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming import ingest
from tillstream.streaming.consumers import (
    RECEIVED_MESSAGE_SCHEMA,
    BoundedReader,
    ConsumerGroup,
    drain_groups,
    start_subscription,
)
from tillstream.streaming.runner import DRAIN_TRIGGER, await_all


def subscribe_topic_pattern(
    spark: SparkSession, data_dir: str, pattern: str = ingest.ORDER_TOPIC_PATTERN
) -> DataFrame:
    """Consume all messages from topics matching `pattern`. `routed` flags those that map to a bronze table."""
    lake = Lake.scratch(spark, "subscription")
    await_all(
        [
            start_subscription(
                Dataset(spark, data_dir).log,
                lake,
                "received",
                Subscription(pattern=pattern),
            )
        ]
    )
    return lake.read("received", RECEIVED_MESSAGE_SCHEMA).withColumn(
        "routed", F.col("topic").isin(*TOPICS)
    )


def consumer_group_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each consumer group from its committed offsets and return the messages it receives."""
    data = Dataset(spark, data_dir)
    lake = Lake.scratch(spark, "reader-groups")
    groups = drain_groups(data.log, lake, data.consumer_offsets)
    group_dfs = [
        ConsumerGroup(lake, group).inbox.read().withColumn("group_id", F.lit(group))
        for group in groups
    ]
    received = union_all(
        [empty_table(spark, f"group_id string, {RECEIVED_MESSAGE_SCHEMA}"), *group_dfs]
    )
    return received.select("group_id", *POSITION_COLUMNS, "value")


def bounded_batch_drain(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Consume the order topics in batches of at most `limit` messages (default: one eighth of the backlog)."""
    data = Dataset(spark, data_dir)
    lake = Lake.scratch(spark, "bounded-batches")
    if limit is None:
        limit = max(math.ceil(filter_by_topics(data.messages, *TOPICS).count() / 8), 1)
    readers = [BoundedReader(lake, topic, limit) for topic in TOPICS]
    await_all(reader.start(data.log) for reader in readers)
    received = union_all(reader.read() for reader in readers)
    return received.select(
        *POSITION_COLUMNS, F.octet_length("value").alias("value_bytes"), "batch_no"
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw messages from the order topics and return the resulting bronze tables."""
    lake = Lake.scratch(spark, "bronze")
    await_all(
        ingest.start_bronze(
            Dataset(spark, data_dir).log, lake, start=EARLIEST, trigger=DRAIN_TRIGGER
        ).values()
    )
    tables = {
        table: lake.read(table, BRONZE_SCHEMA)
        for table in map(ingest.bronze_table, TOPICS)
    }
    return union_labelled(tables, "bronze_table")


def _load_silver(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = Lake.scratch(spark, "silver")
    backlog = Dataset(spark, data_dir).backlog_stream(feed)
    await_all(
        [
            ingest.start_silver_table(
                backlog, lake, feed, unwrap="strip", trigger=DRAIN_TRIGGER
            )
        ]
    )
    return with_column_names(ingest.read_silver(lake, feed), feed)


def silver_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze backlog into silver orders, unwrapping payloads by stripping escapes."""
    return _load_silver(spark, data_dir, ORDERS)


def silver_order_items_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze backlog into silver items, unwrapping payloads by stripping escapes."""
    return _load_silver(spark, data_dir, ITEMS)


def silver_items_rebuild_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver items from bronze with lossless decoding, preserving accents, quotes and backslashes."""
    backlog = Dataset(spark, data_dir).backlog_stream(ITEMS)
    return with_column_names(
        ingest.rebuild_silver(Lake.scratch(spark, "silver"), ITEMS, backlog), ITEMS
    )


def _read_warehouse_tables(warehouse: Warehouse) -> DataFrame:
    tables = {
        feed.topic: with_column_names(warehouse.read(feed.topic), feed)
        for feed in FEEDS
    }
    return union_labelled(tables, "warehouse_table")


def gold_warehouse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored orders and items with the silver schema and return the warehouse tables."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_folder(spark, Lake.scratch(spark, "warehouse").root)
    sources = {ORDERS: data.orders, ITEMS: data.items}
    warehouse.export(
        {
            feed.topic: with_key_names(with_silver_types(sources[feed], feed), feed)
            for feed in FEEDS
        }
    )
    return _read_warehouse_tables(warehouse)


def topics_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order topics through bronze and silver and return the warehouse tables, one row per message."""
    lake = Lake.scratch(spark, "all-layers")
    warehouse = Warehouse.in_folder(spark, lake.path("warehouse"))
    ingest.run_all_layers(Dataset(spark, data_dir).log, lake, warehouse, unwrap="strip")
    return _read_warehouse_tables(warehouse)


def topics_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily dashboard table from the order topics via bronze and losslessly decoded silver."""
    lake = Lake.scratch(spark, "dashboard")
    ingest.catch_up(Dataset(spark, data_dir).log, lake)
    return refresh_dashboard_from_silver(
        lake, Warehouse.in_folder(spark, lake.path("warehouse"))
    )
