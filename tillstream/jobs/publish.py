"""Jobs that publish orders and their line items to the order topics."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.wire import message_text
from tillstream.operators.layers import (
    filter_by_topics,
    payload_columns,
    serialize_records,
    with_payload,
)
from tillstream.operators.pricing import assemble_orders, price_lines
from tillstream.schemas import ITEMS, ORDERS, POSITION_COLUMNS, Feed
from tillstream.session import run_concurrently
from tillstream.sources.lake import Lake
from tillstream.sources.log import MessageLog

REJECTED_LINES = "rejected_till_lines"


def publish_records(records: DataFrame, feed: Feed, log: MessageLog) -> None:
    """Publish each record to the feed's topic as one unkeyed message in the wire format."""
    log.publish(feed.topic, serialize_records(records, feed))


def publish_orders(orders: DataFrame, items: DataFrame, log: MessageLog) -> None:
    """Publish orders and items to their topics concurrently. Consumers may see either first."""
    run_concurrently(
        orders.sparkSession,
        partial(publish_records, orders, ORDERS, log),
        partial(publish_records, items, ITEMS, log),
    )


def publish_till_lines(
    till_lines: DataFrame, menu: DataFrame, log: MessageLog, lake: Lake
) -> None:
    """Price the lines, build their orders and publish both. Rejected lines are appended to a lake table."""
    reason = (
        F.when(F.col("order_id").isNull(), "no_order_id")
        .when(F.col("quantity").isNull(), "no_quantity")
        .when(~F.col("on_menu"), "not_on_menu")
    )
    lines = price_lines(till_lines, menu).withColumn("reason", reason)
    accepted = lines.filter(F.col("reason").isNull())
    rejected = lines.filter(F.col("reason").isNotNull()).select(
        *till_lines.columns, "reason"
    )
    run_concurrently(
        lake.spark,
        partial(publish_orders, assemble_orders(accepted), accepted, log),
        partial(lake.append, rejected, REJECTED_LINES),
    )


def published_records(log: MessageLog, feed: Feed) -> DataFrame:
    """Read a feed's messages with their log position, raw text `value` and fields parsed with the producer schema."""
    messages = with_payload(
        filter_by_topics(log.read(), feed.topic), message_text(), feed.sent_schema
    )
    return messages.select(
        *POSITION_COLUMNS, message_text().alias("value"), *payload_columns(feed)
    )
