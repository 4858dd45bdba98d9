"""Transformations between records, messages and the bronze and silver layers. None requires a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.wire import (
    UNWRAPPERS,
    message_text,
    parse_payload,
    row_json,
    wire_encode,
)
from tillstream.operators.relational import with_column_evaluated_once
from tillstream.schemas import POSITION_COLUMNS, Feed


def serialize_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Serialize each record to a double-encoded JSON `msg_value`, using the feed's JSON keys."""
    payload = row_json(*(F.col(field.column).alias(field.key) for field in feed.fields))
    return records.select(wire_encode(payload).alias("msg_value"))


def to_bronze(
    messages: DataFrame, extra_columns: Sequence[str | Column] = ()
) -> DataFrame:
    """Select each message's raw text and timestamp, plus any `extra_columns`."""
    return messages.select(
        message_text().alias("value"),
        F.col("broker_ts").alias("producer_timestamp"),
        *extra_columns,
    )


def filter_by_topics(messages: DataFrame, *topics: str) -> DataFrame:
    return messages.filter(F.col("topic").isin(*topics))


def with_payload(
    df: DataFrame, text: Column, schema: str, unwrap: str = "decode"
) -> DataFrame:
    """Parse `text` into a `payload` struct column, which is null for malformed messages.

    `unwrap` selects how to remove the outer encoding: `decode` is lossless, `strip` deletes the escapes.
    """
    if unwrap not in UNWRAPPERS:
        raise ValueError(f"unwrap must be one of {sorted(UNWRAPPERS)}: {unwrap!r}")
    return with_column_evaluated_once(
        df, "payload", parse_payload(UNWRAPPERS[unwrap](text), schema)
    )


def to_silver(bronze: DataFrame, feed: Feed, unwrap: str = "decode") -> DataFrame:
    """Parse each bronze row into typed columns named after the JSON keys. Malformed rows become all nulls."""
    return with_payload(bronze, F.col("value"), feed.silver_schema, unwrap).select(
        "payload.*"
    )


def to_silver_with_provenance(
    bronze: DataFrame, feed: Feed, unwrap: str = "decode"
) -> DataFrame:
    """Parse bronze rows into silver, keeping the producer timestamp and the raw text of corrupt records."""
    is_corrupt = F.col("payload").isNull()
    return with_payload(bronze, F.col("value"), feed.silver_schema, unwrap).select(
        "payload.*",
        is_corrupt.alias("is_corrupt"),
        F.when(is_corrupt, F.col("value")).alias("corrupt_record"),
        "producer_timestamp",
    )


def payload_columns(feed: Feed) -> list[Column]:
    """Return the `payload` fields aliased to their column names."""
    return [F.col("payload")[field.key].alias(field.column) for field in feed.fields]


def parse_messages(messages: DataFrame, *feeds: Feed) -> DataFrame:
    """Parse the feeds' messages into position, `broker_ts` and typed field columns, dropping malformed ones."""
    merged_feed = Feed(
        "", tuple(dict.fromkeys(field for feed in feeds for field in feed.fields))
    )
    subscribed = filter_by_topics(messages, *(feed.topic for feed in feeds))
    return (
        with_payload(subscribed, message_text(), merged_feed.silver_schema)
        .filter(F.col("payload").isNotNull())
        .select(*POSITION_COLUMNS, "broker_ts", *payload_columns(merged_feed))
    )


def with_silver_types(records: DataFrame, feed: Feed) -> DataFrame:
    """Cast columns to their silver types: ids to strings and totals to doubles."""
    return records.withColumns(
        {
            field.column: F.col(field.column).cast(field.silver_type)
            for field in feed.fields
        }
    )


def from_silver(silver: DataFrame, feed: Feed) -> DataFrame:
    """Prepare silver rows for reports: rename JSON keys to column names and cast store and item ids to numbers."""
    id_fields = [
        field
        for field in feed.fields
        if field.silver_type == "string" and field.sent_type != "string"
    ]
    numeric_ids = {
        field.column: F.col(field.column).try_cast(field.sent_type)
        for field in id_fields
    }
    return with_column_names(silver, feed).withColumns(numeric_ids)


def with_key_names(records: DataFrame, feed: Feed) -> DataFrame:
    """Rename columns to their JSON keys, e.g. `order_id` to `OrderID`."""
    return records.withColumnsRenamed(dict(zip(feed.columns, feed.keys)))


def with_column_names(silver: DataFrame, feed: Feed) -> DataFrame:
    """Rename JSON keys to their column names, e.g. `OrderID` to `order_id`."""
    return silver.withColumnsRenamed(dict(zip(feed.keys, feed.columns)))
