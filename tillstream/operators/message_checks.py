"""Data quality checks for raw messages: encoding, payload validation and schema drift."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import parse_order_date
from tillstream.functions.measures import join_matching_names
from tillstream.functions.orders import line_total
from tillstream.functions.wire import (
    is_empty,
    is_json_object,
    is_quoted,
    message_text,
    parse_payload,
    parse_fields,
    strip_escapes,
    wire_decode,
)
from tillstream.operators.layers import filter_by_topics, payload_columns, with_payload
from tillstream.operators.relational import with_column_evaluated_once
from tillstream.schemas import FEEDS, ORDERS, POSITION_COLUMNS, TOPICS, Feed

JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def classify_message_encoding(messages: DataFrame) -> DataFrame:
    """Decode each message and classify its `wire_form`: encoded `once` or `twice`, `empty` or `malformed`."""
    text = message_text()
    wire_form = (
        F.when(is_empty(text), "empty")
        .when(~is_json_object(F.col("decoded")), "malformed")
        .when(is_quoted(text), "twice")
        .otherwise("once")
    )
    decoded = with_column_evaluated_once(messages, "decoded", wire_decode(text))
    return decoded.select(*POSITION_COLUMNS, "decoded", wire_form.alias("wire_form"))


def find_unwrap_corruption(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's well-formed messages that stripping escapes loses or alters, with the changed fields.

    Decoding and stripping escapes give the same text for nearly all messages, so only mismatches are parsed.
    """
    exact = F.col("parsed.exact")
    stripped = F.col("parsed.stripped")
    texts = F.struct(
        wire_decode(message_text()).alias("exact"),
        strip_escapes(message_text()).alias("stripped"),
    )
    unwrapped = with_column_evaluated_once(
        filter_by_topics(messages, feed.topic), "texts", texts
    )
    mismatches = unwrapped.filter(F.col("texts.exact") != F.col("texts.stripped"))
    payloads = [
        parse_payload(F.col("texts")[mode], feed.silver_schema).alias(mode)
        for mode in ("exact", "stripped")
    ]
    changed_fields = join_matching_names(
        {key: ~exact[key].eqNullSafe(stripped[key]) for key in feed.keys}
    )
    return (
        with_column_evaluated_once(mismatches, "parsed", F.struct(*payloads))
        .filter(exact.isNotNull() & ~exact.eqNullSafe(stripped))
        .select(
            *POSITION_COLUMNS,
            exact["OrderID"].alias("order_id"),
            F.when(stripped.isNull(), "lost").otherwise("altered").alias("damage"),
            F.when(stripped.isNotNull(), changed_fields).alias("changed_fields"),
        )
    )


def _has_null_field(payload: Column, feed: Feed) -> Column:
    return reduce(or_, (payload[key].isNull() for key in feed.keys))


def _rule_violation(payload: Column, feed: Feed) -> Column:
    if feed.topic == ORDERS.topic:
        has_invalid_date = parse_order_date(payload["OrderDate"]).isNull()
        return F.when(has_invalid_date, "bad_date").when(
            payload["TotalAmount"] <= 0, "bad_amount"
        )
    has_total_mismatch = payload["TotalPrice"] != line_total(
        payload["Quantity"], payload["UnitPrice"]
    )
    return F.when((payload["Quantity"] <= 0) | has_total_mismatch, "bad_amount")


def validate_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's messages into typed columns. Invalid messages also get a `reason` and their raw `value`."""
    text, payload = message_text(), F.col("payload")
    # Any value parses as a string, so reparsing with an all-string schema distinguishes a missing field from a
    # type mismatch. It is evaluated only for the few messages that have a null field.
    string_payload = parse_payload(
        wire_decode(text), ", ".join(f"{key} string" for key in feed.keys)
    )
    has_missing_field = F.exists(
        F.array(string_payload), lambda fields: _has_null_field(fields, feed)
    )
    reason = (
        F.when(is_empty(text), "empty")
        .when(payload.isNull(), "malformed")
        .when(
            _has_null_field(payload, feed),
            F.when(has_missing_field, "missing_field").otherwise("wrong_type"),
        )
        .otherwise(_rule_violation(payload, feed))
    )
    return (
        with_payload(filter_by_topics(messages, feed.topic), text, feed.silver_schema)
        .withColumn("reason", reason)
        .withColumn("value", F.when(F.col("reason").isNotNull(), text))
        .select(*POSITION_COLUMNS, "value", "reason", *payload_columns(feed))
    )


def _json_type(marked_value: Column) -> Column:
    """Infer the type of a JSON value from its text. String values must be prefixed with the marker `s`."""
    return (
        F.when(marked_value.isNull(), "null")
        .when(marked_value.startswith("s"), "string")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .when(F.btrim(marked_value, F.lit("-0123456789")) == "", "integer")
        .otherwise("float")
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report each top-level key and JSON type per order topic, with its count and first and last seen times.

    Messages are first counted by schema (their keys and types), so only the few distinct schemas are exploded.
    """
    # Prefix every string with a marker, since `"7"` and `7` are indistinguishable in a map of strings.
    marked_json = F.regexp_replace(
        wire_decode(message_text()), JSON_STRING_PATTERN, '"s$1"'
    )
    parsed = with_column_evaluated_once(
        filter_by_topics(messages, *TOPICS), "fields", parse_fields(marked_json)
    )
    schema_counts = (
        parsed.filter(F.col("fields").isNotNull())
        .groupBy(
            "topic",
            F.map_keys("fields").alias("keys"),
            F.transform(F.map_values("fields"), _json_type).alias("types"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("broker_ts").alias("first"),
            F.max("broker_ts").alias("last"),
        )
    )
    later_keys = F.slice("keys", F.col("place") + 2, F.size("keys"))
    in_schema_conditions = [
        (F.col("topic") == feed.topic) & F.col("json_key").isin(*feed.keys)
        for feed in FEEDS
    ]
    return (
        schema_counts.select("*", F.posexplode("keys").alias("place", "key"))
        .filter(~F.array_contains(later_keys, F.col("key")))
        .groupBy(
            "topic",
            F.substr("key", F.lit(2)).alias("json_key"),
            F.get("types", "place").alias("json_type"),
        )
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn("in_schema", reduce(or_, in_schema_conditions))
    )
