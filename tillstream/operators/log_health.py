"""Message log metrics: partition health, consumer lag and producer delivery delay."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import HOUR
from tillstream.functions.measures import share_within, total
from tillstream.operators.layers import parse_messages
from tillstream.operators.orders import filter_dated_orders
from tillstream.operators.percentiles import (
    percentile,
    build_ranked_histogram,
    count_rows_where,
)
from tillstream.operators.relational import broadcast_if_small
from tillstream.schemas import ORDERS, TOPIC_PARTITION_COLUMNS

OFFSET_BLOCK_BITS = 16


def _merge_offset_ranges(offset_ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Merge summaries of adjacent offset ranges, counting gaps and out-of-order timestamps at the boundaries."""
    offset_window = Window.partitionBy(*keys).orderBy("first_offset")
    boundaries = offset_ranges.withColumns(
        {
            "skipped": F.col("first_offset")
            - F.lag("last_offset").over(offset_window)
            - 1,
            "steps_back": F.col("first_ts") < F.lag("last_ts").over(offset_window),
        }
    )
    return boundaries.groupBy(*keys).agg(
        F.sum("message_count").alias("message_count"),
        total("value_bytes").alias("value_bytes"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.min_by("first_ts", "first_offset").alias("first_ts"),
        F.max_by("last_ts", "last_offset").alias("last_ts"),
        (F.sum("gap_count") + F.count_if(F.col("skipped") > 0)).alias("gap_count"),
        F.max(F.greatest("largest_gap", "skipped")).alias("largest_gap"),
        (F.sum("out_of_order") + F.count_if("steps_back")).alias("out_of_order"),
    )


def compute_partition_health(messages: DataFrame) -> DataFrame:
    """Compute message volume, offset gaps and out-of-order timestamp counts for each topic partition.

    Partitions may be heavily skewed, so messages are first aggregated by offset block and the blocks then merged.
    """
    single_offset_ranges = messages.select(
        *TOPIC_PARTITION_COLUMNS,
        F.shiftright("msg_offset", OFFSET_BLOCK_BITS).alias("block"),
        F.lit(1).alias("message_count"),
        F.octet_length("msg_value").alias("value_bytes"),
        *(F.col("msg_offset").alias(name) for name in ("first_offset", "last_offset")),
        *(F.col("broker_ts").alias(name) for name in ("first_ts", "last_ts")),
        *(
            F.lit(0).alias(name)
            for name in ("gap_count", "largest_gap", "out_of_order")
        ),
    )
    blocks = _merge_offset_ranges(
        single_offset_ranges, [*TOPIC_PARTITION_COLUMNS, "block"]
    )
    return _merge_offset_ranges(blocks, TOPIC_PARTITION_COLUMNS).select(
        *TOPIC_PARTITION_COLUMNS,
        "message_count",
        share_within("message_count", "topic").alias("topic_share"),
        "value_bytes",
        "first_offset",
        "last_offset",
        "gap_count",
        (
            F.col("last_offset") - F.col("first_offset") - F.col("message_count") + 1
        ).alias("missing_offsets"),
        "largest_gap",
        "out_of_order",
    )


def compute_consumer_lag(offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the consumer group's lag for each committed offset, and flag whether messages expired unread."""
    consumer_keys = ["group_id", *TOPIC_PARTITION_COLUMNS, "next_offset"]
    next_offset = F.col("next_offset")
    end_offset = F.col("end_offset")

    def when_unread(value: Column) -> Column:
        return F.when(F.col("msg_offset") >= next_offset, value)

    lag_stats = (
        messages.select(
            *TOPIC_PARTITION_COLUMNS,
            "msg_offset",
            "broker_ts",
            F.octet_length("msg_value").alias("bytes"),
        )
        .join(broadcast_if_small(offsets), TOPIC_PARTITION_COLUMNS)
        .groupBy(*consumer_keys)
        .agg(
            F.min("msg_offset").alias("start_offset"),
            (F.max("msg_offset") + 1).alias("end_offset"),
            F.count(when_unread(F.lit(1))).alias("unread_messages"),
            F.sum(when_unread(F.col("bytes"))).alias("unread_bytes"),
            F.min(when_unread(F.col("broker_ts"))).alias("oldest_unread"),
        )
    )
    status = (
        F.when(end_offset.isNull(), "empty")
        .when(next_offset < F.col("start_offset"), "expired")
        .when(next_offset > end_offset, "ahead")
        .when(next_offset == end_offset, "current")
        .otherwise("behind")
    )
    return (
        offsets.join(lag_stats, consumer_keys, "left")
        .fillna(0, ["unread_messages", "unread_bytes"])
        .withColumn("status", status)
        .drop("next_offset", "start_offset")
    )


def compute_delivery_delays(messages: DataFrame) -> DataFrame:
    """Compute each store's exact distribution of delays, in seconds, from order time to broker timestamp."""
    keys = ["country", "global_id"]
    orders = filter_dated_orders(
        parse_messages(messages, ORDERS.only("order_date", *keys))
    )
    return (
        build_ranked_histogram(
            orders, keys, F.unix_seconds("broker_ts") - F.unix_seconds("order_ts")
        )
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("message_count"),
            count_rows_where(F.col("value") < 0).alias("early_count"),
            count_rows_where(F.col("value") > HOUR).alias("over_hour_count"),
            percentile(50).alias("median_delay"),
            percentile(99).alias("p99_delay"),
            F.max("value").alias("max_delay"),
        )
    )
