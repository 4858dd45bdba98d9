"""Convert messages to archive lines and files, and parse archive files back into records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.archive_paths import (
    archive_directory,
    part_name,
    path_time,
    path_topic,
)
from tillstream.functions.clock import utc_day
from tillstream.functions.measures import integer_divide
from tillstream.functions.wire import message_text, wire_decode
from tillstream.operators.layers import payload_columns, with_payload
from tillstream.operators.relational import (
    first_row_per_key,
    with_column_evaluated_once,
)
from tillstream.schemas import ORDERS, TOPIC_PARTITION_COLUMNS, Feed

ARCHIVE_PARTITION_COLUMNS = ["topic", "archive_day"]


def with_archive_line(messages: DataFrame) -> DataFrame:
    """Add `line`, the message text with its outer encoding removed, and drop empty messages."""
    return with_column_evaluated_once(
        messages, "line", wire_decode(message_text())
    ).filter(F.col("line") != "")


def pack_archive_files(messages: DataFrame, batch_size: int) -> DataFrame:
    """Batch each partition's messages into named files, each limited to a range of `batch_size` offsets."""
    batches = (
        with_archive_line(messages)
        .groupBy(
            *TOPIC_PARTITION_COLUMNS,
            integer_divide(F.col("msg_offset"), batch_size).alias("batch_no"),
        )
        .agg(
            F.count("*").alias("record_count"),
            F.max("broker_ts").alias("latest"),
            F.sort_array(F.collect_list(F.struct("msg_offset", "line"))).alias("lines"),
        )
    )
    return batches.select(
        *TOPIC_PARTITION_COLUMNS,
        "batch_no",
        "record_count",
        archive_directory(F.col("topic"), F.col("latest")).alias("directory"),
        part_name(
            F.concat_ws("-", F.unix_seconds("latest"), "partition_no", "batch_no")
        ).alias("file_name"),
        F.array_join("lines.line", "\n").alias("body"),
    )


def split_lines(files: DataFrame) -> DataFrame:
    """Explode `file_text` into one row per non-empty line. `line_no` is 1-based and counts empty lines."""
    return (
        files.select(
            "*", F.posexplode(F.split("file_text", "\n")).alias("line_no", "line")
        )
        .filter(F.col("line") != "")
        .withColumn("line_no", F.col("line_no") + 1)
        .drop("file_text")
    )


def replay_archive(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's archived lines into typed records with their source file path and line number."""
    lines = split_lines(files.filter(F.col("file_path").startswith(f"/{feed.topic}/")))
    return with_payload(lines, F.col("line"), feed.silver_schema).select(
        "file_path",
        "line_no",
        path_time(F.col("file_path")).alias("archived_at"),
        *payload_columns(feed),
        F.col("payload").isNull().alias("is_corrupt"),
    )


def find_missing_orders(files: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the earliest archived record and its file path for each order id missing from `orders`."""
    archived = (
        replay_archive(files, ORDERS).dropna(subset="order_id").drop("is_corrupt")
    )
    earliest = first_row_per_key(
        archived, ["order_id"], ["archived_at", "file_path", "line_no"]
    )
    missing = earliest.join(
        orders.select("order_id").distinct(), "order_id", "left_anti"
    )
    return missing.select(*ORDERS.columns, "file_path")


def extract_archive_partitions(files: DataFrame) -> DataFrame:
    """Return (topic, archive_day, file_text), parsing the topic and UTC day from each file path."""
    path = F.col("file_path")
    return files.select(
        path_topic(path).alias("topic"),
        utc_day(path_time(path)).alias("archive_day"),
        "file_text",
    )


def build_compaction_report(
    daily_files: DataFrame, compacted_lines: DataFrame
) -> DataFrame:
    """Summarize a compaction's input files and output lines per topic and day."""
    input_stats = daily_files.groupBy(*ARCHIVE_PARTITION_COLUMNS).agg(
        F.count("*").alias("source_files"),
        F.count_if(~F.col("file_text").rlike(r"[^\n]")).alias("empty_files"),
    )
    output_stats = (
        compacted_lines.groupBy(*ARCHIVE_PARTITION_COLUMNS, "line")
        .agg(F.count("*").alias("copies"))
        .groupBy(*ARCHIVE_PARTITION_COLUMNS)
        .agg(
            F.sum("copies").alias("line_count"),
            F.count("*").alias("distinct_lines"),
            F.sum(F.col("copies") * F.octet_length("line")).alias("line_bytes"),
        )
    )
    return input_stats.join(output_stats, ARCHIVE_PARTITION_COLUMNS, "left").fillna(0)
