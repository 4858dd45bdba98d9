"""Match order and item messages to each other and to stored orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import add_seconds, floor_seconds
from tillstream.functions.measures import total
from tillstream.operators.relational import first_row_per_key, last_row_per_key
from tillstream.schemas import SEND_ORDER_COLUMNS

# Totals that differ by less than half a cent are treated as equal.
TOTAL_TOLERANCE = 0.005


def match_items(
    items: DataFrame, orders: DataFrame, within_seconds: int, how: str = "inner"
) -> DataFrame:
    """Join items to orders on order id where `item_ts` is within `within_seconds` of `order_ts`.

    The join key includes a time bucket to limit skew. Each order is replicated into two buckets, so the messages
    of a hot order id are spread across tasks and compared only with those nearby in time.
    """
    bucket_seconds = 2 * within_seconds
    earliest, latest = (
        add_seconds(F.col("order_ts"), offset)
        for offset in (-within_seconds, within_seconds)
    )
    buckets = F.array(
        floor_seconds(earliest, bucket_seconds), floor_seconds(latest, bucket_seconds)
    )
    bucketed_orders = orders.withColumn("bucket", F.explode(buckets)).withColumnRenamed(
        "order_id", "matched_id"
    )
    join_conditions = [
        F.col("order_id") == F.col("matched_id"),
        floor_seconds(F.col("item_ts"), bucket_seconds) == F.col("bucket"),
        F.col("item_ts").between(earliest, latest),
    ]
    return items.join(bucketed_orders, join_conditions, how).drop(
        "matched_id", "bucket"
    )


def deduplicate_order_parts(parts: DataFrame) -> DataFrame:
    """Keep the first message for each order line and each order header (null `order_item_id`)."""
    return first_row_per_key(parts, ["order_id", "order_item_id"], SEND_ORDER_COLUMNS)


def compute_completion_status(parts: DataFrame) -> DataFrame:
    """Reconcile each order's total with its line amounts. Expects the output of `deduplicate_order_parts`."""
    is_line = F.col("order_item_id").isNotNull()
    orders = parts.groupBy("order_id").agg(
        F.bool_or(~is_line).alias("has_order"),
        F.max(F.when(~is_line, F.col("amount"))).alias("total_amount"),
        F.count_if(is_line).alias("item_count"),
        total(F.when(is_line, F.col("amount"))).alias("items_total"),
        F.max("broker_ts").alias("latest"),
    )
    difference = F.col("items_total") - F.col("total_amount")
    status = (
        F.when(~F.col("has_order"), "no_order")
        .when(F.col("item_count") == 0, "no_items")
        .when(F.col("total_amount").isNull(), "no_total")
        .when(F.abs(difference) < TOTAL_TOLERANCE, "complete")
        .when(difference < 0, "short")
        .otherwise("over")
    )
    return (
        orders.withColumn("status", status)
        .withColumn(
            "completed_at", F.when(F.col("status") == "complete", F.col("latest"))
        )
        .drop("has_order", "latest")
    )


def get_latest_orders(orders: DataFrame) -> DataFrame:
    """Return the latest parsed order message for each order id, by send order."""
    return last_row_per_key(
        orders.dropna(subset="order_id").drop("topic"), ["order_id"], SEND_ORDER_COLUMNS
    )


def filter_newer_orders(
    latest_orders: DataFrame, stored_orders: DataFrame
) -> DataFrame:
    """Keep the rows from `get_latest_orders` that are new or were sent after the stored version of the order."""
    send_order = F.struct(*SEND_ORDER_COLUMNS)
    # Pre-aggregate to limit skew. When `latest_orders` is small, the optimizer applies the semi join first.
    latest_stored = stored_orders.groupBy("order_id").agg(
        F.max(send_order).alias("held")
    )
    return (
        latest_orders.join(
            latest_stored.join(latest_orders, "order_id", "left_semi"),
            "order_id",
            "left",
        )
        .filter(F.col("held").isNull() | (send_order > F.col("held")))
        .drop("held")
    )
