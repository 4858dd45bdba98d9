"""Order feed recovery: reconcile payments, classify dead letters and link offline items to orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import MICROS
from tillstream.functions.wire import message_text
from tillstream.operators.layers import filter_by_topics, parse_messages, with_payload
from tillstream.operators.relational import first_row_per_key, union_all
from tillstream.operators.skew import HotKeys
from tillstream.schemas import (
    DEAD_LETTER_TOPIC,
    ITEMS,
    OFFLINE_ORDER_ID,
    ORDERS,
    PAYMENTS,
    SEND_ORDER_COLUMNS,
)
from tillstream.scratch import materialize

# Amounts that differ by less than half a cent are treated as equal.
AMOUNT_TOLERANCE = 0.005
LINK_WINDOW_MILLISECONDS = 1000

LINKED_ORDER_COLUMNS = ["order_id", "country", "global_id", "total_amount"]


def compute_settlement_status(messages: DataFrame) -> DataFrame:
    """Reconcile the latest order with the latest settled payment for each order id in either topic.

    Payments are never summed, because a repeated payment is a redelivery. `status` is the first match among
    `no_order`, `no_payment`, `unsettled`, `unknown` (an amount is missing), `mismatch` and `ok`. Both topics
    share one aggregation, so a hot order id is reduced to one row per task before the only shuffle.
    """
    detail_columns = ["country", "global_id", "payment_method", "total_amount"]
    is_payment = F.col("topic") == PAYMENTS.topic
    is_settled = is_payment & F.col("settled")

    def get_latest_where(condition: Column, *columns: str) -> Column:
        return F.max(F.when(condition, F.struct(*SEND_ORDER_COLUMNS, *columns)))

    order_summary = (
        parse_messages(messages, ORDERS.only("order_id", *detail_columns), PAYMENTS)
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            get_latest_where(~is_payment, *detail_columns).alias("order"),
            F.count_if(is_payment).alias("payment_count"),
            F.count_if(is_settled).alias("settled_count"),
            get_latest_where(is_settled, "tender.Amount")["Amount"].alias(
                "settled_amount"
            ),
        )
    )
    difference = F.col("settled_amount") - F.col("order.total_amount")
    status = (
        F.when(F.col("order").isNull(), "no_order")
        .when(F.col("payment_count") == 0, "no_payment")
        .when(F.col("settled_count") == 0, "unsettled")
        .when(difference.isNull(), "unknown")
        .when(F.abs(difference) >= AMOUNT_TOLERANCE, "mismatch")
        .otherwise("ok")
    )
    return order_summary.select(
        "order_id",
        *(f"order.{column}" for column in detail_columns),
        *("payment_count", "settled_count", "settled_amount"),
        difference.alias("difference"),
        status.alias("status"),
    )


def dead_letter_outcomes(
    messages: DataFrame, scratch_dir: str | None = None
) -> DataFrame:
    """Classify each dead letter, returning its partition, offset, raw `value`, `order_id` and `outcome`.

    `outcome` is the first match among `malformed`, `no_id`, `delivered` (the id is in the order topic), `superseded`
    (a later dead letter has the same id) and `resend`, so each missing order is resent once, in its latest version.
    Intermediate tables are written to `scratch_dir`, or to new scratch directories by default.
    """
    id_feed = ORDERS.only("order_id")
    send_order = F.struct(*SEND_ORDER_COLUMNS)
    dead_letters = with_payload(
        filter_by_topics(messages, DEAD_LETTER_TOPIC),
        message_text(),
        id_feed.silver_schema,
    ).select(
        *SEND_ORDER_COLUMNS,
        message_text().alias("value"),
        F.col("payload").isNull().alias("is_malformed"),
        F.col("payload.OrderID").alias("order_id"),
    )
    dead_letters = materialize(dead_letters, "letters", scratch_dir)
    id_sources = [
        dead_letters.select("order_id", send_order.alias("sent")),
        parse_messages(messages, id_feed).select("order_id"),
    ]
    delivery_status = (
        union_all(id_sources)
        .groupBy("order_id")
        .agg(
            F.max("sent").alias("last_sent"),
            F.bool_or(F.col("sent").isNull()).alias("is_delivered"),
        )
        .filter(F.col("last_sent").isNotNull())
    )
    outcome = (
        F.when(F.col("is_malformed"), "malformed")
        .when(F.col("order_id").isNull(), "no_id")
        .when(F.col("is_delivered"), "delivered")
        .when(send_order < F.col("last_sent"), "superseded")
        .otherwise("resend")
    )
    joined = HotKeys.of(dead_letters, "order_id").join(
        dead_letters, delivery_status, "left", spread_by=SEND_ORDER_COLUMNS
    )
    return joined.select(
        "partition_no", "msg_offset", "value", "order_id", outcome.alias("outcome")
    )


def _asof_join_orders(
    events: DataFrame, orders: DataFrame, lookback_micros: int
) -> DataFrame:
    """Inner as-of join each event to the latest order at most `lookback_micros` before its `instant`.

    Rows are partitioned into time slots, and an order near the end of a slot is replicated into the next. Both sides
    have one row per timestamp, so the slot width bounds the partition size even during a burst of messages.
    """
    slot_micros = max(4 * lookback_micros, MICROS)
    orders = orders.groupBy("instant").agg(
        F.min(F.struct(*LINKED_ORDER_COLUMNS)).alias("order")
    )
    slot = F.expr(f"instant div {slot_micros:d}")
    last_slot = F.expr(f"(instant + {lookback_micros:d}) div {slot_micros:d}")
    timeline = union_all(
        [
            events.withColumn("slot", slot),
            orders.withColumn("slot", F.explode(F.sequence(slot, last_slot))),
        ]
    ).withColumn("is_moment", F.col("order").isNull())
    running_window = (
        Window.partitionBy("slot")
        .orderBy("instant", "is_moment")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_order = F.last(
        F.when(~F.col("is_moment"), F.struct("instant", "order")), ignorenulls=True
    ).over(running_window)
    return (
        timeline.withColumn("latest", latest_order)
        .filter(
            F.col("is_moment")
            & (F.col("instant") - F.col("latest.instant") <= lookback_micros)
        )
        .select(*events.columns, "latest.order.*")
    )


def link_offline_items(
    messages: DataFrame,
    within_milliseconds: int = LINK_WINDOW_MILLISECONDS,
    scratch_dir: str | None = None,
) -> DataFrame:
    """Link each item sent with the offline placeholder order id to its most likely order.

    A till sends an order just before its items, so each item is linked to the latest order without items that was
    sent at most `within_milliseconds` earlier. Ties go to the smallest order id. Items and orders are deduplicated
    to their first message. A link is `confirmed` if the linked items sum to the order total and `doubtful`
    otherwise; an item without a link is `unmatched`. Intermediate tables are written to `scratch_dir`.
    """
    if within_milliseconds < 0:
        raise ValueError(
            f"within_milliseconds must not be negative: {within_milliseconds}"
        )
    broker_micros = F.unix_micros("broker_ts")
    is_offline = F.col("order_id") == OFFLINE_ORDER_ID
    item_columns = [column for column in ITEMS.columns if column != "order_id"]

    # Parse items only once. For items that already have an order, keep just the order id.
    items = parse_messages(messages, ITEMS).dropna(subset="order_id")
    items = items.select(
        "order_id",
        F.when(is_offline, F.struct(*SEND_ORDER_COLUMNS, *item_columns)).alias("item"),
    )
    items = materialize(items, "items", scratch_dir)
    offline_items = (
        items.filter(is_offline).select("item.*").dropna(subset="order_item_id")
    )
    offline_items = first_row_per_key(
        offline_items, ["order_item_id"], SEND_ORDER_COLUMNS
    ).withColumn("instant", broker_micros)
    offline_items = materialize(offline_items, "offline-items", scratch_dir)

    orders = parse_messages(messages, ORDERS.only(*LINKED_ORDER_COLUMNS)).filter(
        ~is_offline
    )
    orders = first_row_per_key(orders, ["order_id"], SEND_ORDER_COLUMNS)
    candidates = orders.join(
        items.select("order_id").distinct(), "order_id", "left_anti"
    )
    totals_by_time = offline_items.groupBy("instant").agg(
        F.sum("total_price").alias("moment_total")
    )
    links = _asof_join_orders(
        totals_by_time,
        candidates.withColumn("instant", broker_micros),
        within_milliseconds * 1000,
    )
    linked_total = F.coalesce(
        F.sum("moment_total").over(Window.partitionBy("order_id")), F.lit(0.0)
    )

    status = (
        F.when(F.col("order_id").isNull(), "unmatched")
        .when(
            F.abs(F.col("total_amount") - F.col("linked_total")) < AMOUNT_TOLERANCE,
            "confirmed",
        )
        .otherwise("doubtful")
    )
    linked_items = HotKeys.of(offline_items, "instant").join(
        offline_items, links.withColumn("linked_total", linked_total), "left"
    )
    return linked_items.select(
        *item_columns, *LINKED_ORDER_COLUMNS, "linked_total", status.alias("status")
    )
