"""Streaming metrics computed from the topics.

Each metric is a streaming aggregate whose changed rows are upserted into a lake table after every batch. There
are no watermarks, because orders can arrive weeks late and must still be counted. State stays manageable with
only a few rows per store or time window, so it grows with elapsed time rather than message volume.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import HOUR, MINUTE, add_seconds, floor_time
from tillstream.functions.measures import share_within, total
from tillstream.functions.wire import is_json_object, message_text, wire_decode
from tillstream.operators.item_sales import get_top_items
from tillstream.operators.layers import parse_messages
from tillstream.operators.orders import filter_dated_orders
from tillstream.operators.relational import with_column_evaluated_once
from tillstream.operators.sales import sales_measures
from tillstream.operators.sessions import aggregate_by_time_slot, with_session_start
from tillstream.schemas import ITEMS, ORDERS, Feed
from tillstream.scratch import materialize, temporary_folder
from tillstream.sources.lake import Lake
from tillstream.sources.log import MessageLog
from tillstream.streaming.live_table import LiveTable
from tillstream.streaming.runner import (
    DRAIN_TRIGGER,
    start_append,
    start_stateful_updates,
)

QUARTER_HOUR = 15 * MINUTE


class LiveAggregate(LiveTable):
    """A materialized streaming aggregate with the given `schema` and one row per `key`."""

    schema: str
    key: Sequence[str]

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.table = lake.keyed_table(self.name, self.schema, self.key)

    @abstractmethod
    def aggregate(self, messages: DataFrame) -> DataFrame:
        """Aggregate messages into the rows to upsert. Accepts a batch or streaming DataFrame."""

    def start(
        self, log: MessageLog, trigger: str = DRAIN_TRIGGER
    ) -> list[StreamingQuery]:
        aggregated = self.aggregate(self._messages(log))
        return [
            start_stateful_updates(
                aggregated,
                self._store,
                self.checkpoint,
                trigger,
                self.lake.state_partitions,
            )
        ]

    def _store(self, updates: DataFrame, batch_id: int) -> bool:
        return self.table.upsert(updates, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class StoreSales(LiveAggregate):
    """Running sales totals per store."""

    name = "store_sales"
    topics = [ORDERS.topic]
    key = ["country", "global_id"]
    schema = (
        "country string, global_id string, order_count bigint, revenue double, mean_order_value double, "
        "last_message_ts timestamp"
    )

    def aggregate(self, messages: DataFrame) -> DataFrame:
        orders = parse_messages(messages, ORDERS.only(*self.key, "total_amount"))
        return orders.groupBy(*self.key).agg(
            *sales_measures(), F.max("broker_ts").alias("last_message_ts")
        )


class HourlyVolume(LiveAggregate):
    """Hourly order volume per country. Messages sent after the grace period are counted and stored separately.

    Lateness is based on the broker timestamp rather than processing time, so replaying the log is deterministic.
    """

    name = "hourly_volume"
    late_table = "late_orders"
    topics = [ORDERS.topic]
    key = ["country", "window_start"]
    schema = "country string, window_start timestamp, order_count bigint, revenue double, late_count bigint"

    def __init__(self, lake: Lake, grace_seconds: int = 30 * MINUTE):
        super().__init__(lake)
        self.grace_seconds = grace_seconds

    def _orders(self, messages: DataFrame, feed: Feed) -> DataFrame:
        window_start = floor_time(F.col("order_ts"), HOUR)
        is_late = F.col("broker_ts") > add_seconds(
            window_start, HOUR + self.grace_seconds
        )
        return filter_dated_orders(parse_messages(messages, feed)).withColumns(
            {"window_start": window_start, "is_late": is_late}
        )

    def aggregate(self, messages: DataFrame) -> DataFrame:
        is_on_time = ~F.col("is_late")
        orders = self._orders(
            messages, ORDERS.only("order_date", "country", "total_amount")
        )
        return orders.groupBy(*self.key).agg(
            F.count_if(is_on_time).alias("order_count"),
            total(F.when(is_on_time, F.col("total_amount"))).alias("revenue"),
            F.count_if("is_late").alias("late_count"),
        )

    def start(
        self, log: MessageLog, trigger: str = DRAIN_TRIGGER
    ) -> list[StreamingQuery]:
        late_orders = (
            self._orders(self._messages(log), ORDERS)
            .filter("is_late")
            .drop("is_late", "order_day")
        )
        return [
            *super().start(log, trigger),
            start_append(late_orders, self.lake, self.late_table, trigger),
        ]


class PaymentMix(LiveAggregate):
    """Each payment method's share of a country's orders, over a 1-hour window sliding every 15 minutes.

    Only 15-minute tumbling windows are aggregated and stored. Summing four of them at read time is much cheaper
    than aggregating every message into four overlapping windows.
    """

    name = "payment_quarters"
    topics = [ORDERS.topic]
    key = ["quarter", "country", "payment_method"]
    schema = "quarter timestamp, country string, payment_method string, order_count bigint, revenue double"

    def aggregate(self, messages: DataFrame) -> DataFrame:
        return (
            parse_messages(
                messages, ORDERS.only("country", "payment_method", "total_amount")
            )
            .withColumn("quarter", floor_time(F.col("broker_ts"), QUARTER_HOUR))
            .groupBy(*self.key)
            .agg(
                F.count("*").alias("order_count"),
                total("total_amount").alias("revenue"),
            )
        )

    def read(self) -> DataFrame:
        window_start = F.window("quarter", "1 hour", "15 minutes")["start"].alias(
            "window_start"
        )
        return (
            self.table.read()
            .groupBy(window_start, "country", "payment_method")
            .agg(
                F.sum("order_count").alias("order_count"),
                F.sum("revenue").alias("revenue"),
            )
            .withColumn(
                "order_share", share_within("order_count", "window_start", "country")
            )
        )


class TopItems(LiveAggregate):
    """Best-selling items per hour. Each batch re-ranks only the hourly windows it updated."""

    name = "hourly_item_sales"
    topics = [ITEMS.topic]
    key = ["window_start", "item_id"]
    schema = "window_start timestamp, item_id string, units bigint, revenue double"

    def __init__(self, lake: Lake, top_n: int = 5):
        super().__init__(lake)
        self.top_n = top_n
        self.ranking = lake.keyed_table(
            "top_items", f"{self.schema}, item_rank int", ["window_start", "item_rank"]
        )

    def aggregate(self, messages: DataFrame) -> DataFrame:
        return (
            parse_messages(messages, ITEMS.only("item_id", "quantity", "total_price"))
            .filter(F.col("item_id").isNotNull() & (F.col("quantity") > 0))
            .groupBy(
                floor_time(F.col("broker_ts"), HOUR).alias("window_start"), "item_id"
            )
            .agg(
                F.sum("quantity").alias("units"), total("total_price").alias("revenue")
            )
        )

    def _store(self, updates: DataFrame, batch_id: int) -> bool:
        with temporary_folder(self.lake.spark, self.name) as temp_dir:
            updates = materialize(updates, "changed", temp_dir)
            self.table.upsert(updates, batch_id)
            sales_to_rank = self.table.read().join(updates, "window_start", "left_semi")
            self.ranking.upsert(
                get_top_items(sales_to_rank, "window_start", self.top_n), batch_id
            )
        return True

    def read(self) -> DataFrame:
        return self.ranking.read()


class StoreSessions(LiveAggregate):
    """Activity sessions per store, separated by an inactivity gap.

    The stream aggregates by time slot, which allows partial aggregation before the shuffle. Slots are sessionized
    at read time, so a late message that merges two sessions updates one slot and needs no retraction.
    """

    name = "store_activity_slots"
    topics = [ORDERS.topic]
    store = ["country", "global_id"]
    key = [*store, "slot"]
    schema = (
        "country string, global_id string, slot timestamp, first_ts timestamp, last_ts timestamp, "
        "order_count bigint, revenue double"
    )

    def __init__(self, lake: Lake, gap_seconds: int = 30 * MINUTE):
        super().__init__(lake)
        self.gap_seconds = gap_seconds

    def aggregate(self, messages: DataFrame) -> DataFrame:
        orders = parse_messages(
            messages, ORDERS.only(*self.store, "total_amount")
        ).dropna(subset=self.store)
        measures = F.count("*").alias("order_count"), total("total_amount").alias(
            "revenue"
        )
        return aggregate_by_time_slot(
            orders, self.store, "broker_ts", self.gap_seconds, *measures
        )

    def read(self) -> DataFrame:
        slots = with_session_start(self.table.read(), self.store, self.gap_seconds)
        return slots.groupBy(*self.store, "session_start").agg(
            F.max("last_ts").alias("session_end"),
            F.sum("order_count").alias("order_count"),
            F.sum("revenue").alias("revenue"),
        )


class FeedHealth(LiveAggregate):
    """Throughput per topic and 15-minute window, with an alert when the malformed rate exceeds a threshold."""

    name = "feed_health"
    topics = None
    key = ["topic", "window_start"]
    schema = (
        "topic string, window_start timestamp, message_count bigint, value_bytes bigint, "
        "malformed_count bigint, malformed_share double, alert boolean"
    )

    def __init__(self, lake: Lake, max_malformed_share: float = 0.01):
        super().__init__(lake)
        self.max_malformed_share = max_malformed_share

    def aggregate(self, messages: DataFrame) -> DataFrame:
        return (
            with_column_evaluated_once(
                messages, "is_malformed", ~is_json_object(wire_decode(message_text()))
            )
            .groupBy(
                "topic",
                floor_time(F.col("broker_ts"), QUARTER_HOUR).alias("window_start"),
            )
            .agg(
                F.count("*").alias("message_count"),
                total(F.octet_length("msg_value")).alias("value_bytes"),
                F.count_if("is_malformed").alias("malformed_count"),
            )
            .withColumn(
                "malformed_share", F.col("malformed_count") / F.col("message_count")
            )
            .withColumn("alert", F.col("malformed_share") > self.max_malformed_share)
        )
