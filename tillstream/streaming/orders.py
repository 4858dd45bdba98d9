"""Live tables at order or item grain.

Duplicates, corrections and matching orders or items can arrive arbitrarily late, so state is never evicted.
Deduplication needs point lookups, which suit Spark's state store. The other jobs keep their state in lake
tables, where old records use no executor memory and joins on a skewed order id can be split. Each batch
reads only the buckets relevant to its messages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import HOUR, floor_seconds
from tillstream.operators.layers import (
    filter_by_topics,
    parse_messages,
    with_silver_types,
)
from tillstream.operators.order_matching import (
    compute_completion_status,
    deduplicate_order_parts,
    get_latest_orders,
    match_items,
)
from tillstream.operators.relational import broadcast_if_small
from tillstream.schemas import (
    ITEMS,
    ORDERS,
    POSITION_COLUMNS,
    SEND_ORDER_COLUMNS,
    SEND_ORDER_SCHEMA,
    TOPICS,
)
from tillstream.sources.batch_tables import BATCH_ID_COLUMN, KeyedTable, key_bucket
from tillstream.sources.lake import Lake
from tillstream.sources.log import MessageLog
from tillstream.streaming.live_table import LiveTable
from tillstream.streaming.runner import (
    DRAIN_TRIGGER,
    ROCKSDB_STATE_CONF,
    start_foreach_batch,
    start_stateful_updates,
)

# Number of salt values used to spread an order's duplicates in the first deduplication stage.
DEDUP_SALT_BUCKETS = 256


class DistinctOrders(LiveTable):
    """Deduplicated orders, with no limit on lateness. Orders that differ in any field are all kept."""

    name = "distinct_orders"
    topics = [ORDERS.topic]

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.table = lake.history_table(self.name, ORDERS.typed_schema)

    def start(
        self, log: MessageLog, trigger: str = DRAIN_TRIGGER
    ) -> list[StreamingQuery]:
        # Streaming deduplication runs only after the shuffle, so salt first to avoid sending all duplicates to one task.
        new_orders = (
            parse_messages(self._messages(log), ORDERS)
            .dropna(subset="order_id")
            .select(
                *ORDERS.columns,
                F.pmod(F.xxhash64(*POSITION_COLUMNS), F.lit(DEDUP_SALT_BUCKETS)).alias(
                    "salt"
                ),
            )
            .dropDuplicates()
            .drop("salt")
            .dropDuplicates()
        )
        num_partitions = self.lake.state_partitions
        return [
            start_stateful_updates(
                new_orders,
                self.table.append,
                self.checkpoint,
                trigger,
                num_partitions,
                ROCKSDB_STATE_CONF,
            )
        ]

    def read(self) -> DataFrame:
        return self.table.read().drop(BATCH_ID_COLUMN)


class ItemOrderJoin(LiveTable):
    """Left interval join of items to orders on order id, with broker timestamps within `within_seconds`.

    A match is appended as soon as both sides have arrived. An unmatched item is appended with null order
    columns, and that row is filtered out at read time once a later order matches the item.
    """

    name = "items_with_orders"
    topics = TOPICS
    item_fields = ["order_id", "order_item_id", "item_id", "quantity", "total_price"]
    order_fields = ["order_id", "country", "global_id", "payment_method"]
    item_position = ["partition_no", "msg_offset"]
    item_schema = (
        "partition_no bigint, msg_offset bigint, order_id string, order_item_id string, item_id string, "
        "quantity int, total_price double"
    )
    order_schema = "country string, global_id string, payment_method string"

    def __init__(self, lake: Lake, within_seconds: int = HOUR):
        super().__init__(lake)
        self.within_seconds = within_seconds
        self.seen = lake.history_table(
            f"{self.name}_seen",
            f"topic string, broker_ts timestamp, {self.item_schema}, {self.order_schema}",
            bucket=floor_seconds(F.col("broker_ts"), within_seconds),
        )
        self.joined = lake.history_table(
            self.name,
            f"{self.item_schema}, item_ts timestamp, {self.order_schema}, order_ts timestamp, waited boolean",
        )

    def start(
        self, log: MessageLog, trigger: str = DRAIN_TRIGGER
    ) -> list[StreamingQuery]:
        feeds = ITEMS.only(*self.item_fields), ORDERS.only(*self.order_fields)
        messages = parse_messages(self._messages(log), *feeds).dropna(subset="order_id")
        return [
            start_foreach_batch(messages, self._join_batch, self.checkpoint, trigger)
        ]

    def _match(
        self, item_source: DataFrame, order_source: DataFrame, how: str
    ) -> DataFrame:
        item_ts = F.col("broker_ts").alias("item_ts")
        order_ts = F.col("broker_ts").alias("order_ts")
        items = filter_by_topics(item_source, ITEMS.topic).select(
            *self.item_position, *self.item_fields, item_ts
        )
        orders = filter_by_topics(order_source, ORDERS.topic).select(
            *self.order_fields, order_ts
        )
        return match_items(items, orders, self.within_seconds, how)

    def _join_batch(self, messages: DataFrame, batch_id: int) -> None:
        self.seen.append(messages, batch_id)
        current_batch = self.seen.read_batch(batch_id)
        candidate_buckets = F.array(
            *(self.seen.bucket + step * self.within_seconds for step in (-1, 0, 1))
        )
        history = self.seen.read(
            range(batch_id), current_batch.select(F.explode(candidate_buckets))
        ).drop(BATCH_ID_COLUMN)
        joined_new_items = self._match(
            current_batch, history.union(current_batch), "left"
        ).withColumn("waited", F.lit(False))
        joined_previous_items = self._match(history, current_batch, "inner").withColumn(
            "waited", F.lit(True)
        )
        self.joined.append(joined_new_items.union(joined_previous_items), batch_id)

    def read(self) -> DataFrame:
        """Return matched rows and items that are still unmatched. Immediate matches bypass the anti join."""
        rows = self.joined.read()
        is_matched = F.col("order_ts").isNotNull()
        unmatched_items = rows.filter(~is_matched).join(
            rows.filter("waited"), self.item_position, "left_anti"
        )
        return (
            rows.filter(is_matched)
            .unionByName(unmatched_items)
            .drop(*self.item_position, "waited", BATCH_ID_COLUMN)
        )


class OrderCompletion(LiveTable):
    """Tracks whether each order's item amounts sum to its total. Each batch upserts only the order ids it contains."""

    name = "order_completion"
    topics = TOPICS

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.parts = lake.history_table(
            f"{self.name}_parts",
            f"order_id string, order_item_id string, amount double, {SEND_ORDER_SCHEMA}",
            bucket=key_bucket("order_id"),
        )
        self.table = lake.keyed_table(
            self.name,
            "order_id string, total_amount double, item_count bigint, items_total double, status string, "
            "completed_at timestamp",
            ["order_id"],
        )

    def start(
        self, log: MessageLog, trigger: str = DRAIN_TRIGGER
    ) -> list[StreamingQuery]:
        feeds = ORDERS.only("order_id", "total_amount"), ITEMS.only(
            "order_id", "order_item_id", "total_price"
        )
        is_item = F.col("topic") == ITEMS.topic
        is_valid_item = (
            F.col("order_item_id").isNotNull() & F.col("total_price").isNotNull()
        )
        parts = (
            parse_messages(self._messages(log), *feeds)
            .filter(F.col("order_id").isNotNull() & (~is_item | is_valid_item))
            .select(
                "order_id",
                F.when(is_item, F.col("order_item_id")).alias("order_item_id"),
                F.when(is_item, F.col("total_price"))
                .otherwise(F.col("total_amount"))
                .alias("amount"),
                *SEND_ORDER_COLUMNS,
            )
        )
        return [
            start_foreach_batch(parts, self._update_batch, self.checkpoint, trigger)
        ]

    def _update_batch(self, parts: DataFrame, batch_id: int) -> None:
        self.parts.append(parts, batch_id)
        current_batch = self.parts.read_batch(batch_id)
        # Both sides are materialized, so adaptive query execution can split skewed order ids in a shuffle join.
        affected_ids = broadcast_if_small(current_batch).select("order_id")
        history = self.parts.read_like(current_batch, before=batch_id).join(
            affected_ids, "order_id", "left_semi"
        )
        self.table.upsert(
            compute_completion_status(
                deduplicate_order_parts(current_batch.unionByName(history))
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.table.read()


class _LatestOrdersBySendTime(KeyedTable):
    """Keeps the latest row per order id by send time, regardless of batch order. Seed rows have no send time."""

    def _apply(
        self, snapshot: DataFrame, changes: DataFrame, batch_count: int
    ) -> DataFrame:
        changed_ids = changes.select("order_id")
        versions = snapshot.join(changed_ids, "order_id", "left_semi").unionByName(
            changes
        )
        merge_action = F.when(
            F.bool_or(F.col("merge_action") != "inserted"), "updated"
        ).otherwise("inserted")
        latest = F.max(
            F.struct(
                *SEND_ORDER_COLUMNS,
                *(column for column in ORDERS.columns if column != "order_id"),
            )
        )
        latest_orders = versions.groupBy("order_id").agg(
            latest.alias("latest"), merge_action.alias("merge_action")
        )
        unchanged_orders = snapshot.join(changed_ids, "order_id", "left_anti").drop(
            BATCH_ID_COLUMN
        )
        return unchanged_orders.unionByName(
            latest_orders.select("order_id", "latest.*", "merge_action")
        )


class CurrentOrders(LiveTable):
    """Warehouse orders maintained by upsert: the latest message for an order id replaces all rows with that id.

    Each row stores its message's send time, so an out-of-order message cannot overwrite a
    newer one.
    """

    name = "current_orders"
    topics = [ORDERS.topic]

    def __init__(self, lake: Lake):
        super().__init__(lake)
        schema = f"{ORDERS.typed_schema}, merge_action string, {SEND_ORDER_SCHEMA}"
        self.table = _LatestOrdersBySendTime(
            lake.spark, lake.path(self.name), schema, ["order_id"]
        )

    def create(self, orders: DataFrame) -> None:
        """Seed the table from a full export if it does not already exist."""
        self.table.create(
            with_silver_types(orders, ORDERS).withColumn("merge_action", F.lit("kept"))
        )

    def start(
        self, log: MessageLog, trigger: str = DRAIN_TRIGGER
    ) -> list[StreamingQuery]:
        orders = parse_messages(self._messages(log), ORDERS)
        return [start_foreach_batch(orders, self.merge, self.checkpoint, trigger)]

    def merge(self, orders: DataFrame, batch_id: int) -> None:
        """Upsert parsed order messages without reading the table.

        On read, a merged id is marked `updated` if it was in the seed data and `inserted` otherwise.
        """
        self.table.upsert(
            get_latest_orders(orders).withColumn("merge_action", F.lit("inserted")),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(*SEND_ORDER_COLUMNS)
