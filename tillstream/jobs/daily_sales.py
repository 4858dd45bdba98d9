"""A persisted daily sales summary, updated incrementally with new, late and corrected orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.measures import total
from tillstream.operators.layers import parse_messages
from tillstream.operators.order_matching import get_latest_orders, filter_newer_orders
from tillstream.operators.orders import filter_dated_orders
from tillstream.operators.relational import join_null_safe, last_row_per_key
from tillstream.schemas import ORDERS, SEND_ORDER_COLUMNS, SEND_ORDER_SCHEMA
from tillstream.scratch import materialize, temporary_folder
from tillstream.sources.batch_tables import BATCH_ID_COLUMN, key_bucket
from tillstream.sources.lake import Lake

DAY_KEYS = ["country", "order_day"]


class DailySales:
    """Order counts and revenue per country and day, combining `known_orders` with orders merged from messages.

    The ledger stores accepted messages by order id, and the journal is a changelog of orders added and retracted by
    day. A merge looks up its order ids in the ledger and recomputes the affected days from the journal. Totals are
    never incremented in place, so merges are idempotent and safe to retry, and a correction can change an order's day.
    """

    def __init__(self, lake: Lake, known_orders: DataFrame):
        """Write the baseline summary and its order ids, unless they already exist in the lake."""
        self.spark = lake.spark
        self.fields = ORDERS.only("order_id", "order_date", "country", "total_amount")
        id_bucket = key_bucket("order_id")
        self.known_ids = lake.history_table(
            "daily_sales_known_ids", "order_id string", id_bucket
        )
        self.ledger = lake.history_table(
            "daily_sales_ledger",
            f"{self.fields.typed_schema}, {SEND_ORDER_SCHEMA}",
            id_bucket,
        )
        self.journal = lake.history_table(
            "daily_sales_journal",
            "country string, order_day date, order_id string, total_amount double, counts boolean",
            bucket=F.unix_date("order_day"),
        )
        self.summary = lake.keyed_table(
            "daily_sales",
            "country string, order_day date, known_orders bigint, known_revenue double, added_orders bigint, "
            "added_revenue double",
            DAY_KEYS,
        )
        self.known_ids.append(known_orders.select("order_id").dropna().distinct(), 0)
        measures = F.count("*").alias("known_orders"), total("total_amount").cast(
            "double"
        ).alias("known_revenue")
        self.summary.create(
            filter_dated_orders(known_orders).groupBy(*DAY_KEYS).agg(*measures)
        )

    def merge(self, messages: DataFrame) -> None:
        """Merge the order messages in `messages` into the summary, writing only the affected days."""
        batch_id = self.ledger.next_batch_id()
        with temporary_folder(self.spark, "daily-sales") as temp_dir:
            incoming = materialize(
                get_latest_orders(parse_messages(messages, self.fields)),
                "incoming",
                temp_dir,
            )
            newer_orders = filter_newer_orders(
                incoming, self.ledger.read_like(incoming, before=batch_id)
            )
            accepted_orders = newer_orders.join(
                self.known_ids.read_like(incoming, before=1), "order_id", "left_anti"
            )
            self.ledger.append(accepted_orders, batch_id)
        for pending_batch_id in range(self.summary.next_batch_id(), batch_id + 1):
            self._post(pending_batch_id)

    def _post(self, batch_id: int) -> None:
        """Apply a ledger batch to the journal and the summary."""
        batch = self.ledger.read_batch(batch_id)
        prior_versions = self.ledger.read_like(batch, before=batch_id).join(
            batch, "order_id", "left_semi"
        )
        superseded = last_row_per_key(prior_versions, ["order_id"], SEND_ORDER_COLUMNS)
        changes = batch.withColumn("counts", F.lit(True)).unionByName(
            superseded.withColumn("counts", F.lit(False))
        )
        self.journal.append(
            filter_dated_orders(changes).select(
                *DAY_KEYS, "order_id", "total_amount", "counts"
            ),
            batch_id,
        )

        entries = self.journal.read(
            range(batch_id + 1),
            self.journal.read_batch(batch_id).select(self.journal.bucket),
        )
        daily_totals = (
            last_row_per_key(
                entries, [*DAY_KEYS, "order_id"], [BATCH_ID_COLUMN, "counts"]
            )
            .groupBy(*DAY_KEYS)
            .agg(
                F.count_if("counts").alias("added_orders"),
                total(F.when(F.col("counts"), F.col("total_amount"))).alias(
                    "added_revenue"
                ),
                F.max(BATCH_ID_COLUMN).alias("touched_by"),
            )
            .filter(F.col("touched_by") == batch_id)
        )
        baseline = self.summary.read().select(
            *DAY_KEYS, "known_orders", "known_revenue"
        )
        self.summary.upsert(
            join_null_safe(daily_totals.drop("touched_by"), baseline, DAY_KEYS, "left"),
            batch_id,
        )

    def read(self) -> DataFrame:
        known_count = F.col("known_orders")
        added_count = F.col("added_orders")
        action = (
            F.when(known_count == 0, "inserted")
            .when(added_count == 0, "kept")
            .otherwise("updated")
        )
        return (
            self.summary.read()
            .fillna(0)
            .filter(known_count + added_count > 0)
            .select(
                *DAY_KEYS,
                (known_count + added_count).alias("order_count"),
                (F.col("known_revenue") + F.col("added_revenue")).alias("revenue"),
                "added_orders",
                action.alias("merge_action"),
            )
        )
