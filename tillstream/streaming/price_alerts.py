"""Validate streaming item messages against menu prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.layers import parse_messages
from tillstream.operators.relational import broadcast_if_small
from tillstream.schemas import ITEMS
from tillstream.sources.lake import Lake
from tillstream.sources.log import MessageLog
from tillstream.streaming.live_table import LiveTable
from tillstream.streaming.runner import DRAIN_TRIGGER, start_append


def detect_price_alerts(messages: DataFrame, menu: DataFrame) -> DataFrame:
    """The item messages whose item is not on the menu, or whose price is missing or not the menu's."""
    unit_price = F.col("unit_price")
    menu_price = F.col("menu_price")
    alert_type = (
        F.when(menu_price.isNull(), "unknown_item")
        .when(unit_price.isNull(), "no_price")
        .when(unit_price > menu_price, "overcharged")
        .when(unit_price < menu_price, "undercharged")
    )
    price_lookup = menu.select(
        F.col("item_id").cast("string"), F.col("price").alias("menu_price")
    )
    return (
        parse_messages(
            messages, ITEMS.only("order_id", "item_id", "quantity", "unit_price")
        )
        .join(broadcast_if_small(price_lookup), "item_id", "left")
        .select(
            "partition_no",
            "msg_offset",
            "order_id",
            "item_id",
            unit_price,
            menu_price,
            (F.col("quantity") * (unit_price.cast("bigint") - menu_price)).alias(
                "price_gap"
            ),
            alert_type.alias("alert"),
        )
        .filter(F.col("alert").isNotNull())
    )


class PriceAlerts(LiveTable):
    """An append-only table of `detect_price_alerts` results. The query is stateless."""

    name = "price_alerts"
    topics = [ITEMS.topic]
    schema = (
        "partition_no bigint, msg_offset bigint, order_id string, item_id string, unit_price int, "
        "menu_price int, price_gap bigint, alert string"
    )

    def __init__(self, lake: Lake, menu: DataFrame):
        super().__init__(lake)
        self.menu = menu

    def start(
        self, log: MessageLog, trigger: str = DRAIN_TRIGGER
    ) -> list[StreamingQuery]:
        return [
            start_append(
                detect_price_alerts(self._messages(log), self.menu),
                self.lake,
                self.name,
                trigger,
            )
        ]

    def read(self) -> DataFrame:
        return self.lake.read(self.name, self.schema)
