"""Jobs that recover dead letters and offline items from the log. Only `resend_dead_letters` writes to the log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.recovery import (
    LINK_WINDOW_MILLISECONDS,
    dead_letter_outcomes,
    link_offline_items,
)
from tillstream.schemas import ITEMS, ORDERS
from tillstream.scratch import temporary_folder
from tillstream.sources.lake import Lake
from tillstream.sources.log import MessageLog

ORDERS_TO_RESEND = "orders_to_resend"
RELINKED_ITEMS = "relinked_items"
UNRESOLVED_ITEMS = "unresolved_offline_items"


def classify_dead_letters(messages: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite and return `dead_letters`, with an outcome per message, and stage the orders to resend."""
    with temporary_folder(lake.spark, "dead-letters") as folder:
        dead_letters = lake.replace(
            dead_letter_outcomes(messages, folder), "dead_letters"
        )
    to_resend = dead_letters.filter(F.col("outcome") == "resend")
    lake.replace(
        to_resend.select(F.col("value").cast("binary").alias("msg_value")),
        ORDERS_TO_RESEND,
    )
    return dead_letters


def resend_dead_letters(log: MessageLog, lake: Lake) -> DataFrame:
    """Classify dead letters and republish the missing orders byte for byte. A rerun publishes no duplicates."""
    dead_letters = classify_dead_letters(log.read(), lake)
    log.publish(ORDERS.topic, lake.read(ORDERS_TO_RESEND, "msg_value binary"))
    return dead_letters


def relink_offline_items(
    messages: DataFrame, lake: Lake, within_milliseconds: int = LINK_WINDOW_MILLISECONDS
) -> DataFrame:
    """Overwrite and return `offline_item_links`.

    Confirmed items are also written to `relinked_items` as regular items of their recovered order. The rest are
    written to `unresolved_offline_items` for review.
    """
    with temporary_folder(lake.spark, "offline-items") as folder:
        links = lake.replace(
            link_offline_items(messages, within_milliseconds, folder),
            "offline_item_links",
        )
    is_confirmed = F.col("status") == "confirmed"
    lake.replace(links.filter(is_confirmed).select(*ITEMS.columns), RELINKED_ITEMS)
    lake.replace(links.filter(~is_confirmed), UNRESOLVED_ITEMS)
    return links
