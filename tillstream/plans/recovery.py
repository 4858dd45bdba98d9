"""Plans for detecting and recovering from data loss in the order feed."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.recovery import relink_offline_items, classify_dead_letters
from tillstream.operators.recovery import (
    LINK_WINDOW_MILLISECONDS,
    compute_settlement_status,
)
from tillstream.sources.dataset import Dataset
from tillstream.sources.lake import Lake


def payment_settlement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order with its payments to find unsettled orders and amount mismatches."""
    return compute_settlement_status(Dataset(spark, data_dir).messages)


def dead_letter_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify dead letters, flagging those to resend because their order never reached the order topic."""
    return classify_dead_letters(
        Dataset(spark, data_dir).messages, Lake.scratch(spark, "dead-letters")
    )


def offline_item_relink(
    spark: SparkSession,
    data_dir: str,
    within_milliseconds: int = LINK_WINDOW_MILLISECONDS,
) -> DataFrame:
    """Link items that offline tills sent without their order's id to the immediately preceding order."""
    messages = Dataset(spark, data_dir).messages
    lake = Lake.scratch(spark, "offline-items")
    return relink_offline_items(messages, lake, within_milliseconds).drop(
        "item_name", "quantity", "unit_price"
    )
