"""Sessionize events by inactivity gap.

Events are pre-aggregated into time slots as wide as the gap. All events in a slot belong to the same session, so
only the slots need sorting, and their number per key is bounded by the time range rather than the event volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import add_seconds, floor_time


def time_slot(time_column: str, gap_seconds: int) -> Column:
    return floor_time(F.col(time_column), gap_seconds).alias("slot")


def aggregate_by_time_slot(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    gap_seconds: int,
    *measures: Column
) -> DataFrame:
    """Return one row per key and non-empty `slot`, with `first_ts`, `last_ts` and the given aggregates."""
    return events.groupBy(*keys, time_slot(time_column, gap_seconds)).agg(
        F.min(time_column).alias("first_ts"),
        F.max(time_column).alias("last_ts"),
        *measures
    )


def with_session_start(
    slots: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add `session_start` to each slot. A gap of exactly `gap_seconds` does not start a new session."""
    slot_window = Window.partitionBy(*keys).orderBy("slot")
    previous_ts = F.lag("last_ts").over(slot_window)
    is_new_session = previous_ts.isNull() | (
        F.col("first_ts") > add_seconds(previous_ts, gap_seconds)
    )
    marked_slots = slots.withColumn(
        "session_start", F.when(is_new_session, F.col("first_ts"))
    )
    running_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return marked_slots.withColumn(
        "session_start", F.max("session_start").over(running_window)
    )
