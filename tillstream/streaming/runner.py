"""Helpers for starting streaming queries and awaiting their termination.

A trigger is either `DRAIN_TRIGGER`, which processes all available data and stops, or a processing-time interval
such as `"20 seconds"`.
"""

import threading
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.session import settings
from tillstream.sources.lake import Lake

DRAIN_TRIGGER = "drain"
IMMEDIATE_TRIGGER = "0 seconds"

# For per-order state: RocksDB keeps it on executor disks, and changelog checkpointing uploads only each batch's changes.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Held while a query starts with session config overrides, so concurrent threads cannot restore each other's values.
_QUERY_START_LOCK = threading.Lock()


def _writer(stream_df: DataFrame, checkpoint: str, trigger: str) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(availableNow=True)
        if trigger == DRAIN_TRIGGER
        else writer.trigger(processingTime=trigger)
    )


def start_append(
    stream_df: DataFrame,
    lake: Lake,
    table: str,
    trigger: str,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Append a stream to a lake table with exactly-once semantics. `checkpoint` defaults to the table name."""
    writer = _writer(stream_df, lake.checkpoint(checkpoint or table), trigger).option(
        "mergeSchema", "true"
    )
    return writer.start(lake.path(table), lake.file_format)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    trigger: str,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its ID. The last batch may be replayed after a failure."""
    return _writer(stream_df, checkpoint, trigger).foreachBatch(process_batch).start()


def start_stateful_updates(
    stateful_df: DataFrame,
    write_batch: Callable[[DataFrame, int], bool],
    checkpoint: str,
    trigger: str,
    state_partitions: int | None = None,
    state_conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a stateful query in update mode, passing each micro-batch's updated rows to `write_batch`.

    `write_batch` must return False for a replayed batch. `state_partitions` defaults to the session's shuffle
    partition count and is fixed for the lifetime of the checkpoint.
    """

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        if not write_batch(updates_df, batch_id):
            # Spark commits state only when the batch output is consumed, so evaluate it even if already written.
            updates_df.write.format("noop").mode("append").save()

    partition_conf = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    # The query copies the session config at startup, so the overrides can be reverted afterwards.
    with _QUERY_START_LOCK, settings(
        stateful_df.sparkSession, {**partition_conf, **(state_conf or {})}
    ):
        return (
            _writer(stateful_df, checkpoint, trigger)
            .outputMode("update")
            .foreachBatch(process_batch)
            .start()
        )


def await_all(
    queries: Iterable[StreamingQuery], on_poll: Callable[[], None] = lambda: None
) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the remaining queries."""
    queries = list(queries)
    try:
        while True:
            active_queries = [query for query in queries if query.isActive]
            for query in queries:
                if error := query.exception():
                    raise error
            on_poll()
            if not active_queries:
                return
            active_queries[0].awaitTermination(1)
    finally:
        for query in queries:
            query.stop()
