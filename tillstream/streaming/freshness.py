"""Monitor ingestion latency from the broker to each layer and detect stalled layers."""

import time
from collections.abc import Mapping
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import MINUTE
from tillstream.functions.measures import total
from tillstream.operators.layers import filter_by_topics
from tillstream.operators.relational import broadcast_if_small, empty_table
from tillstream.schemas import TOPIC_PARTITION_COLUMNS, TOPICS
from tillstream.scratch import materialize
from tillstream.sources.lake import Lake, append_segment, read_segments
from tillstream.sources.log import EARLIEST, MessageLog
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.ingest import (
    BROKER_TIMES_OBSERVATION,
    get_bronze_offsets,
    export_silver,
    start_bronze,
    start_silver,
)
from tillstream.streaming.runner import DRAIN_TRIGGER, await_all

# Times are epoch seconds. `oldest`, `mean` and `newest` are the batch's min, mean and max broker timestamps.
BATCH_RECORD_SCHEMA = (
    "layer string, topic string, batch_no bigint, started double, committed double, messages bigint, "
    "oldest double, mean double, newest double"
)
LAYER_KEY_COLUMNS = ["layer", "topic"]
STALL_SECONDS = 5 * MINUTE


class FreshnessMonitor:
    """Records metrics in a lake table for each batch committed to bronze, silver or the warehouse."""

    table = "ingest_batches"

    def __init__(self, lake: Lake):
        self.lake = lake
        self._path = lake.path(self.table)
        self._recorded_up_to: dict[tuple[str, str], int] = {}

    def batches(self) -> DataFrame:
        if not self.lake.exists(self.table):
            return empty_table(self.lake.spark, BATCH_RECORD_SCHEMA)
        return read_segments(self.lake.spark, self._path, BATCH_RECORD_SCHEMA)

    def watch(self, layer: str, queries: Mapping[str, StreamingQuery]) -> None:
        """Record batch metrics for a layer's queries, keyed by topic, until they terminate."""
        await_all(
            queries.values(), on_poll=lambda: self.record_progress(layer, queries)
        )

    def record_progress(
        self, layer: str, queries: Mapping[str, StreamingQuery]
    ) -> None:
        """Record the batches completed since the last call, using each query's observed metrics."""
        records = []
        for topic, query in queries.items():
            for progress in query.recentProgress:
                metrics = progress.observedMetrics.get(BROKER_TIMES_OBSERVATION)
                if (
                    metrics
                    and metrics.messages
                    and progress.batchId > self._recorded_up_to.get((layer, topic), -1)
                ):
                    started_at = datetime.fromisoformat(progress.timestamp).timestamp()
                    committed_at = (
                        started_at + progress.durationMs["triggerExecution"] / 1000
                    )
                    batch_key = {
                        "layer": layer,
                        "topic": topic,
                        "batch_no": progress.batchId,
                    }
                    records.append(
                        {
                            **batch_key,
                            "started": started_at,
                            "committed": committed_at,
                            **metrics.asDict(),
                        }
                    )
                    self._recorded_up_to[layer, topic] = progress.batchId
        if records:
            append_segment(
                self.lake.spark.createDataFrame(pa.Table.from_pylist(records)),
                self._path,
            )

    def export(self, warehouse: Warehouse, mode: str = "overwrite") -> None:
        """Export silver to the warehouse and record the newly exported batches as one batch per topic."""
        pending_batches = _get_pending_batches(self.batches()).filter(
            F.col("layer") == "warehouse"
        )
        started_at = time.time()
        export_silver(self.lake, warehouse, mode)
        export_metrics = pending_batches.groupBy(*LAYER_KEY_COLUMNS).agg(
            F.coalesce(F.max("last_batch_no") + 1, F.lit(0)).alias("batch_no"),
            F.lit(started_at).alias("started"),
            F.lit(time.time()).alias("committed"),
            F.sum("messages").alias("messages"),
            F.min("oldest").alias("oldest"),
            (F.sum(F.col("mean") * F.col("messages")) / F.sum("messages")).alias(
                "mean"
            ),
            F.max("newest").alias("newest"),
        )
        append_segment(export_metrics, self._path)

    def run_all_layers(
        self,
        log: MessageLog,
        warehouse: Warehouse,
        unwrap: str = "decode",
        start: str = EARLIEST,
    ) -> None:
        """Process all available messages through every layer, recording batch metrics."""
        self.watch(
            "bronze", start_bronze(log, self.lake, start=start, trigger=DRAIN_TRIGGER)
        )
        self.watch(
            "silver", start_silver(self.lake, unwrap=unwrap, trigger=DRAIN_TRIGGER)
        )
        self.export(warehouse)

    def report(
        self,
        messages: DataFrame,
        stall_seconds: int = STALL_SECONDS,
        now: float | None = None,
    ) -> DataFrame:
        """Return one row per recorded batch with its latency, in seconds from broker timestamp to commit.

        Each layer's latest batch also reports the current backlog. `is_stalled` is true if the layer has had
        a backlog for more than `stall_seconds` without committing. A layer that has never committed reports
        its backlog in a row with a null `batch_no`.
        """
        batches = self.batches()
        now = time.time() if now is None else now
        is_last = F.col("batch_no") == F.max("batch_no").over(
            Window.partitionBy(*LAYER_KEY_COLUMNS)
        )
        offsets = materialize(get_bronze_offsets(self.lake), "bronze-offsets")
        backlog = _compute_backlog(batches, messages, offsets, now).withColumn(
            "is_last", F.lit(True)
        )
        idle_seconds = F.lit(now) - F.greatest("waiting_since", "committed")

        def latency_since(timestamp_column: str) -> Column:
            return F.col("committed") - F.col(timestamp_column)

        return (
            batches.withColumn("is_last", is_last)
            .join(backlog, [*LAYER_KEY_COLUMNS, "is_last"], "full")
            .fillna(0, ["messages", "waiting_messages"])
            .select(
                *LAYER_KEY_COLUMNS,
                "batch_no",
                F.col("messages").alias("message_count"),
                F.timestamp_seconds("committed").alias("committed_at"),
                (F.col("committed") - F.col("started")).alias("batch_seconds"),
                latency_since("newest").alias("min_latency"),
                latency_since("mean").alias("mean_latency"),
                latency_since("oldest").alias("max_latency"),
                "waiting_messages",
                (
                    (F.col("waiting_messages") > 0) & (idle_seconds > stall_seconds)
                ).alias("is_stalled"),
            )
        )


def _get_pending_batches(batches: DataFrame) -> DataFrame:
    """Return bronze and silver batches not yet consumed downstream, labeled with the downstream layer.

    A batch is pending only if both timestamps and message counts indicate it. Either check alone can give false
    positives: timestamps when two batches nearly coincide, and counts when a batch was not recorded.
    """
    layer_progress = batches.groupBy(*LAYER_KEY_COLUMNS).agg(
        F.sum("messages").alias("taken"),
        F.max("batch_no").alias("last_batch_no"),
        F.max("started").alias("last_started"),
    )
    next_layer = F.when(F.col("layer") == "bronze", "silver").when(
        F.col("layer") == "silver", "warehouse"
    )
    return (
        batches.withColumn(
            "offered",
            F.sum("messages").over(
                Window.partitionBy(*LAYER_KEY_COLUMNS).orderBy("batch_no")
            ),
        )
        .withColumn("layer", next_layer)
        .dropna(subset="layer")
        .join(layer_progress, LAYER_KEY_COLUMNS, "left")
        .withColumn(
            "messages",
            F.least("messages", F.col("offered") - F.coalesce("taken", F.lit(0))),
        )
        .filter(
            (F.col("messages") > 0)
            & (F.col("committed") > F.coalesce("last_started", F.lit(0)))
        )
    )


def _compute_backlog(
    batches: DataFrame, messages: DataFrame, offsets: DataFrame, now: float
) -> DataFrame:
    """Return the pending message count and backlog start time per layer and topic.

    A message is pending for bronze if it is at or past bronze's next offset for its partition. Its timestamp comes
    from the producer's clock, so future timestamps are treated as epoch 0 to stop clock skew from delaying an alert.
    """
    broker_seconds = F.col("broker_ts").cast("double")
    pending_since = F.when(broker_seconds <= now, broker_seconds).otherwise(0.0)
    bronze_backlog = (
        filter_by_topics(messages, *TOPICS)
        .join(broadcast_if_small(offsets), TOPIC_PARTITION_COLUMNS, "left")
        .filter(F.col("msg_offset") >= F.coalesce("next_offset", F.lit(0)))
        .select(
            F.lit("bronze").alias("layer"),
            "topic",
            F.lit(1).alias("messages"),
            pending_since.alias("committed"),
        )
    )
    return (
        bronze_backlog.union(
            _get_pending_batches(batches).select(*bronze_backlog.columns)
        )
        .groupBy(*LAYER_KEY_COLUMNS)
        .agg(
            total("messages").alias("waiting_messages"),
            F.min("committed").alias("waiting_since"),
        )
    )
