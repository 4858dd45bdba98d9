"""Raw message consumers: plain subscriptions, consumer groups and size-limited batch readers."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from urllib.parse import quote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.measures import integer_divide
from tillstream.operators.layers import filter_by_topics, to_bronze
from tillstream.operators.relational import broadcast_if_small, last_row_per_key
from tillstream.operators.sequencing import with_sequence
from tillstream.schemas import (
    BRONZE_SCHEMA,
    OFFSETS_SCHEMA,
    TOPIC_PARTITION_COLUMNS,
    POSITION_COLUMNS,
)
from tillstream.scratch import materialize, temporary_folder
from tillstream.session import run_concurrently
from tillstream.sources.batch_tables import BATCH_ID_COLUMN, HistoryTable, KeyedTable
from tillstream.sources.kafka import KafkaLog
from tillstream.sources.lake import Lake
from tillstream.sources.log import EARLIEST, MessageLog, Subscription, get_end_offsets
from tillstream.storage import ManagedFolders
from tillstream.streaming.runner import (
    DRAIN_TRIGGER,
    await_all,
    start_append,
    start_foreach_batch,
)

RECEIVED_MESSAGE_SCHEMA = (
    f"topic string, partition_no bigint, msg_offset bigint, {BRONZE_SCHEMA}"
)

# Each consumer group runs as a separate streaming query.
MAX_CONCURRENT_GROUPS = 16


def start_subscription(
    log: MessageLog,
    lake: Lake,
    table: str,
    subscription: Subscription,
    trigger: str = DRAIN_TRIGGER,
) -> StreamingQuery:
    """Append every subscribed message to `table`, with the columns of `RECEIVED_MESSAGE_SCHEMA`."""
    messages = log.stream(subscription, lake.checkpoint(table))
    return start_append(to_bronze(messages, POSITION_COLUMNS), lake, table, trigger)


@dataclass(frozen=True)
class ConsumerGroup:
    """An independent, named consumer with its own inbox table, checkpoint and committed offsets."""

    lake: Lake
    group_id: str

    @property
    def _name(self) -> str:
        return f"group_{quote(self.group_id, safe='')}"

    @property
    def inbox(self) -> HistoryTable:
        return self.lake.history_table(f"{self._name}/inbox", RECEIVED_MESSAGE_SCHEMA)

    @property
    def offsets(self) -> KeyedTable:
        """The group's committed offsets, used to report consumer lag."""
        return self.lake.keyed_table(
            f"{self._name}/offsets", OFFSETS_SCHEMA, TOPIC_PARTITION_COLUMNS
        )

    def start(
        self, log: MessageLog, subscription: Subscription, trigger: str = DRAIN_TRIGGER
    ) -> StreamingQuery:
        """Start a query that writes each micro-batch to the inbox table before committing its offsets."""
        inbox = self.inbox
        offsets = self.offsets
        checkpoint = self.lake.checkpoint(self._name)
        if subscription.saved_offsets is not None:
            offsets.create(subscription.saved_offsets)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            inbox.append(batch_df, batch_id)
            combined_offsets = offsets.read().unionByName(
                get_end_offsets(inbox.read_batch(batch_id))
            )
            offsets.upsert(
                last_row_per_key(
                    combined_offsets, TOPIC_PARTITION_COLUMNS, ["next_offset"]
                ),
                batch_id,
            )

        messages = to_bronze(log.stream(subscription, checkpoint), POSITION_COLUMNS)
        return start_foreach_batch(messages, process_batch, checkpoint, trigger)


def _iter_group_topics(saved_offsets: DataFrame) -> Iterator[Row]:
    return (
        saved_offsets.groupBy("group_id").agg(F.collect_set("topic")).toLocalIterator()
    )


def _start_group_queries(
    log: MessageLog,
    lake: Lake,
    saved_offsets: DataFrame,
    groups: Iterable[Row],
    trigger: str,
) -> dict[str, StreamingQuery]:
    def resume_group(group_id: str, topics: Sequence[str]) -> StreamingQuery:
        subscription = Subscription(
            topics, start=saved_offsets.filter(F.col("group_id") == group_id)
        )
        return ConsumerGroup(lake, group_id).start(log, subscription, trigger)

    group_topics = dict(groups)
    return dict(
        zip(
            group_topics,
            run_concurrently(
                lake.spark,
                *(partial(resume_group, *group) for group in group_topics.items()),
            ),
        )
    )


def resume_groups(
    log: MessageLog, lake: Lake, saved_offsets: DataFrame, trigger: str = DRAIN_TRIGGER
) -> dict[str, StreamingQuery]:
    """Resume each consumer group in `saved_offsets` on the topics it has offsets for. Return one query per group."""
    return _start_group_queries(
        log, lake, saved_offsets, _iter_group_topics(saved_offsets), trigger
    )


def drain_groups(
    log: MessageLog,
    lake: Lake,
    saved_offsets: DataFrame,
    at_once: int = MAX_CONCURRENT_GROUPS,
) -> list[str]:
    """Consume each group's backlog, running at most `at_once` queries concurrently. Return the group IDs."""
    pending_groups = _iter_group_topics(saved_offsets)
    drained_group_ids = []
    while queries := _start_group_queries(
        log, lake, saved_offsets, islice(pending_groups, at_once), DRAIN_TRIGGER
    ):
        await_all(queries.values())
        drained_group_ids += queries
    return drained_group_ids


def plan_batches(
    positions: DataFrame, batch_size: int, temp_dir: str | None = None
) -> DataFrame:
    """Split one topic's (partition_no, msg_offset) rows into batches of `batch_size`, round-robin across partitions.

    Return the inclusive offset range per batch and partition: zero-based `batch_no`, `partition_no`, `first`, `last`.
    """
    start_offsets = materialize(
        positions.groupBy("partition_no").agg(F.min("msg_offset").alias("start")),
        "starts",
        temp_dir,
    )
    interleaved_df = positions.join(broadcast_if_small(start_offsets), "partition_no")
    interleaved_df = interleaved_df.orderBy(
        F.col("msg_offset") - F.col("start"), "partition_no"
    )
    numbered_df = with_sequence(
        interleaved_df.select("partition_no", "msg_offset"), "turn", temp_dir
    ).rows
    return numbered_df.groupBy(
        integer_divide(F.col("turn"), batch_size).alias("batch_no"), "partition_no"
    ).agg(F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last"))


@dataclass(frozen=True)
class BoundedReader:
    """Consumes a topic in numbered batches of at most `limit` messages, regardless of the input rate."""

    lake: Lake
    topic: str
    limit: int

    def __post_init__(self) -> None:
        if self.limit < 1:
            raise ValueError("a batch must be allowed at least one message")

    @property
    def _name(self) -> str:
        return f"batches_{self.topic}"

    def read(self) -> DataFrame:
        """Return the messages consumed so far, each with its one-based `batch_no`."""
        return (
            self.lake.batch_table(self._name, RECEIVED_MESSAGE_SCHEMA)
            .read()
            .withColumnRenamed(BATCH_ID_COLUMN, "batch_no")
        )

    def start(
        self, log: MessageLog, start: str = EARLIEST, trigger: str = DRAIN_TRIGGER
    ) -> StreamingQuery:
        """Start a query that writes each batch before reading any payloads from the next.

        The Kafka source limits batch size natively. A file can hold any number of messages, so for a file log only
        partitions and offsets are streamed, and messages are then fetched by offset range, one batch at a time.
        """
        spark = self.lake.spark
        checkpoint = self.lake.checkpoint(self._name)
        sink = self.lake.batch_table(self._name, RECEIVED_MESSAGE_SCHEMA)
        storage = ManagedFolders(spark, checkpoint)
        subscription = Subscription([self.topic], start=start)
        is_kafka = isinstance(log, KafkaLog)

        def process_batch(input_df: DataFrame, epoch_id: int) -> None:
            # A replay produces the same splits and must reuse the first batch number to skip batches already written.
            next_batch_no = max(sink.batch_ids(), default=0) + 1
            first_batch_no = int(
                storage.remember(
                    f"{checkpoint}/first_batch/{epoch_id}", str(next_batch_no)
                )
            )
            storage.discard(f"{checkpoint}/first_batch/{epoch_id - 1}")
            if not input_df.isEmpty():
                for batch_no, batch_df in enumerate(
                    [input_df] if is_kafka else self._fetch(log, input_df),
                    first_batch_no,
                ):
                    sink.append(to_bronze(batch_df, POSITION_COLUMNS), batch_no)

        if is_kafka:
            stream = log.limited_to(self.limit).stream(subscription, checkpoint)
        else:
            stream = log.stream(subscription, checkpoint).select(
                "partition_no", "msg_offset"
            )
        return start_foreach_batch(stream, process_batch, checkpoint, trigger)

    def _fetch(self, log: MessageLog, positions: DataFrame) -> Iterator[DataFrame]:
        """Yield the messages at `positions` one batch at a time. Offset range filters are pushed down to the scan."""
        messages = filter_by_topics(log.read(), self.topic)
        range_filter = "partition_no = {0.partition_no:d} AND msg_offset >= {0.first:d} AND msg_offset <= {0.last:d}"
        with temporary_folder(self.lake.spark, "batches") as temp_dir:
            batch_plan = (
                plan_batches(positions, self.limit, temp_dir)
                .orderBy("batch_no")
                .toLocalIterator()
            )
            for _, offset_ranges in groupby(batch_plan, key=lambda row: row.batch_no):
                yield messages.filter(
                    " OR ".join(map(range_filter.format, offset_ranges))
                )
