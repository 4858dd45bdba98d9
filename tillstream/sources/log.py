"""Message logs: partitioned topics of offset-ordered messages, with publishing and streaming reads."""

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.relational import broadcast_if_small, empty_table
from tillstream.operators.sequencing import NumberedRows, with_sequence
from tillstream.schemas import MESSAGE_SCHEMA, OFFSETS_SCHEMA, TOPIC_PARTITION_COLUMNS
from tillstream.scratch import temporary_folder
from tillstream.sources.lake import read_segments, stream_files
from tillstream.storage import ManagedFolders, Storage

EARLIEST = "earliest"
LATEST = "latest"

PUBLISHED_PREFIX = "published-"
END_OFFSETS_FILE = "_end_offsets.json"


@dataclass(frozen=True)
class Subscription:
    """The topics to consume and the starting offsets for a consumer with no checkpoint.

    A topic is consumed if it is in `topics` and its name fully matches the regular expression `pattern`;
    both filters are optional. `start` is `earliest`, `latest`, or a DataFrame of (topic, partition_no, next_offset).
    Partitions missing from that DataFrame start at their end offset.
    """

    topics: Sequence[str] | None = None
    pattern: str | None = None
    start: str | DataFrame = EARLIEST

    def __post_init__(self) -> None:
        if isinstance(self.start, str) and self.start not in (EARLIEST, LATEST):
            raise ValueError(
                f"start must be {EARLIEST!r}, {LATEST!r} or a table of offsets: {self.start!r}"
            )

    @property
    def saved_offsets(self) -> DataFrame | None:
        return (
            None
            if isinstance(self.start, str)
            else self.start.select(*TOPIC_PARTITION_COLUMNS, "next_offset")
        )

    def covers(self, topic: Column) -> Column:
        is_listed = F.lit(True) if self.topics is None else topic.isin(*self.topics)
        return (
            is_listed
            if self.pattern is None
            else is_listed & topic.rlike(rf"\A(?:{self.pattern})\z")
        )


class MessageLog(Protocol):
    """The message broker interface used by the jobs. Messages follow `schemas.MESSAGE_SCHEMA`."""

    def read(self) -> DataFrame:
        """Return all messages currently in the log."""

    def stream(self, subscription: Subscription, checkpoint: str) -> DataFrame:
        """Stream the subscribed messages for a query whose checkpoint location is `checkpoint`."""

    def publish(self, topic: str, values_df: DataFrame) -> None:
        """Append one unkeyed message for each row of `values_df`, whose only column is `msg_value`."""


def get_end_offsets(messages: DataFrame) -> DataFrame:
    """Return the next offset to be assigned in each partition."""
    return messages.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def get_start_offsets(messages: DataFrame, subscription: Subscription) -> DataFrame:
    """Return the subscription's saved offsets, falling back to the end offset for partitions without one."""
    end_offsets = get_end_offsets(messages.filter(subscription.covers(F.col("topic"))))
    saved = subscription.saved_offsets
    return (
        end_offsets
        if saved is None
        else saved.unionByName(
            end_offsets.join(saved, TOPIC_PARTITION_COLUMNS, "left_anti")
        )
    )


def pinned_start(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the start offsets of a `FileLog` stream, or an empty DataFrame if it started from `earliest`."""
    offsets_path = f"{checkpoint}/start_offsets"
    if not Storage(spark, checkpoint).exists(offsets_path):
        return empty_table(spark, OFFSETS_SCHEMA)
    return spark.read.schema(OFFSETS_SCHEMA).parquet(offsets_path)


@dataclass(frozen=True)
class FileLog:
    """A Parquet-backed message log, used to read a broker dump or in place of a broker.

    `stream_options` are passed to Spark's file source; `maxFilesPerTrigger` or `maxBytesPerTrigger` limit batch size.
    """

    spark: SparkSession
    path: str
    partitions: int = 32
    stream_options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return read_segments(self.spark, self.path, MESSAGE_SCHEMA)

    def stream(self, subscription: Subscription, checkpoint: str) -> DataFrame:
        options = {"recursiveFileLookup": "true", **self.stream_options}
        messages = stream_files(self.spark, self.path, MESSAGE_SCHEMA, options=options)
        messages = messages.filter(subscription.covers(F.col("topic")))
        if subscription.saved_offsets is None and subscription.start == EARLIEST:
            return messages
        return (
            messages.join(
                broadcast_if_small(self._pinned_start(subscription, checkpoint)),
                TOPIC_PARTITION_COLUMNS,
                "left",
            )
            .filter(F.col("msg_offset") >= F.coalesce("next_offset", F.lit(0)))
            .drop("next_offset")
        )

    def _pinned_start(self, subscription: Subscription, checkpoint: str) -> DataFrame:
        """Return the start offsets, resolved on the first run and persisted in the checkpoint for restarts."""
        ManagedFolders(self.spark, checkpoint).write_once(
            f"{checkpoint}/start_offsets",
            lambda path: get_start_offsets(self.read(), subscription).write.parquet(
                path
            ),
        )
        return pinned_start(self.spark, checkpoint)

    def publish(self, topic: str, values_df: DataFrame) -> None:
        """Distribute messages round-robin across the partitions, continuing from their end offsets.

        Messages are written without a shuffle and committed atomically as the topic's next numbered segment.
        If concurrent publishers race for a segment number, one succeeds and the others retry with the next.
        """
        Storage(self.spark, self.path).make_folder(self.path)
        with temporary_folder(self.spark, "publish") as temp_dir:
            numbered = with_sequence(values_df, "turn", temp_dir)
            while not self._append_segment(topic, numbered):
                pass

    def _append_segment(self, topic: str, numbered: NumberedRows) -> bool:
        storage = ManagedFolders(self.spark, self.path)
        prefix = f"{PUBLISHED_PREFIX}{quote(topic, safe='')}"
        names = storage.names_in(self.path)
        last_segment = max(
            (
                int(name.rpartition("-")[2])
                for name in names
                if name.rpartition("-")[0] == prefix
            ),
            default=0,
        )

        # Each segment records its end offsets. Scan the messages only if files were added outside of `publish`.
        external_hash = hashlib.sha256(
            repr(
                [name for name in names if not name.startswith(PUBLISHED_PREFIX)]
            ).encode()
        ).hexdigest()
        last_metadata = (
            json.loads(
                storage.read_file(
                    f"{self.path}/{prefix}-{last_segment}/{END_OFFSETS_FILE}"
                )
            )
            if last_segment
            else {}
        )
        if last_metadata.get("others") == external_hash:
            end_offsets = dict(last_metadata["ends"])
        elif last_segment or not all(
            name.startswith(PUBLISHED_PREFIX) for name in names
        ):
            end_offsets = dict(
                get_end_offsets(self.read().filter(F.col("topic") == topic))
                .drop("topic")
                .dropna()
                .collect()
            )
        else:
            end_offsets = {}

        start_offsets = [
            end_offsets.get(partition, 0) for partition in range(self.partitions)
        ]
        messages = numbered.rows.withColumn(
            "partition_no", F.col("turn") % self.partitions
        ).select(
            F.lit(topic).alias("topic"),
            "partition_no",
            F.expr(
                f"array({str(start_offsets)[1:-1]})[int(partition_no)] + turn div {self.partitions:d}"
            ).alias("msg_offset"),
            F.lit(None).cast("binary").alias("msg_key"),
            "msg_value",
            F.current_timestamp().alias("broker_ts"),
            F.lit(0).alias("ts_type"),
        )
        for partition, start_offset in enumerate(start_offsets):
            end_offsets[partition] = start_offset + len(
                range(partition, numbered.row_count, self.partitions)
            )

        def write_segment(staging_dir: str) -> None:
            messages.write.parquet(staging_dir)
            metadata = {"others": external_hash, "ends": list(end_offsets.items())}
            storage.write_file(
                f"{staging_dir}/{END_OFFSETS_FILE}", json.dumps(metadata).encode()
            )

        return storage.write_once(
            f"{self.path}/{prefix}-{last_segment + 1}", write_segment
        )
