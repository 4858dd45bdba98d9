"""Kafka-backed message log. Requires Spark's `spark-sql-kafka-0-10` package."""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.relational import empty_table
from tillstream.schemas import OFFSETS_SCHEMA, TOPIC_PARTITION_COLUMNS
from tillstream.sources.log import Subscription
from tillstream.storage import Storage

END_OF_PARTITION = -1


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to `schemas.MESSAGE_SCHEMA`."""
    return records.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("broker_ts"),
        F.col("timestampType").alias("ts_type"),
    )


def topic_options(subscription: Subscription) -> dict[str, str]:
    """Build options to fetch only the subscribed topics, since filters cannot be pushed down to the broker."""
    pattern = subscription.pattern or ".*"
    if subscription.topics is None:
        return {"subscribePattern": pattern}
    topics = [topic for topic in subscription.topics if re.fullmatch(pattern, topic)]
    if not topics:
        raise ValueError(
            f"none of the topics {list(subscription.topics)} matches {pattern!r}"
        )
    return {"subscribe": ",".join(topics)}


def offsets_to_json(
    offsets: DataFrame, topics: Sequence[str], partition_counts: Mapping[str, int]
) -> str:
    """Serialize saved offsets for the `startingOffsets` option, which must list every partition of every topic."""
    if unknown_topics := [topic for topic in topics if topic not in partition_counts]:
        raise ValueError(
            f"starting from saved offsets needs the number of partitions of {unknown_topics}"
        )
    offsets_by_topic = {
        topic: dict.fromkeys(range(partition_counts[topic]), END_OF_PARTITION)
        for topic in topics
    }
    saved_offsets = (
        offsets.filter(F.col("topic").isin(*topics))
        .dropna()
        .groupBy(*TOPIC_PARTITION_COLUMNS)
        .min("next_offset")
    )
    for topic, partition_no, next_offset in saved_offsets.toLocalIterator():
        if partition_no not in offsets_by_topic[topic]:
            raise ValueError(
                f"an offset is saved for partition {partition_no}, but {topic} has {partition_counts[topic]}"
            )
        offsets_by_topic[topic][partition_no] = next_offset
    return json.dumps(offsets_by_topic, sort_keys=True)


def kafka_start(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read a stream's initial offsets from `checkpoint`. The result is empty if it is not a Kafka checkpoint."""
    path = f"{checkpoint}/sources/0/0"
    if not Storage(spark, path).exists(path):
        return empty_table(spark, OFFSETS_SCHEMA)
    offsets_by_topic = F.explode(
        F.from_json("value", "map<string, map<string, bigint>>")
    ).alias("topic", "offsets")
    offsets = (
        spark.read.text(path)
        .select(offsets_by_topic)
        .select("topic", F.explode("offsets"))
    )
    return offsets.select("topic", F.col("key").cast("bigint"), "value").toDF(
        *TOPIC_PARTITION_COLUMNS, "next_offset"
    )


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka log. `options` configures the connector: `maxOffsetsPerTrigger` for batch size, `kafka.*` for the client.

    No consumer group is set. Each stream tracks offsets in its own checkpoint, so streams do not compete for
    messages. `partitions` maps topics to partition counts and is required only when starting from saved offsets.
    """

    spark: SparkSession
    bootstrap_servers: str
    partitions: Mapping[str, int] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self._connection, **topic_options(Subscription())
        )
        return from_kafka_records(reader.load())

    def limited_to(self, max_messages: int) -> "KafkaLog":
        """Return a copy with a batch size limit. The connector still reads at least one message per partition."""
        return replace(
            self, options={**self.options, "maxOffsetsPerTrigger": str(max_messages)}
        )

    def stream_options(self, subscription: Subscription) -> dict[str, str]:
        subscribe_options = topic_options(subscription)
        starting_offsets = subscription.start
        if subscription.saved_offsets is not None:
            if "subscribe" not in subscribe_options:
                raise ValueError("starting from saved offsets needs a list of topics")
            starting_offsets = offsets_to_json(
                subscription.saved_offsets,
                subscribe_options["subscribe"].split(","),
                self.partitions,
            )
        return {
            **self._connection,
            **subscribe_options,
            "startingOffsets": starting_offsets,
        }

    def stream(self, subscription: Subscription, checkpoint: str) -> DataFrame:
        """Stream the subscribed topics. The connector itself stores the starting offsets in the query checkpoint."""
        return from_kafka_records(
            self.spark.readStream.load(
                format="kafka", **self.stream_options(subscription)
            )
        )

    def publish(self, topic: str, messages: DataFrame) -> None:
        writer = messages.select(F.col("msg_value").alias("value")).write.format(
            "kafka"
        )
        writer.options(**self._connection, topic=topic).save()
