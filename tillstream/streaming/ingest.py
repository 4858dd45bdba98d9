"""Medallion ingestion pipeline: raw messages in bronze, typed rows in silver, and a warehouse copy as gold."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.layers import to_bronze, to_silver, to_silver_with_provenance
from tillstream.operators.relational import union_all
from tillstream.schemas import (
    FEEDS,
    NEWER_FIELDS,
    TOPIC_PARTITION_COLUMNS,
    TOPICS,
    Feed,
    Field,
)
from tillstream.sources.kafka import kafka_start
from tillstream.sources.lake import Lake
from tillstream.sources.log import (
    EARLIEST,
    LATEST,
    MessageLog,
    Subscription,
    get_end_offsets,
    pinned_start,
)
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.bronze import (
    POSITION_FIELD,
    SOURCE_POSITION,
    BronzeTable,
    bronze_table,
)
from tillstream.streaming.runner import (
    IMMEDIATE_TRIGGER,
    DRAIN_TRIGGER,
    await_all,
    start_append,
)

ORDER_TOPIC_PATTERN = "order.*"
BRONZE_TRIGGER = "20 seconds"

# Observation name for the per-batch broker timestamp metrics in bronze and silver query progress.
BROKER_TIMES_OBSERVATION = "broker_times"


def silver_table(topic: str) -> str:
    return f"silver_{topic}"


def _observe_broker_times(bronze: DataFrame) -> DataFrame:
    broker_seconds = F.col("producer_timestamp").cast("double")
    return bronze.observe(
        BROKER_TIMES_OBSERVATION,
        F.count("*").alias("messages"),
        F.min(broker_seconds).alias("oldest"),
        F.avg(broker_seconds).alias("mean"),
        F.max(broker_seconds).alias("newest"),
    )


def start_bronze(
    log: MessageLog,
    lake: Lake,
    topics: Sequence[str] = TOPICS,
    pattern: str = ORDER_TOPIC_PATTERN,
    start: str = LATEST,
    trigger: str = BRONZE_TRIGGER,
    extra_columns: Sequence[str] = (),
) -> dict[str, StreamingQuery]:
    """Stream raw messages from `topics` matching `pattern` into `bronze_<topic>`. Return one query per topic.

    Each table subscribes to its own topic, so no message is read twice. `extra_columns` lists additional message
    columns to store. Columns can be added on restart and are null for existing rows.
    """
    queries = {}
    for topic in topics:
        table = bronze_table(topic)
        messages = log.stream(
            Subscription([topic], pattern, start), lake.checkpoint(table)
        )
        position = F.struct("partition_no", "msg_offset").alias(SOURCE_POSITION)
        bronze = _observe_broker_times(to_bronze(messages, [*extra_columns, position]))
        lake.register(table, bronze.drop(SOURCE_POSITION).schema)
        queries[topic] = start_append(
            bronze, lake, lake.current_version(table), trigger, checkpoint=table
        )
    return queries


def get_bronze_offsets(lake: Lake, topics: Sequence[str] = TOPICS) -> DataFrame:
    """Return bronze's committed offsets as (topic, partition_no, next_offset), falling back to starting offsets."""
    offset_dfs = []
    for topic in topics:
        table, bronze = bronze_table(topic), BronzeTable(lake, topic)
        offset_dfs += [
            get_start(lake.spark, lake.checkpoint(table))
            for get_start in (pinned_start, kafka_start)
        ]
        if lake.exists(bronze.version):
            positions = bronze.read(POSITION_FIELD).select(
                F.lit(topic).alias("topic"), f"{SOURCE_POSITION}.*"
            )
            offset_dfs += [get_end_offsets(positions), bronze.expired()]
    return (
        union_all(offset_dfs)
        .groupBy(*TOPIC_PARTITION_COLUMNS)
        .agg(F.max("next_offset").alias("next_offset"))
    )


@dataclass(frozen=True)
class SilverLayout:
    """Schema of a silver table: the fields of `feed` plus optional provenance columns."""

    feed: Feed
    has_provenance: bool

    @classmethod
    def of(cls, lake: Lake, feed: Feed) -> "SilverLayout":
        """Load the layout saved by the table's last rewrite, defaulting to the fields of `feed`."""
        table = silver_table(feed.topic)
        version = lake.current_version(table)
        metadata = lake.note_of(version)
        fields = tuple(Field(*field) for field in metadata.get("fields", feed.fields))
        return cls(
            Feed(feed.topic, fields), metadata.get("has_provenance", version != table)
        )

    def parse(self, bronze: DataFrame, unwrap: str = "decode") -> DataFrame:
        return (to_silver_with_provenance if self.has_provenance else to_silver)(
            bronze, self.feed, unwrap
        )


def start_silver_table(
    bronze: DataFrame,
    lake: Lake,
    feed: Feed,
    unwrap: str = "decode",
    trigger: str = IMMEDIATE_TRIGGER,
) -> StreamingQuery:
    """Append one typed row to `silver_<topic>` for each row of a bronze stream, using the table's current schema."""
    table = silver_table(feed.topic)
    silver = SilverLayout.of(lake, feed).parse(_observe_broker_times(bronze), unwrap)
    lake.register(table, silver.schema)
    return start_append(silver, lake, lake.current_version(table), trigger)


def _rewrite_silver(
    lake: Lake, layout: SilverLayout, bronze: DataFrame | None
) -> DataFrame:
    topic = layout.feed.topic
    table = silver_table(topic)
    source_table = BronzeTable(lake, topic)
    if bronze is None and not source_table.expired().isEmpty():
        raise ValueError(
            f"rows of {bronze_table(topic)} have expired, so a rewrite from it would lose them in {table}"
        )
    version = lake.next_version(table)
    silver = layout.parse(source_table.stream(version) if bronze is None else bronze)
    await_all([start_append(silver, lake, version, DRAIN_TRIGGER)])
    lake.write_note(
        version, {"fields": layout.feed.fields, "has_provenance": layout.has_provenance}
    )
    lake.switch_to(table, version)
    lake.register(table, silver.schema)
    return lake.read(version, silver.schema)


def rebuild_silver(
    lake: Lake, feed: Feed, bronze: DataFrame | None = None
) -> DataFrame:
    """Rebuild a silver table from a full bronze stream with lossless decoding and return the result.

    Rows are streamed into a new table version, and readers switch to it atomically once it is complete. Any
    silver stream must be stopped before the switch; on restart, it resumes where the rebuild ended. The rebuilt
    table also has `is_corrupt`, `corrupt_record` and `producer_timestamp` columns. `bronze` defaults to the lake's
    bronze table, in which case a ValueError is raised if any of its rows have expired.
    """
    return _rewrite_silver(
        lake,
        SilverLayout(SilverLayout.of(lake, feed).feed, has_provenance=True),
        bronze,
    )


def upgrade_silver(
    lake: Lake, feed: Feed, fields: Sequence[Field] | None = None
) -> bool:
    """Add `fields` (default: those of the next schema version) to a silver table and backfill them from bronze.

    Like a rebuild, this switches to a new table version and requires the full bronze history. The fields are saved
    in the table metadata, so its stream and readers pick them up automatically. Return False and leave the table
    unchanged if all fields already exist.
    """
    layout = SilverLayout.of(lake, feed)
    requested_fields = NEWER_FIELDS[feed.topic] if fields is None else fields
    if new_fields := [
        field for field in requested_fields if field.key not in layout.feed.keys
    ]:
        upgraded_feed = Feed(feed.topic, (*layout.feed.fields, *new_fields))
        _rewrite_silver(lake, SilverLayout(upgraded_feed, layout.has_provenance), None)
    return bool(new_fields)


def start_silver(
    lake: Lake,
    feeds: Sequence[Feed] = FEEDS,
    unwrap: str = "decode",
    trigger: str = IMMEDIATE_TRIGGER,
) -> dict[str, StreamingQuery]:
    """Start the bronze-to-silver streams and return one query per topic."""
    queries = {}
    for feed in feeds:
        bronze = BronzeTable(lake, feed.topic).stream(
            reader=lake.current_version(silver_table(feed.topic))
        )
        queries[feed.topic] = start_silver_table(bronze, lake, feed, unwrap, trigger)
    return queries


def read_silver(lake: Lake, feed: Feed) -> DataFrame:
    """Read the committed rows of a silver table, including fields added by schema upgrades."""
    current_feed = SilverLayout.of(lake, feed).feed
    return lake.read(
        lake.current_version(silver_table(feed.topic)), current_feed.silver_schema
    ).select(*current_feed.keys)


def export_silver(
    lake: Lake, warehouse: Warehouse, mode: str = "errorifexists"
) -> None:
    """Copy a snapshot of each silver table to the warehouse table named after its topic."""
    warehouse.export({feed.topic: read_silver(lake, feed) for feed in FEEDS}, mode)


def catch_up(
    log: MessageLog, lake: Lake, unwrap: str = "decode", start: str = EARLIEST
) -> None:
    """Process all available messages through bronze and silver, then stop."""
    await_all(start_bronze(log, lake, start=start, trigger=DRAIN_TRIGGER).values())
    await_all(start_silver(lake, unwrap=unwrap, trigger=DRAIN_TRIGGER).values())


def run_all_layers(
    log: MessageLog,
    lake: Lake,
    warehouse: Warehouse,
    unwrap: str = "decode",
    start: str = EARLIEST,
) -> None:
    """Incrementally load new messages into bronze and silver, then overwrite the warehouse tables."""
    catch_up(log, lake, unwrap, start)
    export_silver(lake, warehouse, "overwrite")


def count_rows_by_layer(lake: Lake) -> DataFrame:
    """Return the committed row counts at call time as (topic, bronze_rows, silver_rows)."""
    return union_all(
        BronzeTable(lake, feed.topic)
        .read()
        .agg(F.count("*").alias("bronze_rows"))
        .select(
            F.lit(feed.topic).alias("topic"),
            "bronze_rows",
            read_silver(lake, feed).agg(F.count("*")).scalar().alias("silver_rows"),
        )
        for feed in FEEDS
    )


def count_rows_added_per_run(counts_after_each_run: Sequence[DataFrame]) -> DataFrame:
    """Count the rows added per run from successive `count_rows_by_layer` results, assuming the lake started empty."""
    run_counts = union_all(
        counts.withColumn("run_no", F.lit(run_no))
        for run_no, counts in enumerate(counts_after_each_run, 1)
    )
    run_window = Window.partitionBy("topic").orderBy("run_no")
    return run_counts.select(
        "topic",
        "run_no",
        (F.col("bronze_rows") - F.lag("bronze_rows", default=0).over(run_window)).alias(
            "bronze_added"
        ),
        (F.col("silver_rows") - F.lag("silver_rows", default=0).over(run_window)).alias(
            "silver_added"
        ),
        F.col("silver_rows").alias("silver_total"),
    )
