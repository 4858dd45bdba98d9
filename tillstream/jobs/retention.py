"""Bronze retention: expire old rows that silver has consumed and compact the rest into large files.

Maintenance writes a new table version and switches to it atomically, so an interrupted run has no effect. No files
are deleted: the previous version's folder is no longer read and is left to the storage lifecycle policy.
"""

import re
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import utc_day
from tillstream.functions.measures import total
from tillstream.operators.relational import broadcast_if_small, union_all
from tillstream.schemas import BRONZE_SCHEMA, FEEDS, Feed
from tillstream.scratch import materialize, temporary_folder
from tillstream.sources.lake import PLAIN_FORMATS, Lake
from tillstream.storage import Storage
from tillstream.streaming.bronze import (
    POSITION_FIELD,
    SOURCE_POSITION,
    BronzeTable,
    bronze_table,
    get_expiry_table_name,
)
from tillstream.streaming.ingest import read_silver, silver_table
from tillstream.streaming.progress import (
    Checkpoint,
    seed_sink_log,
    list_sink_log_entries,
)

# Spark includes the same UUID in the name of every file from a single write.
WRITE_ID_PATTERN = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def _with_is_read(
    df: DataFrame, bronze: BronzeTable, reader: str, files_read: DataFrame
) -> DataFrame:
    files = broadcast_if_small(files_read).withColumn("is_listed", F.lit(True))
    is_read = F.col("is_listed").isNotNull() | bronze.was_read_by(
        reader, F.col("file_name")
    )
    joined = df.select("*", "_metadata.file_name").join(files, "file_name", "left")
    return joined.select(*df.columns, is_read.alias("is_read"))


def _summarize_expired(expired: DataFrame, topic: str) -> DataFrame:
    positions = expired.select(
        F.lit(topic).alias("topic"),
        f"{SOURCE_POSITION}.*",
        utc_day(F.col("producer_timestamp")).alias("broker_day"),
    )
    return positions.groupBy("topic", "partition_no", "broker_day").agg(
        (F.max("msg_offset") + 1).alias("next_offset"),
        F.count("*").alias("expired_rows"),
    )


def _write_compacted(
    retained: DataFrame, lake: Lake, version: str, reader: str
) -> None:
    """Write consumed and unconsumed rows to separate files, and record which files `reader` must skip."""
    lake.append(retained.filter("is_read").drop("is_read").hint("rebalance"), version)
    first_file = Storage(lake.spark, lake.root).names_in(lake.path(version))[0]
    lake.write_note(
        version, {"read_by": {reader: WRITE_ID_PATTERN.search(first_file)[0]}}
    )
    lake.append(
        retained.filter("NOT is_read").drop("is_read").hint("rebalance"), version
    )


def expire_bronze(lake: Lake, topic: str, cutoff: datetime) -> None:
    """Expire a topic's bronze rows that were produced before `cutoff` and consumed by silver, and compact the rest.

    The silver checkpoint determines what has been consumed; unconsumed rows are retained regardless of age. A naive
    `cutoff` is treated as UTC. Both of the topic's streams must be stopped during the run, silver at a batch
    boundary. On restart they resume from their checkpoints. Each run rewrites the retained rows once.
    """
    if lake.file_format not in PLAIN_FORMATS:
        raise ValueError(
            f"a table in the format {lake.file_format} is maintained by that format's own commands"
        )
    spark = lake.spark
    table = bronze_table(topic)
    bronze = BronzeTable(lake, topic)
    reader = lake.current_version(silver_table(topic))
    bronze_ckpt, silver_ckpt = (
        Checkpoint(spark, lake.checkpoint(stream)) for stream in (table, reader)
    )

    def check_progress() -> tuple[list[str], int, int]:
        if bronze_ckpt.is_running() or silver_ckpt.is_running():
            raise RuntimeError(f"stop the bronze and silver streams of {topic} first")
        if silver_ckpt.last_begun() != silver_ckpt.last_committed():
            raise RuntimeError(
                f"the silver stream of {topic} has an unfinished batch; drain it first"
            )
        return (
            list_sink_log_entries(spark, lake.path(bronze.version)),
            bronze_ckpt.last_begun(),
            silver_ckpt.last_begun(),
        )

    initial_progress = check_progress()
    if not (batches := initial_progress[0]):
        return
    is_before_cutoff = F.col("producer_timestamp") < cutoff.replace(
        tzinfo=cutoff.tzinfo or UTC
    )
    is_expired = (F.col("is_read") & is_before_cutoff).eqNullSafe(True)
    version = lake.next_version(table)
    df = bronze.read(schema=None)
    positions = bronze.read(f"{BRONZE_SCHEMA}, {POSITION_FIELD}")
    with temporary_folder(spark, "retention") as folder:
        files_read = materialize(silver_ckpt.files_read(), "files-read", folder)
        _write_compacted(
            _with_is_read(df, bronze, reader, files_read).filter(~is_expired),
            lake,
            version,
            reader,
        )
        expired = _summarize_expired(
            _with_is_read(positions, bronze, reader, files_read).filter(is_expired),
            topic,
        )
        lake.append(
            bronze.expired().unionByName(expired), get_expiry_table_name(version)
        )
    seed_sink_log(spark, lake.path(version), batches)
    if check_progress() != initial_progress:
        raise RuntimeError(
            f"a stream of {topic} ran during maintenance, which therefore changed nothing"
        )
    lake.switch_to(table, version)
    lake.register(table, df.drop(SOURCE_POSITION).schema)


def retention_report(lake: Lake, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Report expired rows and remaining bronze rows and bytes per topic and UTC day, with each topic's silver count."""

    def build_feed_report(feed: Feed) -> DataFrame:
        bronze = BronzeTable(lake, feed.topic)
        retained = bronze.read().select(
            utc_day(F.col("producer_timestamp")).alias("broker_day"),
            F.lit(1).alias("bronze_rows"),
            F.octet_length("value").alias("bronze_bytes"),
        )
        sums = (
            total(column).alias(column)
            for column in ("expired_rows", "bronze_rows", "bronze_bytes")
        )
        daily_totals = (
            union_all([bronze.expired(), retained]).groupBy("broker_day").agg(*sums)
        )
        silver_total = read_silver(lake, feed).agg(F.count("*")).scalar()
        return daily_totals.select(
            F.lit(feed.topic).alias("topic"), "*", silver_total.alias("silver_total")
        )

    return union_all(map(build_feed_report, feeds))
