"""Plans for writing, replaying and compacting the raw archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.archive_paths import path_topic
from tillstream.jobs.archive import backfill_orders, compact_archive
from tillstream.operators.archive import pack_archive_files, replay_archive
from tillstream.operators.layers import filter_by_topics
from tillstream.schemas import ITEMS, TOPICS
from tillstream.sources.archive import read_archive_lines
from tillstream.sources.dataset import Dataset
from tillstream.sources.lake import Lake
from tillstream.sources.log import EARLIEST
from tillstream.streaming.archive import start_archive
from tillstream.streaming.runner import DRAIN_TRIGGER, await_all


def raw_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order topics into hourly directories and return each archived line with its directory."""
    log = Dataset(spark, data_dir).log
    lake = Lake.scratch(spark, "archive")
    queries = start_archive(
        log,
        TOPICS,
        lake.root,
        lake.checkpoint("archive"),
        start=EARLIEST,
        trigger=DRAIN_TRIGGER,
    )
    await_all(queries.values())
    return read_archive_lines(spark, lake.root).select(
        path_topic(F.col("file_path")).alias("topic"),
        F.substring_index("file_path", "/", 3).alias("directory"),
        "line",
    )


def archive_batch_files(
    spark: SparkSession, data_dir: str, batch_size: int = 500
) -> DataFrame:
    """Batch the order topics into named archive files of at most `batch_size` messages."""
    return pack_archive_files(
        filter_by_topics(Dataset(spark, data_dir).messages, *TOPICS), batch_size
    )


def archive_replay_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived items into a typed table, keeping each row's source file and line for lineage."""
    items = replay_archive(Dataset(spark, data_dir).archive_files, ITEMS)
    return Lake.scratch(spark, "replay").replace(items, "replayed_items")


def archive_backfill_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the archived orders that are missing from the orders table."""
    data = Dataset(spark, data_dir)
    return backfill_orders(
        data.archive_files, data.orders, Lake.scratch(spark, "backfill")
    )


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into a few large files and return file and line counts per topic and day."""
    return compact_archive(
        Dataset(spark, data_dir).archive_files, Lake.scratch(spark, "compacted").root
    )
