"""Readers for the raw archive, and a reader and writer for the compacted archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.relational import empty_table
from tillstream.storage import Storage

# Split on line feeds only; by default Spark also splits on carriage returns.
LINE_FEED = "\n"


def _relative_archive_path() -> Column:
    return F.concat(
        F.lit("/"), F.substring_index("_metadata.file_path", "/", -3)
    ).alias("file_path")


def read_archive_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read one (file_path, line) row per archived line, with paths relative to `root`."""
    lines = spark.read.text(root, lineSep=LINE_FEED, recursiveFileLookup=True)
    return lines.select(_relative_archive_path(), F.col("value").alias("line"))


def read_archive_files(spark: SparkSession, root: str) -> DataFrame:
    """Read one (file_path, file_text) row per archive file, as input for replay, backfill and compaction."""
    files = spark.read.text(root, wholetext=True, recursiveFileLookup=True)
    return files.select(_relative_archive_path(), F.col("value").alias("file_text"))


def write_compacted(lines: DataFrame, root: str) -> None:
    """Write (topic, archive_day, line) rows as a few large files per topic and day, overwriting those partitions.

    The rebalance hint co-locates each day's lines and splits partitions that are too large for one task.
    """
    (
        lines.select("topic", "archive_day", "line")
        .hint("rebalance", "topic", "archive_day")
        .write.partitionBy("topic", "archive_day")
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .text(root, lineSep=LINE_FEED)
    )


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    schema = "line string, topic string, archive_day date"
    # Spark cannot discover partition columns when there are no files.
    if (
        not Storage(spark, root).exists(root)
        or "topic" not in spark.read.text(root).columns
    ):
        return empty_table(spark, schema)
    return spark.read.schema(schema).text(root, lineSep=LINE_FEED)
