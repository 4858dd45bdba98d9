"""Helpers for the checkpoints and sink metadata logs that track which files a Spark stream has read and written."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.relational import empty_table
from tillstream.storage import Storage

SINK_LOG_DIR = "_spark_metadata"
LOG_VERSION = "v1"
# Suffix of a compacted log entry, which includes the contents of all earlier entries.
COMPACT_FILE_SUFFIX = ".compact"


def list_log_entries(
    spark: SparkSession, log_dir: str, compactions: int = 1
) -> list[str]:
    """List entry names in batch order from the oldest of the last `compactions` compactions (all if there are none)."""
    entries = sorted(
        Storage(spark, log_dir).names_in(log_dir),
        key=lambda name: int(name.removesuffix(COMPACT_FILE_SUFFIX)),
    )
    compaction_indices = [
        index
        for index, name in enumerate(entries)
        if name.endswith(COMPACT_FILE_SUFFIX)
    ]
    return entries[min(compaction_indices[-compactions:], default=0) :]


def list_sink_log_entries(spark: SparkSession, table_path: str) -> list[str]:
    """List a file sink's recent log entries. Spark infers the compaction interval from the last two compactions."""
    return list_log_entries(spark, f"{table_path}/{SINK_LOG_DIR}", compactions=2)


def seed_sink_log(spark: SparkSession, table_path: str, entries: list[str]) -> None:
    """Register a new directory's files as the output of the batches in `entries`, so the stream can resume there."""
    file_status = F.struct(
        F.col("_metadata.file_path").alias("path"),
        F.col("length").alias("size"),
        F.lit(False).alias("isDir"),
        F.unix_millis("modificationTime").alias("modificationTime"),
        F.lit(1).alias("blockReplication"),
        F.col("length").alias("blockSize"),
        F.lit("add").alias("action"),
    )
    # Collect one line per file to the driver, as Spark's file sink does on every commit.
    status_lines = [
        line
        for (line,) in spark.read.format("binaryFile")
        .load(table_path)
        .select(F.to_json(file_status))
        .collect()
    ]
    storage = Storage(spark, table_path)
    for entry in entries:
        lines = [LOG_VERSION, *(status_lines if entry == entries[-1] else ())]
        storage.write_file(
            f"{table_path}/{SINK_LOG_DIR}/{entry}", "\n".join(lines).encode()
        )


@dataclass(frozen=True)
class Checkpoint:
    """Read-only view of a single-source streaming query's checkpoint."""

    spark: SparkSession
    folder: str

    def _last_line(self, relative_path: str) -> dict:
        return json.loads(
            Storage(self.spark, self.folder)
            .read_file(f"{self.folder}/{relative_path}")
            .splitlines()[-1]
        )

    def _last_batch(self, log_name: str) -> int:
        return max(
            map(int, list_log_entries(self.spark, f"{self.folder}/{log_name}")),
            default=-1,
        )

    def last_begun(self) -> int:
        return self._last_batch("offsets")

    def last_committed(self) -> int:
        return self._last_batch("commits")

    def is_running(self) -> bool:
        """Return whether an active query uses this checkpoint. Queries in other Spark sessions are not detected."""
        if not Storage(self.spark, self.folder).exists(f"{self.folder}/metadata"):
            return False
        return self._last_line("metadata")["id"] in {
            str(query.id) for query in self.spark.streams.active
        }

    def files_read(self) -> DataFrame:
        """Return the `file_name` of each source file processed by a committed batch."""
        if (batch_id := self.last_committed()) < 0:
            return empty_table(self.spark, "file_name string")
        source_log_dir = f"{self.folder}/sources/0"
        entry_paths = [
            f"{source_log_dir}/{entry}"
            for entry in list_log_entries(self.spark, source_log_dir)
        ]
        return (
            self.spark.read.json(entry_paths, "path string, batchId bigint")
            .filter(
                F.col("batchId") <= self._last_line(f"offsets/{batch_id}")["logOffset"]
            )
            .select(F.substring_index("path", "/", -1).alias("file_name"))
            .distinct()
        )
