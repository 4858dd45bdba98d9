"""Archive topics as newline-delimited JSON under `<root>/<topic>/<epoch seconds>/`."""

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import HOUR, floor_seconds
from tillstream.operators.archive import with_archive_line
from tillstream.sources.archive import LINE_FEED
from tillstream.sources.log import LATEST, MessageLog, Subscription
from tillstream.storage import ManagedFolders
from tillstream.streaming.runner import start_foreach_batch

ARCHIVE_TRIGGER = "15 seconds"
LINES_PER_FILE = 500_000
PARALLEL_MOVES = 8


class TopicArchiver:
    """A `foreachBatch` sink that archives one topic's micro-batches exactly once.

    Spark always names partition directories `key=value`, so executors write each batch to a hidden staging
    directory and each partition is then renamed into place. Files are moved individually only if the target
    directory already exists. The staging directory is written atomically and retained until the next batch,
    so a replay skips the write and moves only the remaining files.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic_dir: str,
        checkpoint: str,
        batch_size: int,
        parallel_moves: int,
    ):
        self.folder = topic_dir
        self.batch_size = batch_size
        self.parallel_moves = parallel_moves
        self._storage = ManagedFolders(spark, topic_dir)
        # Batch IDs restart at 0 with a new checkpoint, so each checkpoint needs its own staging directories.
        self._writer = ManagedFolders(spark, checkpoint).remember(
            f"{checkpoint}/writer", uuid.uuid4().hex
        )

    def _staging(self, batch_id: int) -> str:
        return f"{self.folder}/_staging/{self._writer}-{batch_id}"

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        staging_dir = self._staging(batch_id)
        writer = lines.hint("rebalance", "second").write.partitionBy("second")
        writer = writer.options(maxRecordsPerFile=self.batch_size, lineSep=LINE_FEED)
        self._storage.write_once(staging_dir, writer.text)
        with ThreadPoolExecutor(self.parallel_moves) as pool:
            list(
                pool.map(
                    partial(self._move_into_place, staging_dir),
                    self._storage.names_in(staging_dir),
                )
            )
        self._storage.discard(self._staging(batch_id - 1))

    def _move_into_place(self, staging_dir: str, partition: str) -> None:
        source = f"{staging_dir}/{partition}"
        target = f"{self.folder}/{partition.removeprefix('second=')}"
        try:
            self._storage.move(source, target)
        except FileExistsError:
            # Spark's file names include the job ID, so they cannot collide with files already in the target.
            for name in self._storage.names_in(source):
                self._storage.move(f"{source}/{name}", f"{target}/{name}")


def start_archive(
    log: MessageLog,
    topics: Sequence[str],
    root: str,
    checkpoint_root: str,
    batch_size: int = LINES_PER_FILE,
    folder_seconds: int = HOUR,
    start: str = LATEST,
    trigger: str = ARCHIVE_TRIGGER,
    parallel_moves: int = PARALLEL_MOVES,
) -> dict[str, StreamingQuery]:
    """Archive each message as one line, in files of at most `batch_size` lines. Return one query per topic.

    Messages are partitioned by broker timestamp, so a backlog is written to the same directories as in a live run.
    """
    if batch_size < 1 or folder_seconds < 1:
        raise ValueError("batch size and folder width must be positive")
    single_line = F.replace(
        F.replace("line", F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
    )
    window_start = floor_seconds(F.col("broker_ts"), folder_seconds)
    queries = {}
    for topic in topics:
        checkpoint = f"{checkpoint_root}/archive_{topic}"
        messages = log.stream(Subscription([topic], start=start), checkpoint)
        lines = with_archive_line(messages).select(
            window_start.alias("second"), single_line.alias("line")
        )
        archiver = TopicArchiver(
            messages.sparkSession,
            f"{root}/{topic}",
            checkpoint,
            batch_size,
            parallel_moves,
        )
        queries[topic] = start_foreach_batch(lines, archiver, checkpoint, trigger)
    return queries
