"""Parquet tables with exactly-once writes from `foreachBatch`.

Spark may replay a batch to `foreachBatch` after a failure. These tables commit each batch atomically to a
directory named after its ID, so replays are idempotent and readers never see a partial batch. Each table
supports a single writer and is tied to the checkpoint that assigns its batch IDs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.relational import (
    empty_table,
    join_null_safe,
    last_row_per_key,
)
from tillstream.storage import ManagedFolders

BATCH_ID_COLUMN = "batch_id"
BEFORE_FIRST_BATCH = -1

BUCKET_COLUMN = "bucket"
KEY_BUCKETS = 2**20
# Above this many buckets, a filter prunes too little data to justify sending it to every task.
MAX_BUCKETS_IN_FILTER = 20_000
# Parquet skips data by page and row group, so keep both small in tables used for lookups.
LOOKUP_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": "1000",
    "parquet.block.size": str(8 * 1024 * 1024),
}


def key_bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS))


class BatchTable:
    """An append-only table, partitioned by `batch_id`."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._storage = ManagedFolders(spark, path)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_ID_COLUMN}={batch_id}"

    def batch_ids(self) -> list[int]:
        return sorted(
            int(name.removeprefix(f"{BATCH_ID_COLUMN}="))
            for name in self._storage.names_in(self.path)
        )

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Append a batch. Return False without evaluating `df` if the batch already exists."""
        return self._storage.write_once(self._folder(batch_id), df.write.parquet)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all), including the `batch_id` column."""
        folders = [
            self._folder(batch_id)
            for batch_id in (self.batch_ids() if batch_ids is None else batch_ids)
        ]
        schema = f"{self.schema}, {BATCH_ID_COLUMN} bigint"
        if not folders:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def size_of(self, batch_ids: Sequence[int]) -> int:
        return sum(
            self._storage.size_of(self._folder(batch_id)) for batch_id in batch_ids
        )

    def discard_before(self, batch_id: int) -> None:
        """Delete batches before `batch_id` that this instance wrote. Batches from other runs are retained."""
        for stored_id in self.batch_ids():
            if stored_id < batch_id:
                self._storage.discard(self._folder(stored_id))


class HistoryTable:
    """An append-only table that supports lookups into earlier batches without a full scan. Batch IDs start at 0.

    Files are sorted by the `bucket` expression, such as a key hash or an hour, so filtering on it skips most data.
    Every `merge_every` batches are compacted into one directory, along with preceding directories as long as each
    spans no more batches than the merged range. This keeps directories per read and rewrites per row logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        bucket: Column | None,
        merge_every: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.bucket = bucket
        self.merge_every = merge_every
        self._storage = ManagedFolders(spark, path)
        self._superseded: list[range] = []

    def _folder(self, batches: range) -> str:
        return f"{self.path}/batches-{batches.start}-{batches.stop - 1}"

    def _spans(self) -> list[range]:
        """Return the sorted batch ID ranges of the directories not superseded by compaction."""
        stored_bounds = (
            tuple(map(int, name.split("-")[1:]))
            for name in self._storage.names_in(self.path)
        )
        spans: list[range] = []
        for first_id, last_id in sorted(
            stored_bounds, key=lambda bounds: (bounds[0], -bounds[1])
        ):
            if not spans or first_id >= spans[-1].stop:
                spans.append(range(first_id, last_id + 1))
        return spans

    def next_batch_id(self) -> int:
        return max((span.stop for span in self._spans()), default=0)

    def _scan(self, spans: Sequence[range]) -> DataFrame:
        schema = f"{self.schema}, {BATCH_ID_COLUMN} bigint, {BUCKET_COLUMN} bigint"
        if not spans:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self._folder, spans))

    def _write(self, df: DataFrame, batches: range) -> bool:
        writer = (
            df.write
            if self.bucket is None
            else df.sortWithinPartitions(BUCKET_COLUMN).write.options(
                **LOOKUP_WRITE_OPTIONS
            )
        )
        return self._storage.write_once(self._folder(batches), writer.parquet)

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Append a batch. Return False without evaluating `df` if the batch already exists."""
        spans = self._spans()
        if spans and batch_id < spans[-1].stop:
            return False
        self._compact_if_due(spans)
        metadata_columns = {
            BATCH_ID_COLUMN: F.lit(batch_id).cast("bigint"),
            BUCKET_COLUMN: F.lit(self.bucket).cast("bigint"),
        }
        return self._write(
            df.withColumns(metadata_columns), range(batch_id, batch_id + 1)
        )

    def _compact_if_due(self, spans: list[range]) -> None:
        merge_count = sum(len(span) == 1 for span in spans)
        if merge_count < self.merge_every:
            return
        while (
            merge_count < len(spans)
            and len(spans[-merge_count - 1])
            <= spans[-1].stop - spans[-merge_count].start
        ):
            merge_count += 1
        df = self._scan(spans[-merge_count:])
        # The row hash acts as a salt to split buckets that are too large for one task.
        repartitioned = (
            df
            if self.bucket is None
            else df.repartitionByRange(BUCKET_COLUMN, F.xxhash64(*df.columns))
        )
        self._write(repartitioned, range(spans[-merge_count].start, spans[-1].stop))
        # Retain the newly superseded directories for in-flight readers; delete only older ones.
        for span in self._superseded:
            self._storage.discard(self._folder(span))
        self._superseded = spans[-merge_count:]

    def read(
        self, batches: range | None = None, buckets: DataFrame | None = None
    ) -> DataFrame:
        """Read the given batches (default: all), including the `batch_id` column.

        `buckets` is a single-column DataFrame for best-effort pruning: other buckets are usually skipped.
        """
        spans = self._spans()
        if batches is None:
            df = self._scan(spans)
        else:
            spans = [
                span
                for span in spans
                if span.start < batches.stop and batches.start < span.stop
            ]
            df = self._scan(spans).filter(
                F.col(BATCH_ID_COLUMN).between(batches.start, batches.stop - 1)
            )
        if spans and buckets is not None:
            bucket_ids = [
                str(bucket)
                for (bucket,) in buckets.dropna()
                .distinct()
                .take(MAX_BUCKETS_IN_FILTER + 1)
            ]
            if len(bucket_ids) <= MAX_BUCKETS_IN_FILTER:
                df = df.filter(
                    f"{BUCKET_COLUMN} IN ({', '.join(bucket_ids)})"
                    if bucket_ids
                    else "false"
                )
        return df.drop(BUCKET_COLUMN)

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.read(range(batch_id, batch_id + 1)).drop(BATCH_ID_COLUMN)

    def read_like(self, df: DataFrame, before: int) -> DataFrame:
        """Read rows with a batch ID below `before` that share a bucket with `df`. May include other buckets."""
        return self.read(range(before), df.select(self.bucket)).drop(BATCH_ID_COLUMN)


class KeyedTable:
    """A merge-on-read table that supports upserts, stored as a snapshot plus per-batch changes.

    An upsert writes only its own rows, which are merged with the snapshot on read. Changes are compacted into a
    new snapshot once they reach both count and size thresholds, keeping rewrites proportional to change volume.
    """

    FOLD_AT_SHARE_OF_SNAPSHOT = 0.1

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        fold_every: int = 32,
    ):
        self.key = list(key)
        self.fold_every = fold_every
        self._snapshots = BatchTable(spark, f"{path}/snapshots", schema)
        self._changes = BatchTable(spark, f"{path}/changes", schema)

    def _current(self) -> tuple[list[int], list[int]]:
        """Return the latest snapshot ID, if any, and the IDs of subsequent change batches."""
        snapshot_ids = self._snapshots.batch_ids()[-1:]
        last_compacted_id = max(snapshot_ids, default=BEFORE_FIRST_BATCH)
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batch_ids()
            if batch_id > last_compacted_id
        ]

    def next_batch_id(self) -> int:
        snapshot_ids, change_ids = self._current()
        return max(snapshot_ids + change_ids, default=BEFORE_FIRST_BATCH) + 1

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot, which may contain duplicate keys. No-op if the table already exists."""
        if self.next_batch_id() == 0:
            self._snapshots.append(df, BEFORE_FIRST_BATCH)

    def upsert(self, df: DataFrame, batch_id: int) -> bool:
        """Upsert `df`, replacing all stored rows with a matching key. `df` must have one row per key.

        Return False without evaluating `df` if the batch was already applied.
        """
        if batch_id < self.next_batch_id():
            return False
        self._changes.append(df, batch_id)
        self._fold_if_due()
        return True

    def read(self) -> DataFrame:
        snapshot_ids, change_ids = self._current()
        return self._apply(
            self._snapshots.read(snapshot_ids),
            self._changes.read(change_ids),
            len(change_ids),
        )

    def _apply(
        self, snapshot: DataFrame, changes: DataFrame, batch_count: int
    ) -> DataFrame:
        """Merge `batch_count` batches of changes into the snapshot, keeping the latest change per key."""
        latest_changes = (
            last_row_per_key(changes, self.key, [BATCH_ID_COLUMN])
            if batch_count > 1
            else changes
        )
        unchanged_rows = join_null_safe(
            snapshot, changes.select(*self.key), self.key, "left_anti"
        )
        return unchanged_rows.unionByName(latest_changes).drop(BATCH_ID_COLUMN)

    def _fold_if_due(self) -> None:
        snapshot_ids, change_ids = self._current()
        if len(change_ids) % self.fold_every:
            return
        if self._changes.size_of(
            change_ids
        ) < self.FOLD_AT_SHARE_OF_SNAPSHOT * self._snapshots.size_of(snapshot_ids):
            return
        self._snapshots.append(self.read().hint("rebalance"), change_ids[-1])
        # Retain the newly superseded snapshot and changes for in-flight readers; delete only older ones.
        for previous_id in snapshot_ids:
            self._snapshots.discard_before(previous_id)
            self._changes.discard_before(previous_id + 1)
