"""Exact deduplication with an extendible hash index (Fagin et al., 1979), using only DataFrame operations.

A text's key is a hash of its bytes. The leading `depth` bits of the key select a directory slot, which points to a
bucket: a key range whose distinct texts fit in one file. While any bucket overflows, the directory doubles and the
overflowing buckets split in two. Each bucket is then processed by one task, which compares texts byte by byte and
resolves hash collisions by chaining. A text's entry is its key plus its position in the collision chain (`link`),
so correctness never depends on hashes being unique.

Buckets are sized by distinct texts, and every task deduplicates map-side before the shuffle. Even if one text makes
up a third of the corpus, its reducer receives only one copy per map task.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm.tasks import WRITE_CONF, deduplicate_by_key, store
from tillstream.operators.relational import broadcast_if_small, unique_column_name
from tillstream.operators.skew import HotKeys
from tillstream.scratch import temporary_folder, create_scratch_dir
from tillstream.session import settings

KEY_BITS = 62
BUCKET_BYTES = 8 * 1024 * 1024
# A bucket with at most this many keys is never split, so a few huge texts cannot blow up the directory size.
MIN_KEYS_PER_BUCKET = 8
ENTRY_OVERHEAD_BYTES = 64

DIRECTORY_SCHEMA = (
    "slot bigint, bucket bigint, local_depth int, depth int, key_bits int"
)
ENTRY_SCHEMA = "key bigint, link int, content binary, bucket bigint"


def _content_bytes() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def _hash_prefix(content: Column, num_bits: int) -> Column:
    """Return the leading bits of the content hash, used as the key or, with fewer bits, as the directory slot."""
    return F.shiftright(F.shiftrightunsigned(F.xxhash64(content), 1), 63 - num_bits)


def _plan_directory(
    docs: DataFrame, key_bits: int, bucket_bytes: int, scratch_dir: str
) -> DataFrame:
    """Compute a hash directory in which no bucket overflows. Only keys and sizes are shuffled."""
    weight = F.least(
        F.length(_content_bytes()) + ENTRY_OVERHEAD_BYTES,
        F.lit(bucket_bytes // MIN_KEYS_PER_BUCKET),
    )
    keys = docs.groupBy(_hash_prefix(_content_bytes(), key_bits).alias("key")).agg(
        F.max(weight).alias("weight")
    )
    keys = store(keys, "keys", scratch_dir)

    # Start at the minimum depth implied by the total size to save iterations.
    total_bytes = keys.agg(F.sum("weight")).first()[0] or 0
    depth = min(int(math.log2(max(total_bytes / bucket_bytes, 1))), key_bits)
    slots = docs.sparkSession.range(2**depth).select(
        F.col("id").alias("slot"), F.lit(depth).alias("local_depth")
    )
    while depth < key_bits:
        loads = keys.groupBy(F.shiftright("key", key_bits - depth).alias("slot")).agg(
            F.sum("weight").alias("load")
        )
        overflowing = store(
            loads.filter(F.col("load") > bucket_bytes), f"overfull-{depth}", scratch_dir
        )
        if overflowing.isEmpty():
            break
        depth += 1
        slots = slots.join(overflowing, "slot", "left").select(
            F.explode(F.array(F.col("slot") * 2, F.col("slot") * 2 + 1)).alias("slot"),
            F.when(F.col("load").isNull(), F.col("local_depth"))
            .otherwise(depth)
            .alias("local_depth"),
        )
    # A bucket's id is the lowest slot that points to it.
    bucket = F.expr(
        f"shiftleft(shiftright(slot, {depth} - local_depth), {depth} - local_depth)"
    )
    return slots.withColumns(
        {"bucket": bucket, "depth": F.lit(depth), "key_bits": F.lit(key_bits)}
    )


@dataclass(frozen=True)
class TextIndex:
    """Index of a corpus's distinct texts, stored as Parquet tables `directory` and `entries` on shared storage."""

    directory: DataFrame
    folder: str
    depth: int
    key_bits: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TextIndex":
        directory = spark.read.schema(DIRECTORY_SCHEMA).parquet(f"{folder}/directory")
        return cls(directory, folder, *directory.select("depth", "key_bits").first())

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ) -> "TextIndex":
        """Index the texts of `docs` in `folder` (default: a new scratch directory). Fails if an index exists there.

        Each task holds one bucket in memory: at most `bucket_bytes`, plus up to eight texts that are each larger
        than `bucket_bytes / 8`.
        """
        spark = docs.sparkSession
        folder = folder or create_scratch_dir(spark, "text-index")
        with temporary_folder(spark, "directory") as scratch_dir:
            store(
                _plan_directory(docs, key_bits, bucket_bytes, scratch_dir),
                "directory",
                folder,
            )
        index = cls.open(spark, folder)

        bucketed = index._with_bucket(docs.select(_content_bytes().alias("content")))
        buckets = bucketed.groupBy("bucket").agg(
            F.collect_set("content").alias("contents")
        )
        entries = (
            buckets.select("bucket", F.explode("contents").alias("content"))
            .withColumn("key", _hash_prefix(F.col("content"), key_bits))
            .withColumn(
                "link",
                F.row_number().over(
                    Window.partitionBy("bucket", "key").orderBy("content")
                )
                - 1,
            )
        )
        with settings(spark, WRITE_CONF):
            entries.write.partitionBy("bucket").parquet(f"{folder}/entries")
        return index

    @property
    def entries(self) -> DataFrame:
        return self.directory.sparkSession.read.schema(ENTRY_SCHEMA).parquet(
            f"{self.folder}/entries"
        )

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        with_slot = df.withColumn("slot", _hash_prefix(F.col("content"), self.depth))
        return with_slot.join(
            broadcast_if_small(self.directory).select("slot", "bucket"), "slot"
        ).drop("slot")

    def unseen(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose text is not in the index. `docs` can be any document table, such as a newer crawl."""
        probes = self._with_bucket(
            docs.select(_content_bytes().alias("content"), F.struct("*").alias("row"))
        )
        probes = probes.withColumn("key", _hash_prefix(F.col("content"), self.key_bits))
        return probes.join(
            self.entries, ["bucket", "key", "content"], "left_anti"
        ).select("row.*")

    def with_entry(self, docs: DataFrame, entry_col: str) -> DataFrame:
        """Add each text's index entry as the column `entry_col`. Every text in `docs` must already be indexed.

        An indexed text is the head of its collision chain unless its bytes match a later entry. Only those rare
        collisions are joined, which avoids shuffling the documents.
        """
        collisions = store(
            self.entries.filter(F.col("link") > 0).select("key", "link", "content"),
            "later-links",
        )
        link_col = unique_column_name(docs, f"{entry_col}_link")
        key = _hash_prefix(_content_bytes(), self.key_bits)
        condition = (F.col(link_col)["key"] == key) & (
            F.col(link_col)["content"] == _content_bytes()
        )
        joined = docs.join(
            broadcast_if_small(collisions).select(F.struct("*").alias(link_col)),
            condition,
            "left",
        )
        entry = F.struct(
            key.alias("key"),
            F.coalesce(F.col(link_col)["link"], F.lit(0)).alias("link"),
        )
        return joined.withColumn(entry_col, entry).drop(link_col)


def _with_entry(docs: DataFrame, entry_col: str, index: TextIndex | None) -> DataFrame:
    """Add the index entry column. Without `index`, build one and delete it after use, as it is corpus-sized."""
    if index is not None:
        return index.with_entry(docs, entry_col)
    with temporary_folder(docs.sparkSession, "text-index") as scratch_dir:
        return TextIndex.build(docs, scratch_dir).with_entry(docs, entry_col)


def mark_duplicates(docs: DataFrame, index: TextIndex | None = None) -> DataFrame:
    """Add or replace `keep_id`, `group_size` and `kept`. `index` must cover all of `docs`, and is built if omitted.

    Texts are compared byte by byte regardless of length, and null equals the empty string. `keep_id` is the largest
    `doc_id` in a duplicate group, or null if all its ids are null. `kept` is true for every row with that id,
    including repeated rows; use `drop_duplicates` to keep exactly one. Empty input produces empty output.
    """
    entry_col = unique_column_name(docs, "entry")
    group_col = unique_column_name(docs, "group")
    indexed = _with_entry(docs, entry_col, index)
    summary = F.struct(F.max("doc_id").alias("keep_id"), F.count("*").alias("size"))
    groups = store(
        indexed.groupBy(entry_col).agg(summary.alias(group_col)), "equal-texts"
    )
    keep_id = F.col(group_col)["keep_id"]
    group_size = F.col(group_col)["size"]
    joined = HotKeys.of(groups, entry_col, weight=group_size).join(
        indexed, groups, spread_by=["doc_id"]
    )
    output_cols = {
        "keep_id": keep_id,
        "group_size": group_size,
        "kept": F.col("doc_id").eqNullSafe(keep_id),
    }
    return joined.withColumns(output_cols).drop(entry_col, group_col)


def drop_duplicates(docs: DataFrame, index: TextIndex | None = None) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest `doc_id` unchanged. Null ids rank lowest."""
    entry_col = unique_column_name(docs, "entry")
    return deduplicate_by_key(_with_entry(docs, entry_col, index), entry_col)
