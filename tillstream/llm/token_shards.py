"""Sharded storage for a tokenized corpus that supports reads, counts and searches without a separate index.

The documents' token ids form one sequence, in ascending `doc_id` order. Each shard stores a range of whole documents
as a wavelet matrix. A shard is a single-row, zstd-compressed Parquet file, so Spark can commit shards on any file
system, and task retries leave no partial or duplicate shards.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.tasks import WRITE_CONF, map_batches, rebatch, sanitize_text
from tillstream.llm.wavelet import BitPlane, WaveletMatrix
from tillstream.llm.words import lengths_to_offsets
from tillstream.session import settings

SHARD_TOKENS = 2**21
ROWS_PER_BATCH = 8192
# `part` is the writing task's partition id, and `part_offset` is the token count of that partition's earlier shards.
SHARD_SCHEMA = """part int, part_offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_offsets array<bigint>,
    planes array<binary>"""


class Encoder(Protocol):
    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    matrix: WaveletMatrix


def _append_end_id(id_lists: pa.ListArray, end_id: int) -> pa.ListArray:
    lengths = id_lists.value_lengths().to_numpy()
    ids = np.insert(id_lists.flatten().to_numpy(), np.cumsum(lengths), end_id)
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths + 1), ids)


def _token_counts(docs: pa.RecordBatch) -> np.ndarray:
    return docs["ids"].value_lengths().to_numpy()


def write_token_shards(
    docs: DataFrame,
    directory: str,
    encoder: Encoder,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenize `docs` (doc_id, text), append `end_id` to each, and write shards to `directory`, which must not exist.

    A shard ends with the document at which it reaches `shard_tokens`, so documents are never split. Null or empty
    text is encoded as just `end_id`. Null `doc_id` values sort first, ties are ordered by text, and duplicate rows
    are preserved. Other columns are ignored, and empty input produces no shards.
    """
    spark = docs.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.select(["doc_id"]).append_column(
            "ids", _append_end_id(broadcast_encoder.value.encode(batch["text"]), end_id)
        )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
        part_offset = 0
        for shard in rebatch(map(encode_batch, batches), _token_counts, shard_tokens):
            matrix = WaveletMatrix.of(shard["ids"].flatten().to_numpy())
            doc_fields = shard["doc_id"].to_pylist(), lengths_to_offsets(
                _token_counts(shard)
            )
            planes = [plane.packed for plane in matrix.planes]
            yield [
                [value]
                for value in (
                    TaskContext.get().partitionId(),
                    part_offset,
                    matrix.length,
                    *doc_fields,
                    planes,
                )
            ]
            part_offset += matrix.length

    sanitized_docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )
    # The text prefix lets range partitioning split a hot `doc_id` while keeping full texts out of Spark's key sample.
    sorted_docs = sanitized_docs.repartitionByRange(
        "doc_id", F.substring("text", 1, 32)
    ).sortWithinPartitions("doc_id", "text")
    with settings(spark, WRITE_CONF):
        map_batches(sorted_docs, SHARD_SCHEMA, build_shards).write.option(
            "maxRecordsPerFile", 1
        ).parquet(directory)
    return TokenShards.open(spark, directory)


@dataclass(frozen=True)
class TokenShards:
    """A reader for a directory of token shards. Positions are zero-based token offsets across all shards."""

    files: DataFrame
    part_ranges: dict[int, range]

    @classmethod
    def open(cls, spark: SparkSession, directory: str) -> "TokenShards":
        """Open the shards in `directory`. Reads two small columns and collects one total per written partition."""
        files = spark.read.schema(SHARD_SCHEMA).parquet(directory)
        totals = sorted(files.groupBy("part").sum("n_tokens").collect())
        starts = accumulate((total for _, total in totals), initial=0)
        return cls(
            files,
            {
                part: range(start, start + total)
                for (part, total), start in zip(totals, starts)
            },
        )

    def _scan(
        self,
        schema_ddl: str,
        shard_fn: Callable[[_Shard], Iterable[Sequence[Any]]],
        predicate: Column | None = None,
    ) -> DataFrame:
        part_ranges = self.part_ranges

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Sequence[Any]]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                start = (
                    part_ranges[row["part"].as_py()].start + row["part_offset"].as_py()
                )
                matrix = WaveletMatrix(
                    [
                        BitPlane(plane, row["n_tokens"].as_py())
                        for plane in row["planes"].as_py()
                    ]
                )
                yield from shard_fn(
                    _Shard(
                        start,
                        row["doc_ids"].values,
                        row["doc_offsets"].values.to_numpy(),
                        matrix,
                    )
                )

        return map_batches(
            self.files if predicate is None else self.files.filter(predicate),
            schema_ddl,
            scan_partition,
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids` (packed little-endian 32-bit integers)."""

        def read_documents(shard: _Shard) -> Iterator[tuple]:
            ids = shard.matrix.to_array().astype("<u4")
            offsets = shard.doc_offsets
            packed = [document.tobytes() for document in np.split(ids, offsets[1:-1])]
            yield shard.doc_ids, shard.start + offsets[:-1], np.diff(offsets), packed

        return self._scan(
            "doc_id bigint, start bigint, n_tokens bigint, ids binary", read_documents
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the `position` and `token_id` of each token in [start, end). Only overlapping shards are decoded."""

        def read_tokens(shard: _Shard) -> Iterator[tuple]:
            local_start = max(start - shard.start, 0)
            local_end = min(end - shard.start, shard.matrix.length)
            for batch_start in range(local_start, local_end, ROWS_PER_BATCH):
                positions = np.arange(
                    batch_start, min(batch_start + ROWS_PER_BATCH, local_end)
                )
                yield shard.start + positions, shard.matrix.access(positions)

        parts = [
            part
            for part, token_range in self.part_ranges.items()
            if token_range.start < end and start < token_range.stop
        ]
        return self._scan(
            "position bigint, token_id int", read_tokens, F.col("part").isin(parts)
        )

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Return `n_occurrences` for each `token_id`, using two rank queries per bit plane and shard.

        The result is empty if there are no shards.
        """
        distinct_ids = sorted(set(token_ids))
        counts = self._scan(
            "token_id int, n bigint",
            lambda shard: [(distinct_ids, list(map(shard.matrix.count, distinct_ids)))],
        )
        return counts.groupBy("token_id").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the `position`, `doc_id` and in-document `offset` of every occurrence of a token."""

        def find_occurrences(shard: _Shard) -> Iterator[tuple]:
            positions = shard.matrix.occurrences(token_id)
            doc_indices = (
                np.searchsorted(shard.doc_offsets, positions, side="right") - 1
            )
            yield shard.start + positions, shard.doc_ids.take(
                doc_indices
            ), positions - shard.doc_offsets[doc_indices]

        return self._scan(
            "position bigint, doc_id bigint, offset bigint", find_occurrences
        )
