"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models are trained: a target model on the in-domain documents and a background model on all documents.
They use the same order and smoothing, and share the full corpus vocabulary. A document's score is its mean per-token
loss under the target model minus that under the background model, so lower scores are closer to the target.

Both models stay distributed, and no n-grams are pruned:

1. The corpus is tokenized once and materialized in blocks of a few megabytes.
2. Each block counts its n-grams locally and shuffles the counts to buckets partitioned by hash range.
3. Each bucket sums the partial counts and responds to every block with the global counts of its n-grams.
4. Each block scores its documents from the responses.

An n-gram is shuffled once per block regardless of its frequency. The number of buckets scales with the corpus.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.tasks import map_batches, rebatch, store, sanitize_text
from tillstream.llm.words import (
    extend_hash,
    hash_words,
    offsets_to_parent_indices,
    split_words,
)

NGRAM_ORDER = 2
# Interpolation weight each order gives to the next lower one, ending with the uniform distribution.
BACKOFF = 0.5
BLOCK_BYTES = 6 * 1024 * 1024
TOKENS_PER_BUCKET = 1_000_000
END_OF_TEXT = np.uint64(1)
# Runs of punctuation and symbols are separate tokens because they signal low-quality text better than words do.
SYMBOLS_PATTERN = r"[\p{P}\p{S}]+"

BLOCK_SCHEMA = "doc_ids array<bigint>, in_target array<boolean>, offsets array<bigint>, words array<bigint>, codes binary"
REQUEST_SCHEMA = "bucket bigint, block bigint, keys binary, counts binary"
RESPONSE_SCHEMA = "bucket bigint, block bigint, counts binary"
SCORES_SCHEMA = "doc_id bigint, in_target boolean, n_tokens bigint, target_entropy double, background_entropy double"


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit integers, so that their leading zeros compress well."""
    return zstandard.compress(
        values.ravel().view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _unpack(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(np.int64)
        .ravel()
    )


class _Block(NamedTuple):
    """Tokenized documents. Document `i` is `tokens[offsets[i]:offsets[i + 1]]`: word hashes plus an end token."""

    doc_ids: pa.Array
    in_target: np.ndarray
    offsets: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, row: pa.StructScalar) -> "_Block":
        in_target, offsets, words = (
            row[name].values.to_numpy(zero_copy_only=False)
            for name in ("in_target", "offsets", "words")
        )
        return cls(
            row["doc_ids"].values,
            in_target,
            offsets,
            words.view(np.uint64)[_unpack(row["codes"].as_py())],
        )

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag `values` by one token within each document, using `fill_value` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and, per length and token, the index of the n-gram ending there."""
        hashes = [self.tokens]
        for length in range(2, order + 1):
            hashes.append(extend_hash(self.previous(hashes[-1], length), self.tokens))
        keys, indices = np.unique(np.concatenate(hashes) >> 1, return_inverse=True)
        return keys.view(np.int64), indices.astype(np.int32).reshape(order, -1)


class _Totals(NamedTuple):
    """Document and token counts of one model's training data."""

    docs: int
    tokens: int


def _to_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[list[list]]:
    for docs in rebatch(
        batches,
        lambda batch: pc.binary_length(batch["text"]).to_numpy() + 8,
        block_bytes,
    ):
        words = split_words(
            pc.replace_substring_regex(
                pc.utf8_lower(docs["text"]), SYMBOLS_PATTERN, r" \0 "
            )
        )
        hashes = np.append(hash_words(words.distinct), END_OF_TEXT).view(np.int64)
        codes = np.insert(
            words.codes.astype(np.int64), words.offsets[1:], len(words.distinct)
        )
        offsets = words.offsets + np.arange(len(words.offsets))
        row = (
            docs["doc_id"].to_pylist(),
            docs["in_target"].to_pylist(),
            offsets,
            hashes,
            _pack(codes),
        )
        yield [[value] for value in row]


def _to_requests(
    batches: Iterator[pa.RecordBatch], order: int, num_buckets: int
) -> Iterator[tuple]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        block = _Block.of(row)
        keys, ngram_ids = block.ngrams(order)
        target_ngram_ids = ngram_ids[
            :, block.in_target[offsets_to_parent_indices(block.offsets)]
        ]
        counts = np.column_stack(
            [
                np.bincount(ids.ravel(), minlength=len(keys))
                for ids in (target_ngram_ids, ngram_ids)
            ]
        )
        bucket_ids, starts = np.unique(
            (keys >> 1) // (2**62 // num_buckets + 1), return_index=True
        )
        runs = [slice(start, end) for start, end in pairwise([*starts, len(keys)])]
        key_deltas = [_pack(np.diff(keys[run], prepend=0)) for run in runs]
        yield bucket_ids, [row["block"].as_py()] * len(runs), key_deltas, [
            _pack(counts[run]) for run in runs
        ]


def _resolve_count_requests(requests: pa.Table) -> pa.Table:
    block_keys = [
        np.cumsum(_unpack(key_deltas)) for key_deltas in requests["keys"].to_pylist()
    ]
    counts = np.concatenate(
        [_unpack(packed) for packed in requests["counts"].to_pylist()]
    ).reshape(-1, 2)
    indices = np.unique(np.concatenate(block_keys), return_inverse=True)[1]
    totals = np.column_stack(
        [np.bincount(indices, column) for column in counts.T]
    ).astype(np.int64)
    responses = np.split(
        totals.take(indices, axis=0),
        np.cumsum([len(keys) for keys in block_keys[:-1]], dtype=np.int64),
    )
    return requests.select(["bucket", "block"]).append_column(
        "counts", pa.array(map(_pack, responses))
    )


def _compute_entropies(
    block: _Block,
    counts: np.ndarray,
    in_doc_counts: np.ndarray,
    is_member: np.ndarray,
    totals: _Totals,
    vocab_size: int,
) -> np.ndarray:
    """Return each document's leave-one-out cross-entropy, in bits per token, under a Jelinek-Mercer model."""
    doc_indices = offsets_to_parent_indices(block.offsets)
    lengths = np.diff(block.offsets)
    context_counts = (totals.tokens - lengths * is_member)[doc_indices]
    probs = np.full(len(doc_indices), 1 / vocab_size)
    for freqs in counts - in_doc_counts * is_member[doc_indices]:
        probs = np.where(
            context_counts > 0,
            (1 - BACKOFF) * freqs / np.maximum(context_counts, 1) + BACKOFF * probs,
            probs,
        )
        context_counts = block.previous(freqs, totals.docs - is_member.astype(np.int64))
    return np.bincount(doc_indices, -np.log2(probs)) / lengths


def _score(
    blocks: pa.Table,
    responses: pa.Table,
    order: int,
    totals: list[_Totals],
    vocab_size: int,
) -> pa.Table:
    block = _Block.of(blocks.to_struct_array()[0])
    ngram_ids = block.ngrams(order)[1]
    in_doc_counts = []
    for ids in ngram_ids:
        doc_ngram_keys = (
            offsets_to_parent_indices(block.offsets).astype(np.int64) << 32 | ids
        )
        _, indices, key_counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        in_doc_counts.append(key_counts[indices])
    # Buckets cover ascending hash ranges, so their responses line up with the block's sorted n-grams.
    counts = np.concatenate(
        [
            _unpack(packed)
            for packed in responses.sort_by("bucket")["counts"].to_pylist()
        ]
    )
    member_masks = block.in_target, np.ones_like(block.in_target)
    entropies = [
        _compute_entropies(
            block,
            column[ngram_ids],
            np.array(in_doc_counts),
            is_member,
            model_totals,
            vocab_size,
        )
        for column, is_member, model_totals in zip(
            counts.reshape(-1, 2).T, member_masks, totals
        )
    ]
    doc_columns = {
        "doc_id": block.doc_ids,
        "in_target": block.in_target,
        "n_tokens": np.diff(block.offsets),
    }
    return pa.table(
        doc_columns | dict(zip(("target_entropy", "background_entropy"), entropies))
    )


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    order: int = NGRAM_ORDER,
    block_bytes: int = BLOCK_BYTES,
    tokens_per_bucket: int = TOKENS_PER_BUCKET,
) -> DataFrame:
    """Score each row of `docs` (doc_id, text) against the rows where `in_target` is true.

    Returns `doc_id`, `in_target`, `n_tokens`, `target_entropy`, `background_entropy` and their difference `score`,
    in bits per token. Scoring is leave-one-out, so target membership does not bias a document's score; its
    duplicates still count. Tokens are lowercased words, runs of symbols and one end token; null or empty text has
    only the end token. A null `in_target` is treated as false, and a model with no training data is uniform.
    Text is never truncated, even if it exceeds the block size. Null ids are passed through, other columns are
    ignored, and empty input produces empty output.

    `block_bytes` and `tokens_per_bucket` bound per-task memory and do not affect scores. For a large corpus, raise
    both as far as executor memory allows, so that each block-to-bucket request still batches many n-grams.
    """
    if order < 1:
        raise ValueError("the order of an n-gram model is at least 1")
    target_flag = F.coalesce(in_target, F.lit(False)).alias("in_target")
    df = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitize_text().alias("text"),
        target_flag,
    )
    blocks = map_batches(
        df, BLOCK_SCHEMA, lambda batches: _to_blocks(batches, block_bytes)
    )
    # Block ids and contents depend on the partitioning, so materialize them before they are referenced.
    blocks = store(
        blocks.withColumn("block", F.monotonically_increasing_id()), "word-blocks"
    )

    lengths = blocks.select("offsets", F.posexplode("in_target")).select(
        F.col("col").alias("in_target"),
        F.expr("offsets[pos + 1] - offsets[pos]").alias("tokens"),
    )
    rollup_rows = (
        lengths.rollup("in_target").agg(F.count("*"), F.sum("tokens")).collect()
    )
    totals_by_group = {
        group: _Totals(num_docs, num_tokens)
        for group, num_docs, num_tokens in rollup_rows
    }
    totals = [totals_by_group.get(group, _Totals(0, 0)) for group in (True, None)]
    vocab_size = store(
        blocks.select(F.explode("words")).distinct().groupBy().count(), "vocabulary"
    ).first()[0]
    num_buckets = max(math.ceil(totals[1].tokens / tokens_per_bucket), 1)

    requests = map_batches(
        blocks,
        REQUEST_SCHEMA,
        lambda batches: _to_requests(batches, order, num_buckets),
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _resolve_count_requests, RESPONSE_SCHEMA
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    scores = cogrouped.applyInArrow(
        lambda block, counts: _score(block, counts, order, totals, vocab_size),
        SCORES_SCHEMA,
    )
    return scores.withColumn(
        "score", F.col("target_entropy") - F.col("background_entropy")
    )
