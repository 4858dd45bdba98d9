"""Word shingle sets stored as sorted arrays of 64-bit hashes, with exact bounds on their pairwise overlap."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.words import (
    extend_hash,
    hash_words,
    lengths_to_offsets,
    offsets_to_parent_indices,
    sorted_distinct,
    split_words,
)


def shingle_sets(texts: pa.Array, ngram_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct word n-gram hashes of each text, after ASCII lowercasing.

    A text with at least one word but fewer than `ngram_size` produces a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    for hashes in np.split(
        hash_words(words.distinct)[words.codes], words.offsets[1:-1]
    ):
        length = min(ngram_size, len(hashes))
        shingles = hashes[: len(hashes) - length + 1]
        for shift in range(1, length):
            shingles = extend_hash(shingles, hashes[shift : shift + len(shingles)])
        yield sorted_distinct(shingles)


@dataclass(frozen=True)
class Similarity:
    """A Jaccard threshold: two sets match if their intersection is at least `shared / total` of their union."""

    shared: int
    total: int

    @classmethod
    def at_least(cls, threshold: float) -> "Similarity":
        if not 0 < threshold <= 1:
            raise ValueError(
                f"a Jaccard threshold lies above 0 and at most at 1, unlike {threshold}"
            )
        return cls(*Fraction(threshold).limit_denominator(10**6).as_integer_ratio())

    def most_differences(self, size, other_size):
        """Return the maximum size of the symmetric difference between two matching sets of these sizes."""
        return (
            (size + other_size)
            * (self.total - self.shared)
            // (self.total + self.shared)
        )

    def largest_partner(self, size: int) -> int:
        return size * self.total // self.shared

    def bands(self, size: int) -> Iterator[range]:
        """Yield the size bands in which a set may have matches. A pair is compared in the band of its smaller set."""
        start = 1
        while start <= size:
            band = range(start, self.largest_partner(self.largest_partner(start)) + 1)
            if size <= self.largest_partner(band[-1]):
                yield band
            start = band.stop

    def part_keys(self, shingles: np.ndarray, band: range) -> tuple[np.ndarray, int]:
        """Return a set's blocking keys and a slack count. Any match in this band shares more than `slack` keys.

        Shingles are hash-partitioned into buckets, and each key is the hash of a whole bucket. Each shingle that
        differs between two sets changes at most one bucket. Both sets sort their buckets in the same order, largest
        first, so a short prefix of the keys is enough to find shared buckets (prefix filtering).
        """
        max_band_differences = self.most_differences(
            band[-1], self.largest_partner(band[-1])
        )
        slack = (max_band_differences + 3) // 4
        num_buckets = max_band_differences + 1 + 2 * slack
        bucket_ids = (shingles % np.uint64(num_buckets)).astype(np.int64)
        keys = extend_hash(
            np.arange(num_buckets, dtype=np.uint64), np.uint64(band.start)
        )
        np.add.at(keys, bucket_ids, shingles)
        bucket_order = np.lexsort(
            (keys, -np.bincount(bucket_ids, minlength=num_buckets))
        )
        max_match_size = (
            self.largest_partner(len(shingles)) if len(shingles) in band else band[-1]
        )
        prefix_length = self.most_differences(len(shingles), max_match_size) + 1 + slack
        return keys[bucket_order[:prefix_length]].view(np.int64), slack


class BitmapSignatureSets:
    """Non-empty shingle sets, each with a bitmap signature in which every shingle flips one hashed bit.

    Shared shingles flip the same bits, so the Hamming distance between two bitmaps is at most the size of the sets'
    symmetric difference. The overlap is therefore at most (size_a + size_b - Hamming distance) / 2.
    """

    def __init__(self, sets: pa.ListArray):
        self.sets = sets
        self.sizes = sets.value_lengths().to_numpy().astype(np.int64)
        num_bits = 64 * (int(self.sizes.max()) // 32 + 1)
        bit_indices = (
            offsets_to_parent_indices(lengths_to_offsets(self.sizes)).astype(np.int64)
            * num_bits
            + (sets.flatten().to_numpy() >> 8) % num_bits
        )
        flip_counts = np.zeros(len(sets) * num_bits, np.uint8)
        np.add.at(flip_counts, bit_indices, np.uint8(1))
        self.bitmaps = (
            np.packbits(flip_counts & 1).view(np.uint64).reshape(len(sets), -1)
        )

    def overlap_bounds(self, query: int, candidates: np.ndarray) -> np.ndarray:
        hamming_distances = np.bitwise_count(
            self.bitmaps[candidates] ^ self.bitmaps[query]
        ).sum(axis=1, dtype=np.int64)
        min_sizes = np.minimum(self.sizes[query], self.sizes[candidates])
        return np.minimum(
            min_sizes,
            (self.sizes[query] + self.sizes[candidates] - hamming_distances) // 2,
        )

    def overlaps(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Compute exact intersection sizes by binary search in the sorted shingles of set `query`."""
        query_shingles = self.sets[query].values.to_numpy().view(np.uint64)
        candidate_shingles = (
            self.sets.take(candidates).flatten().to_numpy().view(np.uint64)
        )
        is_shared = (
            query_shingles.take(
                np.searchsorted(query_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )

    def partners(
        self, query: int, candidates: np.ndarray, similarity: Similarity
    ) -> np.ndarray:
        """Return the `candidates` that match `query`. Only those that pass the bitmap filter are verified exactly."""
        for overlap_fn in (self.overlap_bounds, self.overlaps):
            if len(candidates):
                differences = (
                    self.sizes[query]
                    + self.sizes[candidates]
                    - 2 * overlap_fn(query, candidates)
                )
                candidates = candidates[
                    differences
                    <= similarity.most_differences(
                        self.sizes[query], self.sizes[candidates]
                    )
                ]
        return candidates
