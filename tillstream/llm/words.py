"""Flat, dictionary-encoded word arrays for a batch of texts, so each distinct word is processed only once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text `i` consists of `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the source text for each entry of `codes`."""
        return offsets_to_parent_indices(self.offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to Arrow-style offsets: the start of each list, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Much faster than the hash-based `np.unique` on large integer arrays."""
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D) and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Drop the empty strings produced by leading or trailing whitespace.
    is_word = pc.binary_length(words).to_numpy() > 0
    if not is_word.all():
        words = words.filter(is_word)
        offsets = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def extend_hash(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Mix one more element into each 64-bit sequence hash, using the SplitMix64 constants."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15) + next_values
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
