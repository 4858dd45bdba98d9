"""Byte-level BPE encoding and decoding that reads `tokenizers` vocabulary files and matches that library's output.

Merging uses a contiguous rank array: one list holds a word's token boundaries and another the merge ranks of
adjacent pairs. Each step finds the lowest rank, removes that boundary and updates the two neighbouring ranks.
Both jobs are map-only. The vocabulary is broadcast, and each Python worker keeps an LRU cache of encoded words.
"""

import heapq
import json
import sys
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tillstream.llm.tasks import sanitize_text, with_computed_columns
from tillstream.llm.words import lengths_to_offsets

# Pre-tokenization pattern used by byte-level vocabularies to split text into words.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that map to themselves in vocabulary files. The rest map to U+0100, U+0101 and so on.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Every code point before U+0378 has long been assigned.
POSSIBLY_NEW_CHAR_PATTERN = regex.compile(r"[^\x00-ͷ]")

NO_MERGE = sys.maxsize
SHORT_WORD_BYTES = 128
WORD_CACHE_SIZE = 250_000


def _pre_tokenize(text: str) -> list[str]:
    if any(
        unicodedata.category(character) == "Cn"
        for character in set(POSSIBLY_NEW_CHAR_PATTERN.findall(text))
    ):
        # Whether a recently assigned character is a letter depends on the Unicode version of the regex engine.
        return [
            text[start:end]
            for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(
                text
            )
        ]
    return WORD_PATTERN.findall(text)


@dataclass(frozen=True)
class BytePairCodec:
    ids: dict[bytes, int]
    ranks: dict[tuple[bytes, bytes], int]
    special_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> "BytePairCodec":
        """Load a tokenizer JSON file. Raise ValueError if it requires features beyond plain byte-level BPE."""
        spec = json.loads(Path(path).read_bytes())
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported_options = [
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if (
            model.get("type") != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported_options)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        remapped_bytes = sorted(set(range(256)) - set(VISIBLE_BYTES))
        byte_decoder = dict(enumerate(remapped_bytes, start=0x100))
        token_bytes = {
            token: token.translate(byte_decoder).encode("latin-1")
            for token in model["vocab"]
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            ids={
                token_bytes[token]: token_id
                for token, token_id in model["vocab"].items()
            },
            ranks={
                (token_bytes[left], token_bytes[right]): rank
                for rank, (left, right) in enumerate(merges)
            },
            special_ids={token["content"]: token["id"] for token in added_tokens},
        )

    def merge_by_scanning(self, word: bytes) -> list[int]:
        """Return a word's token boundaries. On rank ties, the leftmost pair is merged first."""
        get_rank = self.ranks.get
        bounds = list(range(len(word) + 1))
        ranks = [
            get_rank((word[i : i + 1], word[i + 1 : i + 2]), NO_MERGE)
            for i in range(len(word) - 1)
        ]
        while ranks and (min_rank := min(ranks)) != NO_MERGE:
            i = ranks.index(min_rank)
            del bounds[i + 1], ranks[i]
            merged = word[bounds[i] : bounds[i + 1]]
            if i > 0:
                ranks[i - 1] = get_rank(
                    (word[bounds[i - 1] : bounds[i]], merged), NO_MERGE
                )
            if i < len(ranks):
                ranks[i] = get_rank(
                    (merged, word[bounds[i + 1] : bounds[i + 2]]), NO_MERGE
                )
        return bounds

    def merge_by_heap(self, word: bytes) -> list[int]:
        """Return the same boundaries as `merge_by_scanning`, using a heap to avoid quadratic time on long words."""
        ends = array("q", range(1, len(word) + 2))
        prev_starts = array("q", range(-1, len(word)))
        heap: list[tuple[int, int, int, int]] = []

        def push_pair(start: int) -> None:
            if start >= 0 and (middle := ends[start]) < len(word):
                rank = self.ranks.get((word[start:middle], word[middle : ends[middle]]))
                if rank is not None:
                    heapq.heappush(heap, (rank, start, middle, ends[middle]))

        for start in range(len(word)):
            push_pair(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_pair(prev_starts[start])
                push_pair(start)
        return [start for start, end in enumerate(ends) if end]

    def _encode_word(self, word: str) -> bytes:
        data = word.encode()
        bounds = (
            self.merge_by_scanning(data)
            if len(data) <= SHORT_WORD_BYTES
            else self.merge_by_heap(data)
        )
        return array(
            "i", [self.ids[data[start:end]] for start, end in pairwise(bounds)]
        ).tobytes()

    @cached_property
    def _recall_word(self) -> Callable[[str], bytes]:
        return lru_cache(WORD_CACHE_SIZE)(self._encode_word)

    @cached_property
    def _special_token(self) -> regex.Pattern:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def _encode_text(self, text: str) -> bytes:
        encode_cached = self._recall_word
        encode = self._encode_word
        packed = []
        for part in self._special_token.split(text):
            if part in self.special_ids:
                packed.append(array("i", [self.special_ids[part]]).tobytes())
            else:
                packed += [
                    (
                        encode_cached(word)
                        if len(word) <= SHORT_WORD_BYTES
                        else encode(word)
                    )
                    for word in _pre_tokenize(part)
                ]
        return b"".join(packed)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        packed = [self._encode_text(text) for text in texts.to_pylist()]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(encoded) // ids.itemsize for encoded in packed]),
            ids,
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing empty entry used for unknown ids."""
        id_to_token = {token_id: token for token, token_id in self.ids.items()}
        id_to_token |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        return pa.array(
            [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 2)]
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        token_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()), tokens
        )
        return [
            data.decode(errors="replace")
            for data in pc.binary_join(token_lists, b"").to_pylist()
        ]


def encode(docs: DataFrame, codec: BytePairCodec, verify: bool = False) -> DataFrame:
    """Add or overwrite `ids` with the token ids of `text`, without truncation. Null or empty text has no tokens.

    Special tokens are not inserted, but any that appear in the text map to their ids. On rank ties, the leftmost
    pair is merged first. Duplicate rows get identical ids, and empty input produces empty output.
    With `verify`, also add or overwrite `round_trips`: whether decoding the ids in the same pass restores the text.
    """
    codec_bc = docs.sparkSession.sparkContext.broadcast(
        BytePairCodec(codec.ids, codec.ranks, codec.special_ids)
    )

    def encode_batch(texts: pa.Array) -> Iterator[pa.Array]:
        yield (ids := codec_bc.value.encode(texts))
        if verify:
            yield pc.equal(pa.array(codec_bc.value.decode(ids)), texts)

    return with_computed_columns(
        docs,
        "ids array<int>" + ", round_trips boolean" * verify,
        encode_batch,
        sanitize_text(),
    )


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add or overwrite `decoded` with the text decoded from `ids`. A null array decodes to an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    codec_bc = df.sparkSession.sparkContext.broadcast(
        BytePairCodec(codec.ids, {}, codec.special_ids)
    )
    return with_computed_columns(
        df, "decoded string", lambda ids: [codec_bc.value.decode(ids)], F.col("ids")
    )
