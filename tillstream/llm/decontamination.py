"""Benchmark contamination detection using word-level multi-pattern matching (Wu and Manber, 1994).

Spark splits benchmark items into sliding windows of words. The windows are broadcast, and each task scans its
documents, using a shift table keyed by the last few words to skip positions where no window can end.
When the shift is zero, the hash of those words selects a bucket of candidate windows to compare word by word.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

import math
import string
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.tasks import store, sanitize_text, with_computed_columns
from tillstream.operators.relational import (
    union_all,
    unique_column_name,
    with_column_evaluated_once,
)
from tillstream.operators.skew import HotKeys
from tillstream.scratch import temporary_folder

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Equivalent of WORD_PATTERN as a `bytes.translate` table, which maps every separator to a space.
WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 8 * 1024 * 1024
MATCH_FIELDS = "n_words bigint, hit_words array<int>, item_ids array<string>"

Phrase = tuple[bytes, ...]


class WuManber:
    """Multi-pattern phrase matcher. The shortest phrase bounds the maximum shift."""

    def __init__(self, phrases: Collection[Phrase]):
        self.span = min(map(len, phrases))
        self.block = min(3, (self.span + 1) // 2)
        self.longest_shift = self.span - self.block + 1
        self.shifts: dict[int, int] = {}
        self.buckets: dict[tuple[int, bytes], list[Phrase]] = {}
        for phrase in phrases:
            for end in range(self.block, self.span + 1):
                key = hash(phrase[end - self.block : end])
                self.shifts[key] = min(
                    self.shifts.get(key, self.longest_shift), self.span - end
                )
            # Include the first word in the key to split up buckets with a common suffix.
            suffix_hash = hash(phrase[self.span - self.block : self.span])
            self.buckets.setdefault((suffix_hash, phrase[0]), []).append(phrase)

    def occurrences(self, words: Phrase) -> Iterator[tuple[int, Phrase]]:
        """Yield (start word index, phrase) for every match, including overlapping matches."""
        end = self.span
        while end <= len(words):
            suffix_hash = hash(words[end - self.block : end])
            shift = self.shifts.get(suffix_hash, self.longest_shift)
            if shift == 0:
                start = end - self.span
                for phrase in self.buckets.get((suffix_hash, words[start]), ()):
                    if words[start : start + len(phrase)] == phrase:
                        yield start, phrase
            end += shift or 1


@dataclass(frozen=True)
class _Windows:
    """Index of (window, item_id) rows. Lookup tables are built per worker because `hash` differs between processes."""

    rows: list[tuple[str, str | None]]

    @cached_property
    def _items(self) -> dict[Phrase, list[str | None]]:
        items_by_phrase = defaultdict(list)
        for window, item_id in self.rows:
            items_by_phrase[tuple(window.encode().split())].append(item_id)
        return items_by_phrase

    @cached_property
    def _searches(self) -> list[WuManber]:
        """One matcher per power-of-two length range, so that a few short items do not limit every shift."""
        by_length = defaultdict(list)
        for phrase in self._items:
            by_length[len(phrase).bit_length()].append(phrase)
        return [WuManber(phrases) for phrases in by_length.values()]

    def match(self, text: bytes) -> tuple[int, list[int], list[str]]:
        words = tuple(text.translate(WORD_BYTES).split())
        positions, matches = set(), set()
        for matcher in self._searches:
            for start, phrase in matcher.occurrences(words):
                positions.update(range(start, start + len(phrase)))
                matches.add(phrase)
        return (
            len(words),
            sorted(positions),
            sorted(
                {item for phrase in matches for item in self._items[phrase]} - {None}
            ),
        )


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return distinct (window, item_id) rows. Items shorter than a window yield one, or none if they have no words."""
    lowered = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    items = with_column_evaluated_once(
        benchmark, "words", F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window_words), " ")
    )
    item_id = F.col("item_id").cast("string").alias("item_id")
    return (
        items.filter(F.size("words") > 0)
        .select(F.explode(windows).alias("window"), item_id)
        .distinct()
    )


def _match_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    windows_bc = docs.sparkSession.sparkContext.broadcast(
        _Windows([tuple(row) for row in windows.collect()])
    )

    def match_batch(texts: pa.Array) -> Iterator[tuple]:
        return zip(*map(windows_bc.value.match, texts.to_pylist()))

    return with_computed_columns(
        docs, MATCH_FIELDS, match_batch, sanitize_text().cast("binary")
    )


def _match_remaining_blocks(
    matched: DataFrame, texts: DataFrame, blocks: list[DataFrame], folder: str
) -> DataFrame:
    """Match `texts` against each remaining block of windows in turn, and merge the hits into `matched`."""
    join_key = unique_column_name(matched, "text_digest")
    hits_col = unique_column_name(matched, "more")
    digest = F.sha2(sanitize_text(), 256)
    array_cols = ("hit_words", "item_ids")

    def match_block(index: int, block: DataFrame) -> DataFrame:
        hits = _match_windows(texts, block).filter(F.size("hit_words") > 0)
        return store(
            hits.select(digest.alias(join_key), *array_cols).distinct(),
            f"hits-{index}",
            folder,
        )

    def merge_hits(name: str) -> Column:
        return F.coalesce(
            F.array_sort(F.array_union(name, F.col(hits_col)[name])), name
        )

    # Hits are deduplicated, so each distinct text contributes at most one row per block.
    collected_hits = F.struct(
        *(F.flatten(F.collect_list(name)).alias(name) for name in array_cols)
    )
    hits = union_all(match_block(index, block) for index, block in enumerate(blocks))
    hits = store(
        hits.groupBy(join_key).agg(collected_hits.alias(hits_col)), "benchmark-hits"
    )
    joined = HotKeys.of(texts.select(digest.alias(join_key)), join_key).join(
        matched.withColumn(join_key, digest), hits, "left"
    )
    return joined.withColumns({name: merge_hits(name) for name in array_cols}).drop(
        join_key, hits_col
    )


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add or overwrite columns describing each document's overlap with `benchmark` (item_id, text).

    - `n_words`: the word count of the full, untruncated text; 0 if it is null or empty.
    - `hit_words`: the sorted, zero-based positions of words covered by any matching window.
    - `item_ids`: the distinct ids of items with a matching window, sorted as strings. Items with a null id
      contribute to `hit_words` but are not listed.

    Overlapping and identical windows all count. Duplicate documents get identical results, empty input produces empty
    output, and an empty benchmark matches nothing. Documents are scanned once without a shuffle. If the windows exceed
    `max_broadcast_bytes`, they are split into blocks of about that size, and each extra block costs another scan.
    """
    with temporary_folder(docs.sparkSession, "benchmark") as folder:
        windows = store(benchmark_windows(benchmark, window_words), "windows", folder)
        total_bytes = windows.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "window", "item_id")))
        ).first()[0]
        num_blocks = math.ceil((total_bytes or 1) / max_broadcast_bytes)
        block_id = F.pmod(F.xxhash64("window", "item_id"), F.lit(num_blocks))
        first, *remaining = (
            windows.filter(block_id == index) for index in range(num_blocks)
        )
        matched = _match_windows(docs, first)
        return (
            _match_remaining_blocks(matched, docs.select("text"), remaining, folder)
            if remaining
            else matched
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents whose text contains a benchmark window, and return the remaining rows unchanged."""
    matched = find_benchmark_passages(
        docs.select("text", F.struct("*").alias("row")), benchmark, window_words
    )
    return matched.filter(F.size("hit_words") == 0).select("row.*")
