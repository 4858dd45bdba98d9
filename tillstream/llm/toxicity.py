"""Toxicity scoring with multiple-instance learning: a sentence-level model trained on document-level labels.

A sentence's score is a logistic function of the word stems it contains. A document is toxic if any of its sentences
is, so the document score is their noisy-OR, 1 - Π(1 - score), which is fitted to the labels. The sentence scores
then locate the toxic spans.

Weights are non-negative, and a sentence with no weighted stem scores exactly 0. Benign text therefore cannot dilute
a toxic sentence or accumulate into a false positive.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.tasks import (
    map_batches,
    store,
    sanitize_text,
    with_computed_columns,
)
from tillstream.llm.words import (
    EncodedWords,
    lengths_to_offsets,
    offsets_to_parent_indices,
    sorted_distinct,
    split_words,
)
from tillstream.operators.relational import union_all, unique_column_name
from tillstream.scratch import temporary_folder

MAX_TRAINING_DOCS = 12_000
MAX_TRAINING_BYTES = 24 * 1024 * 1024

PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
MAX_STEMS = 4096
MIN_G_STATISTIC = 6.0
BIAS = -5.0
# Noisy-OR leak: the probability that a document is labelled toxic when none of its sentences explains the label.
LEAK = 0.01
# Per-stem sparsity penalty and its decay scale: the penalty shrinks by a factor of e per DOUBT of G statistic.
SPARSITY, DOUBT = 8.0, 12.0
STEPS, LEARNING_RATE = 300, 0.2
THRESHOLD = 0.5

SCORE_FIELDS = "score double, toxic_sentences array<struct<start: bigint, end: bigint, score: double>>"


class _Sentences(NamedTuple):
    """A batch of documents split into sentences. Document `i` is `texts[offsets[i]:offsets[i + 1]]` concatenated."""

    texts: pa.Array
    offsets: np.ndarray
    words: EncodedWords

    @classmethod
    def of(cls, texts: pa.Array) -> "_Sentences":
        """Split texts after each newline and after each space that follows `.`, `!` or `?`."""
        content = b"".join(texts.cast(pa.binary()).to_pylist())
        data = np.frombuffer(content, np.uint8)
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        is_sentence_end = data == ord("\n")
        for terminator in b".!?":
            is_sentence_end[1:] |= (data[:-1] == terminator) & (data[1:] == ord(" "))
        byte_offsets = sorted_distinct(
            np.concatenate((np.flatnonzero(is_sentence_end) + 1, text_offsets))
        ).astype(np.int32)
        sentences = pa.StringArray.from_buffers(
            len(byte_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(content)
        )
        return cls(
            sentences,
            np.searchsorted(byte_offsets, text_offsets),
            split_words(sentences),
        )


def _extract_stems(words: pa.Array) -> list[pa.Array]:
    """Return each normalized word with a trailing space, then its `STEM_LENGTHS` prefixes (null if it is too short)."""
    normalized = pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION)
    lengths = pc.utf8_length(normalized).to_numpy()
    prefixes = [
        pc.if_else(lengths >= n, pc.utf8_slice_codeunits(normalized, 0, n), None)
        for n in STEM_LENGTHS
    ]
    return [pc.binary_join_element_wise(normalized, "", " "), *prefixes]


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = sorted_distinct(left.astype(np.int64) << 32 | right)
    return (packed >> 32).astype(np.int32), packed.astype(np.int32)


def _find_stem_occurrences(
    words: EncodedWords, stems: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (sentence index, stem index) pairs for all occurrences of `stems`."""
    word_sentence_ids = words.text_numbers
    matched_sentences = []
    matched_stems = []
    for column in _extract_stems(words.distinct):
        stem_ids = pc.index_in(column, stems).fill_null(-1).to_numpy()[words.codes]
        matched_sentences.append(word_sentence_ids[stem_ids >= 0])
        matched_stems.append(stem_ids[stem_ids >= 0])
    return _distinct_pairs(
        np.concatenate(matched_sentences), np.concatenate(matched_stems)
    )


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Compute -log(1 - score) from each sentence's summed stem weights. Hazards are additive under noisy-OR."""
    return np.logaddexp(0, BIAS + weight_sums) - np.logaddexp(0, BIAS)


def _select_candidate_stems(sentences: _Sentences, is_toxic: np.ndarray) -> pa.Table:
    """Select stems that a G-test finds overrepresented in toxic documents, with an initial weight for each."""
    doc_ids, word_ids = _distinct_pairs(
        offsets_to_parent_indices(sentences.offsets)[sentences.words.text_numbers],
        sentences.words.codes,
    )
    base_rate = (is_toxic[doc_ids].sum() + 0.5) / (len(doc_ids) + 1)
    candidates = []
    for column in map(pc.dictionary_encode, _extract_stems(sentences.words.distinct)):
        codes = column.indices.fill_null(-1).to_numpy()[word_ids]
        stem_doc_ids, stem_ids = _distinct_pairs(doc_ids[codes >= 0], codes[codes >= 0])
        doc_freq = np.bincount(stem_ids, minlength=len(column.dictionary))
        toxic_freq = np.bincount(
            stem_ids[is_toxic[stem_doc_ids]], minlength=len(column.dictionary)
        )
        rate = np.clip(toxic_freq / np.maximum(doc_freq, 1), base_rate, 1 - 1e-9)
        g = (
            2
            * doc_freq
            * (
                rate * np.log(rate / base_rate)
                + (1 - rate) * np.log((1 - rate) / (1 - base_rate))
            )
        )
        log_odds_ratio = np.log(
            (toxic_freq + base_rate)
            / (doc_freq - toxic_freq + 1 - base_rate)
            * (1 - base_rate)
            / base_rate
        )
        candidates.append(
            pa.table(
                {"stem": column.dictionary, "g": g, "guess": log_odds_ratio}
            ).filter(g >= MIN_G_STATISTIC)
        )
    return pa.concat_tables(candidates).sort_by(
        [("g", "descending"), ("stem", "ascending")]
    )[:MAX_STEMS]


def _fit_stem_weights(texts: pa.Array, is_toxic: np.ndarray) -> dict[str, float]:
    """Fit stem weights by maximizing the likelihood of the labels with projected Adam.

    A concave penalty prunes redundant stems. It decays for highly significant stems, because it would otherwise
    shrink clearly toxic terms until a document needed several of them to be classified as toxic.
    """
    sentences = _Sentences.of(texts)
    candidates = _select_candidate_stems(sentences, is_toxic)
    sentence_ids, stem_ids = _find_stem_occurrences(
        sentences.words, candidates["stem"].combine_chunks()
    )
    matched_sentences, sentence_ids = np.unique(sentence_ids, return_inverse=True)
    doc_ids = offsets_to_parent_indices(sentences.offsets)[matched_sentences]

    weights, penalty = candidates["guess"].to_numpy(), SPARSITY * np.exp(
        -candidates["g"].to_numpy() / DOUBT
    )
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        weight_sums = np.bincount(
            sentence_ids, weights[stem_ids], len(matched_sentences)
        )
        hazard = np.bincount(doc_ids, _hazard(weight_sums), len(texts)) - math.log1p(
            -LEAK
        )
        hazard_grad = np.where(is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1)
        weight_sum_grad = hazard_grad[doc_ids] / (1 + np.exp(-BIAS - weight_sums))
        gradient = np.bincount(
            stem_ids, weight_sum_grad[sentence_ids], len(weights)
        ) + penalty / (1 + weights)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = np.maximum(weights - LEARNING_RATE * direction, 0)
    return {
        stem: weight
        for stem, weight in zip(candidates["stem"].to_pylist(), weights.tolist())
        if weight > 0
    }


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for up to `MAX_STEMS` stems. A stem with a trailing space matches a whole word; others match prefixes."""

    weights: dict[str, float]

    def score(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        sentences = _Sentences.of(texts)
        sentence_ids, stem_ids = _find_stem_occurrences(
            sentences.words, pa.array(list(self.weights), pa.string())
        )
        weight_sums = np.bincount(
            sentence_ids,
            np.array(list(self.weights.values()))[stem_ids],
            len(sentences.texts),
        )
        doc_ids = offsets_to_parent_indices(sentences.offsets)
        hazards = _hazard(weight_sums)
        doc_scores = -np.expm1(-np.bincount(doc_ids, hazards, len(texts)))
        sentence_scores = -np.expm1(-hazards)

        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, doc_ids, sentence_scores)
        flagged = np.flatnonzero(
            (doc_scores[doc_ids] >= THRESHOLD)
            & (sentence_scores >= np.minimum(max_scores[doc_ids], THRESHOLD))
        )
        char_offsets = lengths_to_offsets(pc.utf8_length(sentences.texts).to_numpy())
        doc_starts = char_offsets[sentences.offsets[doc_ids[flagged]]]
        span_fields = [
            char_offsets[flagged] - doc_starts,
            char_offsets[flagged + 1] - doc_starts,
            sentence_scores[flagged],
        ]
        spans = pa.StructArray.from_arrays(span_fields, ["start", "end", "score"])
        return doc_scores, pa.ListArray.from_arrays(
            np.searchsorted(flagged, sentences.offsets), spans
        )


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int, scratch_dir: str
) -> DataFrame:
    """Sample whole documents in `doc_id` hash order, capping each class at half of `max_docs` and `max_bytes`."""
    labels = (
        labels.filter(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic") != 0).alias("toxic"))
    )
    sizes = docs.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes")
    )
    labelled = store(
        sizes.join(labels, "doc_id").filter(F.col("bytes") <= max_bytes / 2),
        "labelled",
        scratch_dir,
    )

    sort_keys = F.xxhash64("doc_id"), "doc_id"
    candidates = union_all(
        labelled.filter(F.col("toxic") == y).orderBy(*sort_keys).limit(max_docs // 2)
        for y in (False, True)
    )
    class_window = Window.partitionBy("toxic").orderBy(*sort_keys)
    within_budget = (F.sum("rows").over(class_window) <= max_docs / 2) & (
        F.sum("bytes").over(class_window) <= max_bytes / 2
    )
    sampled_labels = (
        candidates.withColumn("fits", within_budget)
        .filter("fits")
        .select("doc_id", "toxic")
    )
    return docs.join(F.broadcast(sampled_labels), "doc_id")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Train a model on `docs` (doc_id, text) and `labels` (doc_id, toxic), ignoring all other columns.

    A single task fits the model on a deterministic sample of at most `max_docs` whole documents and `max_bytes` of
    text, with each class capped at half. Null ids and null labels are skipped, and conflicting labels resolve to
    toxic. If either class is missing, as with empty input, the model scores every text 0.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        if batch_list := list(batches):
            sample = pa.concat_batches(batch_list)
            weights = _fit_stem_weights(
                sample["text"], sample["toxic"].to_numpy(zero_copy_only=False)
            )
            yield list(weights), list(weights.values())

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    with temporary_folder(docs.sparkSession, "toxicity") as scratch_dir:
        sample = _sample_training_docs(texts, labels, max_docs, max_bytes, scratch_dir)
        single_partition = sample.repartition(1).sortWithinPartitions("doc_id", "text")
        return ToxicityModel(
            dict(
                map_batches(
                    single_partition, "stem string, weight double", fit_partition
                ).collect()
            )
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score` (0 to 1) and `toxic_sentences`, computed from `text` alone in a single scan.

    For a document scoring at least `THRESHOLD`, `toxic_sentences` lists the sentences that also reach it or, if none
    do, those tied for the highest score. Each has a `start` and an exclusive `end` in code points, and its own
    `score`. Null or empty text scores 0, and long text is not truncated. Duplicate rows get identical scores, and
    empty input gives empty output.
    """
    return with_computed_columns(docs, SCORE_FIELDS, model.score, sanitize_text())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, with their columns unchanged."""
    score_col = unique_column_name(docs, "score")
    scored = with_computed_columns(
        docs,
        f"{score_col} double",
        lambda texts: model.score(texts)[:1],
        sanitize_text(),
    )
    return scored.filter(F.col(score_col) < threshold).drop(score_col)
