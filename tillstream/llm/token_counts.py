"""Token counting for a unigram tokenizer, without materializing the tokens.

A unigram tokenizer picks the most likely segmentation of each pre-token into pieces. The best score of a prefix
does not depend on what follows, so the distinct pre-tokens of each batch are inserted into a trie, with one Viterbi
forward score per node and a token count at each terminal node. Words with a common prefix share that work, and a
repeated word costs one lookup. The job is a scan; only totals are shuffled.
"""

import math
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillstream.llm.tasks import sanitize_text, with_computed_columns
from tillstream.llm.words import lengths_to_offsets, offsets_to_parent_indices

# In normalized text "▁" represents a space. A pre-token is a word with its leading spaces, or a newline.
PRE_TOKEN_PATTERN = re.compile(r"▁*[^▁\n]+|▁+|\n")
# SentencePiece's log-probability penalty for an unknown character, relative to the rarest piece.
UNKNOWN_PENALTY = 10.0
CODE_POINT_BITS = 21


def piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Return the log probability of each piece, excluding control, unknown, unused and byte pieces.

    A unigram model stores these directly. A BPE model stores integer ranks instead, which are converted to
    probabilities using Zipf's law, so its counts are those of a unigram tokenizer with the same vocabulary.
    """
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    normal_ids = (
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    )
    raw_scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }
    if not all(score.is_integer() for score in raw_scores.values()):
        return raw_scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(raw_scores) + 1))
    ranked_pieces = sorted(raw_scores, key=raw_scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, start=1)
    }


class PrefixTrie:
    """An array-backed trie of distinct, non-empty words. Nodes are numbered in level order, with the root at 0.

    Node `n` appends `characters[n]` to the prefix at `parents[n]`, word `w` ends at `terminals[w]`, and `levels`
    holds the first node index at each depth.
    """

    def __init__(self, words: pa.Array):
        order = pc.sort_indices(words).to_numpy()
        words = words.take(order)
        lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(
            "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<i4"
        )
        offsets = lengths_to_offsets(lengths)
        positions = np.arange(len(code_points))
        word_indices = offsets_to_parent_indices(offsets)
        depths = positions - offsets[word_indices]
        previous_length = np.append(0, lengths)[word_indices]

        # In sorted order, a word only needs new nodes from its first mismatch with the previous word onward.
        cumulative_mismatches = lengths_to_offsets(
            (depths >= previous_length)
            | (code_points != code_points[positions - previous_length])
        )
        is_new = (
            cumulative_mismatches[1:] > cumulative_mismatches[offsets[word_indices]]
        )
        keys = depths << 32 | positions
        node_keys = np.sort(keys[is_new])
        self.characters = np.append(0, code_points[node_keys & 0xFFFFFFFF])
        # A node's parent is the most recently inserted node one level up.
        self.parents = np.append(0, np.searchsorted(node_keys, node_keys - (1 << 32)))
        self.levels = 1 + lengths_to_offsets(np.bincount(node_keys >> 32))
        self.terminals = np.empty(len(words), np.int64)
        self.terminals[order] = 1 + np.searchsorted(node_keys, keys[offsets[1:] - 1])


class UnigramCounter:
    """A unigram token counter, backed by an automaton that scans a word backwards to match pieces to its suffixes."""

    def __init__(self, pieces: dict[str, float], byte_fallback: bool):
        suffixes = sorted(
            {"", *(piece[start:] for piece in pieces for start in range(len(piece)))}
        )
        state_by_suffix = {suffix: state for state, suffix in enumerate(suffixes)}
        transitions = sorted(
            (state_by_suffix[s[1:]] << CODE_POINT_BITS | ord(s[0]), state_by_suffix[s])
            for s in suffixes[1:]
        )
        self._steps, self._targets = map(np.array, zip(*transitions))
        self._scores = np.array([pieces.get(suffix, -np.inf) for suffix in suffixes])
        self._unknown_score = min(pieces.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback

    def _last_pieces(self, trie: PrefixTrie) -> list[np.ndarray]:
        """Return the segmentation lattice edges as arrays of end nodes, start nodes and scores, sorted by end node.

        Each score is a complex number: the log probability minus `1j` per token. NumPy orders complex numbers by real
        part first, so the maximum is the most likely segmentation, with ties going to the one with the fewest tokens.
        """
        nodes = np.arange(1, len(trie.parents))
        fallback_counts = 1 + self._byte_fallback * np.searchsorted(
            [0x80, 0x800, 0x10000], trie.characters[1:], side="right"
        )
        edges = [(nodes, trie.parents[1:], self._unknown_score - 1j * fallback_counts)]
        start_nodes, states = nodes, np.zeros_like(nodes)
        while len(nodes):
            lookup_keys = states << CODE_POINT_BITS | trie.characters[start_nodes]
            transitions = np.minimum(
                np.searchsorted(self._steps, lookup_keys), len(self._steps) - 1
            )
            active = np.flatnonzero(
                (self._steps[transitions] == lookup_keys) & (start_nodes > 0)
            )
            nodes = nodes[active]
            start_nodes = trie.parents[start_nodes[active]]
            states = self._targets[transitions[active]]
            matched = np.flatnonzero(self._scores[states] > -np.inf)
            edges.append(
                (
                    nodes[matched],
                    start_nodes[matched],
                    self._scores[states[matched]] - 1j,
                )
            )
        columns = [np.concatenate(column) for column in zip(*edges)]
        order = np.argsort(columns[0], kind="stable")
        return [column[order] for column in columns]

    def count(self, words: pa.Array) -> np.ndarray:
        """Count the tokens in the best segmentation of each word. The words must be distinct and non-empty."""
        trie = PrefixTrie(words)
        end_nodes, start_nodes, edge_scores = self._last_pieces(trie)
        edge_offsets = lengths_to_offsets(np.bincount(end_nodes))
        forward_scores = np.zeros(len(trie.parents), complex)
        for start, end in pairwise(trie.levels):
            level_edges = slice(edge_offsets[start], edge_offsets[end])
            path_scores = (
                forward_scores[start_nodes[level_edges]] + edge_scores[level_edges]
            )
            forward_scores[start:end] = np.maximum.reduceat(
                path_scores, edge_offsets[start:end] - level_edges.start
            )
        return -forward_scores.imag[trie.terminals].astype(np.int64)


@dataclass(frozen=True)
class _Model:
    """A serialized SentencePiece model, deserialized once per worker."""

    serialized: bytes

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized)

    @cached_property
    def _counter(self) -> UnigramCounter:
        has_byte_pieces = any(map(self._processor.is_byte, range(len(self._processor))))
        return UnigramCounter(piece_scores(self._processor), has_byte_pieces)

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pre_token_lists = [
            PRE_TOKEN_PATTERN.findall(self._processor.normalize(text))
            for text in texts.to_pylist()
        ]
        pre_tokens = pa.array(pre_token_lists, pa.list_(pa.string()))
        encoded = pre_tokens.values.dictionary_encode()
        offsets = pre_tokens.offsets.to_numpy()
        cumulative_counts = lengths_to_offsets(
            self._counter.count(encoded.dictionary)[encoded.indices]
        )
        return np.diff(offsets), np.diff(cumulative_counts[offsets])


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add or replace `n_pre_tokens` and `n_tokens`, using the vocabulary of a SentencePiece model file.

    Both are 0 for null or empty text. An unknown character counts as one token per UTF-8 byte if the model has byte
    pieces, and as one token otherwise. Ties between equally likely segmentations go to the shortest. Duplicate rows
    get identical counts, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        _Model(Path(model_path).read_bytes())
    )
    schema_ddl = "n_pre_tokens bigint, n_tokens bigint"
    return with_computed_columns(
        docs,
        schema_ddl,
        lambda texts: broadcast_model.value.count(texts),
        sanitize_text(),
    )


def token_totals(doc_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate `n_docs`, `n_tokens` and `tokens_per_pre_token` by `group_cols`. Null keys form their own group."""
    return doc_counts.groupBy(*group_cols).agg(
        F.count("*").alias("n_docs"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n_tokens"),
        F.try_divide(F.sum("n_tokens"), F.sum("n_pre_tokens")).alias(
            "tokens_per_pre_token"
        ),
    )
