"""Caching wrapper for `tokenizers` models that discard whitespace, so each distinct word is encoded only once."""

import string
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillstream.llm.words import lengths_to_offsets, split_words

MAX_CACHE_BYTES = 192 * 1024 * 1024
BYTES_PER_CACHED_WORD = 140
WORDS_PER_CALL = 512
ID_BYTES = 4

# Most words are "plain": Latin-1 letters with optional trailing punctuation.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PUNCTUATION = '!"#$%&)*,.:;?'
PLAIN_WORD_PATTERN = f"^[{LETTERS}]+[{PUNCTUATION}]*$"


@dataclass
class WordTokenizer:
    tokenizer: Tokenizer
    _known: dict[str, bytes] = field(default_factory=dict, init=False)
    _known_bytes: int = field(default=0, init=False)

    @classmethod
    def from_file(cls, path: str) -> "WordTokenizer":
        """Load a tokenizer from a JSON file. Raise `ValueError` if its tokens depend on surrounding whitespace."""
        instance = cls(Tokenizer.from_file(path))
        instance.tokenizer.no_truncation()
        instance.tokenizer.no_padding()
        probe = " One two\n\nthree\t4 "
        if instance._ids(probe) != [
            token_id for word in probe.split() for token_id in instance._ids(word)
        ]:
            raise ValueError(
                f"{path} does not encode words independently of the white space between them"
            )
        return instance

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    @cached_property
    def _ignores_case_and_marks(self) -> bool:
        """Whether lowercasing a plain word and splitting off its punctuation preserves its tokens, for all `LETTERS`."""
        probes = [
            (f"{letter}a{letter}", suffix)
            for letter in LETTERS
            for suffix in (*PUNCTUATION, PUNCTUATION)
        ]
        normalized_text = " ".join(
            f"{stem.lower()} {suffix}" for stem, suffix in probes
        )
        if any(
            token.content.rstrip(PUNCTUATION).isalpha()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ):
            return False
        return self._ids(" ".join(map("".join, probes))) == self._ids(normalized_text)

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        end_of_word_ids = [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
        return np.isin(np.arange(max(vocabulary.values()) + 1), end_of_word_ids)

    def _encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word offsets. Encoding the words as one string is much faster than one by one."""
        text = " ".join(words)
        if self._ends_word.any() and "".join(words).isalpha():
            # Fast path: every word has at least one end-of-word token. If each has exactly one, those tokens mark
            # the word boundaries and the expensive character offsets are not needed.
            token_ids = np.array(self._ids(text), np.int32)
            word_ends = np.flatnonzero(self._ends_word[token_ids]) + 1
            if len(word_ends) == len(words):
                return token_ids, np.append(0, word_ends)
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        word_starts = lengths_to_offsets([len(word) + 1 for word in words])
        return np.array(encoding.ids, np.int32), np.searchsorted(
            [start for start, _ in encoding.offsets], word_starts
        )

    def _learn(self, words: list[str]) -> None:
        token_ids, offsets = self._encode_together(words)
        packed = token_ids.tobytes()
        self._known.update(
            zip(
                words,
                [
                    packed[start:end]
                    for start, end in pairwise((offsets * ID_BYTES).tolist())
                ],
            )
        )
        self._known_bytes += (
            len(words) * BYTES_PER_CACHED_WORD + sum(map(len, words)) + len(packed)
        )

    def _recall(self, words: pa.Array) -> pa.BinaryArray:
        """Return each word's token ids as packed bytes, encoding and caching any cache misses."""
        if self._known_bytes > MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        words = words.dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(
            list(map(self._known.get, distinct_words.tolist())), pa.binary()
        )
        misses = distinct_words[cached_ids.is_null().to_numpy(zero_copy_only=False)]
        sorted_misses = sorted(misses, key=str.isalpha)
        for start in range(0, len(misses), WORDS_PER_CALL):
            self._learn(sorted_misses[start : start + WORDS_PER_CALL])
        new_ids = pa.array(list(map(self._known.get, misses)), pa.binary())
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids).take(
            words.indices
        )

    def _encode_distinct(self, words: pa.Array) -> pa.BinaryArray:
        """Like `_recall`, but "Word," and "word." share the cache entry for "word" when the tokenizer allows it."""
        if not self._ignores_case_and_marks:
            return self._recall(words)
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN)
        stem_ids = self._recall(
            pc.if_else(
                is_plain, pc.ascii_rtrim(pc.utf8_lower(words), PUNCTUATION), words
            )
        )
        punctuation_ids = self._recall(
            pc.if_else(is_plain, pc.utf8_ltrim(words, LETTERS), "")
        )
        return pc.binary_join_element_wise(stem_ids, punctuation_ids, b"")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        words = split_words(texts)
        _, offsets_buffer, ids_buffer = (
            self._encode_distinct(words.distinct).take(words.codes).buffers()
        )
        offsets = np.frombuffer(offsets_buffer, np.int32)[words.offsets] // ID_BYTES
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(ids_buffer, np.int32, offsets[-1])
        )
