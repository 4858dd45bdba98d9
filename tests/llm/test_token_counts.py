import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.samples import EDGE_CASE_ROWS, row_counts, documents, read_rows
from tillstream.llm import queries
from tillstream.llm.corpus import tokenizer_file
from tillstream.llm.token_counts import (
    PRE_TOKEN_PATTERN,
    PrefixTrie,
    UnigramCounter,
    count_tokens,
    piece_scores,
    token_totals,
)


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=tokenizer_file(queries.PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def unigram_count(model):
    """Return a reference token counter: SentencePiece's unigram encoder on a hand-built proto of the same pieces and scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [
        encode_piece(text, score, 1) for text, score in piece_scores(model).items()
    ]
    unigram_byte_fallback_spec = encode_field(2, b"\x18\x01\x98\x02\x01")
    no_normalization_spec = encode_field(3, b"\x18\x00\x20\x00")
    encoder = SentencePieceProcessor(
        model_proto=b"".join(pieces)
        + unigram_byte_fallback_spec
        + no_normalization_spec
    )

    def count(text):
        pre_tokens = Counter(PRE_TOKEN_PATTERN.findall(model.normalize(text or "")))
        return pre_tokens.total(), sum(
            len(encoder.encode(word)) * n for word, n in pre_tokens.items()
        )

    return count


def enumerate_segmentations(word, pieces):
    if not word:
        yield 0.0, 0
    for end in range(1, len(word) + 1):
        if word[:end] in pieces:
            yield from (
                (score + pieces[word[:end]], n + 1)
                for score, n in enumerate_segmentations(word[end:], pieces)
            )


WORD = st.text("abc", min_size=1, max_size=9)


@settings(deadline=None)
@given(st.sets(WORD), st.lists(WORD, unique=True))
def test_counts_match_best_brute_force_segmentation(extra_pieces, words):
    pieces = {
        piece: -random.Random(piece).uniform(1, 9) for piece in {*"abc", *extra_pieces}
    }
    counts = UnigramCounter(pieces, byte_fallback=False).count(
        pa.array(words, pa.string())
    )
    assert counts.tolist() == [
        max(enumerate_segmentations(word, pieces))[1] for word in words
    ]


def test_shared_prefixes_are_scored_once_and_ties_prefer_fewer_tokens():
    words = pa.array(["abab", "abé", "aba"])
    pieces = {"a": -1.0, "b": -1.0, "ab": -2.0}
    assert len(PrefixTrie(words).parents) == len(["", "a", "ab", "aba", "abé", "abab"])
    assert UnigramCounter(pieces, byte_fallback=True).count(words).tolist() == [2, 3, 2]
    assert UnigramCounter(pieces, byte_fallback=False).count(words).tolist() == [
        2,
        2,
        2,
    ]


def test_counts_and_totals_handle_edge_case_rows(spark, unigram_count):
    path = tokenizer_file(queries.PIECE_VOCABULARY)
    counts_df = count_tokens(documents(spark, EDGE_CASE_ROWS), path)
    expected = [(doc_id, *unigram_count(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert row_counts(counts_df, "doc_id", "n_pre_tokens", "n_tokens") == Counter(
        expected
    )
    assert token_totals(counts_df).first()[:2] == (
        len(EDGE_CASE_ROWS),
        sum(row[2] for row in expected),
    )
    assert tuple(token_totals(count_tokens(documents(spark, []), path)).first()) == (
        0,
        0,
        None,
    )


def test_query_counts_match_reference_unigram_encoder(
    spark, typical_data, model, unigram_count
):
    docs = read_rows(typical_data, "documents", "doc_id", "text")
    result = row_counts(
        queries.unigram_token_counts(spark, typical_data),
        "doc_id",
        "n_pre_tokens",
        "n_tokens",
    )
    assert result == Counter((doc_id, *unigram_count(text)) for doc_id, text in docs)
    assert sum(row[2] for row in result) == pytest.approx(
        sum(len(model.encode(text)) for _, text in docs), rel=0.05
    )
