from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_ROWS, row_counts, documents, read_rows, table
from tillstream.llm import bpe, queries
from tillstream.llm.corpus import tokenizer_file


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec.from_file(tokenizer_file(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(queries.BYTE_VOCABULARY))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoding_matches_tokenizers_library(codec, library):
    @settings(deadline=None, max_examples=500)
    @given(st.text() | st.text("aest' \n\t1é\x1c\x85"))
    @example("a՘'s 1\U00011de0's \U00010d50's <|endoftext|><|endoftext|> <|endoftext")
    def check(text):
        ids = codec.encode(pa.array([text]))
        assert ids.to_pylist() == [reference_token_ids(library, text)] and codec.decode(
            ids
        ) == [text]

    check()


def test_heap_merge_matches_scanning_merge(codec):
    @settings(deadline=None, max_examples=300)
    @given(st.text("aethn=0", min_size=1, max_size=200))
    def check(word):
        assert codec.merge_by_heap(word.encode()) == codec.merge_by_scanning(
            word.encode()
        )

    check()


def test_edge_case_rows_round_trip(spark, codec, library):
    result = bpe.decode(bpe.encode(documents(spark, EDGE_CASE_ROWS), codec), codec)
    expected = Counter(
        (doc_id, tuple(reference_token_ids(library, text)), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert row_counts(result, "doc_id", "ids", "decoded") == expected
    assert bpe.decode(bpe.encode(documents(spark, []), codec), codec).isEmpty()


def test_decode_handles_null_invalid_and_truncated_ids(spark, codec, library):
    truncated_ids = reference_token_ids(library, "a🙂")[:-1]
    df = table(
        spark,
        [(1, None), (2, [None, -1, 10**6, 64]), (3, truncated_ids)],
        "n int, ids array<int>",
    )
    assert set(row_counts(bpe.decode(df, codec), "n", "decoded")) == {
        (1, ""),
        (2, "a"),
        (3, library.decode(truncated_ids)),
    }


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec.from_file(tokenizer_file(queries.WORD_VOCABULARY))


def test_query_hashes_token_ids_and_decoded_text(spark, typical_data, library):
    expected = Counter()
    for doc_id, text in read_rows(typical_data, "documents", "doc_id", "text"):
        ids = np.array(reference_token_ids(library, text), "<u4")
        expected[
            doc_id, len(ids), sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()
        ] += 1
    assert row_counts(queries.bpe_round_trip(spark, typical_data), "*") == expected
