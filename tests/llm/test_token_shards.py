import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    row_counts,
    documents,
    generate_text,
    read_rows,
)
from tillstream.llm import queries
from tillstream.llm.corpus import tokenizer_file
from tillstream.llm.token_shards import TokenShards, write_token_shards
from tillstream.llm.wavelet import WaveletMatrix
from tillstream.llm.word_tokenizer import WordTokenizer
from tillstream.session import settings as spark_settings


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer.from_file(tokenizer_file(queries.WORD_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(queries.WORD_VOCABULARY))


def expected_token_layout(reference_tokenizer, rows):
    """Yield the expected (doc_id, start offset, token IDs) for each row, in shard order."""
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    ):
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, start, ids
        start += len(ids)


@pytest.mark.parametrize(
    "length, largest", [(0, 1), (1, 0), (511, 3), (512, 1), (1024, 70_000), (5000, 300)]
)
def test_wavelet_matrix_queries_match_source_array(length, largest):
    values = np.random.default_rng(length).integers(0, largest + 1, length)
    matrix = WaveletMatrix.of(values)
    assert (
        matrix.to_array().tolist()
        == matrix.access(np.arange(length)).tolist()
        == values.tolist()
    )
    for value in {*values[:20].tolist(), -1, 0, 1, largest, 2**20}:
        assert (
            matrix.occurrences(value).tolist()
            == np.flatnonzero(values == value).tolist()
        )
        assert matrix.count(value) == np.count_nonzero(values == value)


def test_per_word_encoding_matches_full_text_encoding(tokenizer, library):
    pieces = st.sampled_from(
        [*"Éß,!?)aΣİ's1.́ \n\x1c\x85  ", "<|endoftext|>", "é", "̈́"]
    )

    @settings(deadline=None, max_examples=500)
    @given(st.lists(st.text() | st.lists(pieces).map("".join), min_size=1, max_size=3))
    def assert_matches_reference(texts):
        expected = [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert tokenizer.encode(pa.array(texts)).to_pylist() == expected

    assert_matches_reference()
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer.from_file(tokenizer_file(queries.BYTE_VOCABULARY))


def test_shards_round_trip_and_support_token_counts_and_lookups(
    spark, tmp_path, tokenizer, library
):
    rows = [*EDGE_CASE_ROWS, *((100 - n, generate_text(n, 80)) for n in range(40))]
    shard_dir = tmp_path / "shards"
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_shards(
            documents(spark, rows),
            str(shard_dir),
            tokenizer,
            end_id=2,
            shard_tokens=1000,
        )
    shards = TokenShards.open(spark, str(shard_dir))
    assert (
        len(list(shard_dir.glob("*.zstd.parquet")))
        == shards.files.count()
        > len(shards.part_ranges)
        > 1
    )

    docs = list(expected_token_layout(library, rows))
    expected = Counter(
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, start, ids in docs
    )
    assert row_counts(shards.documents(), "*") == expected

    tokens = [
        (start + n, doc_id, n, token)
        for doc_id, start, ids in docs
        for n, token in enumerate(ids)
    ]
    assert set(row_counts(shards.tokens_between(9000, 25_000), "*")) == {
        (t[0], t[3]) for t in tokens[9000:25_000]
    }
    top_token, count = Counter(token[3] for token in tokens).most_common(1)[0]
    assert dict(shards.count([2, top_token, 10**6]).collect()) == {
        2: len(rows),
        top_token: count,
        10**6: 0,
    }
    assert row_counts(shards.occurrences(top_token), "*") == Counter(
        token[:3] for token in tokens if token[3] == top_token
    )


def test_empty_input_produces_no_shards(spark, tmp_path, tokenizer):
    assert (
        write_token_shards(documents(spark, []), str(tmp_path / "shards"), tokenizer, 2)
        .documents()
        .isEmpty()
    )


def test_query_round_trips_every_document(spark, typical_data, library):
    docs = expected_token_layout(
        library, read_rows(typical_data, "documents", "doc_id", "text")
    )
    expected = Counter(
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in docs
    )
    assert (
        row_counts(queries.token_shard_round_trip(spark, typical_data), "*") == expected
    )
