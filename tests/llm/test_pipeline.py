from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    row_counts,
    documents,
    generate_text,
    verified_row_counts,
    write_corpus,
)
from tillstream.llm.corpus import tokenizer_file
from tillstream.llm.queries import BYTE_VOCABULARY
from tillstream.llm.tasks import store

CLEAN = [(100 + n, generate_text(100 + n, 120)) for n in range(90)]
# "grubnik" is a fake toxic term invented for this test.
TOXIC = [(200 + n, f"{generate_text(200 + n, 60)} grubnik") for n in range(30)]
COPY = (300, CLEAN[0][1])
NEAR_COPY = (301, f"{CLEAN[1][1]} more")
LEAK = (302, f"{generate_text(302, 50)} {generate_text(9, 12)}")


def test_each_stage_drops_expected_rows_from_previous_output(spark, tmp_path):
    labels = [
        (doc_id, 1, int("grubnik" in text)) for doc_id, text in CLEAN + TOXIC[:25]
    ]
    data_dir = write_corpus(
        tmp_path, labels=labels, benchmark=[(1, generate_text(9, 30))]
    )
    rows = [*EDGE_CASE_ROWS, *CLEAN, *TOXIC, COPY, NEAR_COPY, LEAK]
    dropped_by_stage = {
        "toxicity": TOXIC,
        "exact_dedup": [
            CLEAN[0],
            (1, None),
            (None, None),
            (5, "The same row twice, word for word."),
        ],
        "jaccard_join": [NEAR_COPY],
        "decontamination": [LEAK],
    }
    docs, expected = documents(spark, rows), Counter(rows)
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(dropped_by_stage)
    for name, stage in filter_stages:
        filtered_df, expected = store(
            stage(spark, docs, data_dir), name
        ), expected - Counter(dropped_by_stage[name])
        assert verified_row_counts(filtered_df, docs) == expected, name
        docs = filtered_df

    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_VOCABULARY))
    encoded = (
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in expected
    )
    result = row_counts(
        tokenize(spark, docs, data_dir), "doc_id", "ids", "n_tokens", "round_trips"
    )
    assert result == Counter(
        (doc_id, tuple(ids), len(ids), True) for doc_id, ids in encoded
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path))
    assert result.isEmpty()
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "ids",
        "round_trips",
        "n_tokens",
    ]
