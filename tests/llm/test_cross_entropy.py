import math
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest
import regex
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text, read_rows
from tillstream.llm import queries
from tillstream.llm.cross_entropy import BACKOFF, cross_entropy_difference

ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (100 + n, generate_text(n, 60, vocabulary=8 if n % 2 else 40))
        for n in range(40)
    ),
]


def tokenize(text):
    spaced_text = regex.sub(
        r"[\p{P}\p{S}]+", r" \g<0> ", pc.utf8_lower(text or "").as_py()
    )
    return [*spaced_text.encode().split(), None]


def extract_ngrams(tokens, order):
    padded = [0] * order + tokens
    return [
        [tuple(padded[end - n : end]) for n in range(1, order + 1)]
        for end in range(order + 1, len(padded) + 1)
    ]


def reference_entropies(docs, train_indices, vocab_size):
    """Yield each document's leave-one-out cross-entropy, in bits per token, under a model fit on `train_indices`."""
    doc_counts = [
        Counter(
            key
            for ngrams in doc
            for ngram in ngrams
            for key in (ngram, (*ngram[:-1], ...))
        )
        for doc in docs
    ]
    counts = Counter()
    for i in train_indices:
        counts.update(doc_counts[i])
    for i, doc in enumerate(docs):
        held_out_counts, loss = doc_counts[i] if i in train_indices else Counter(), 0.0
        for ngrams in doc:
            prob = 1 / vocab_size
            for ngram in ngrams:
                ngram_count, context_count = (
                    counts[key] - held_out_counts[key]
                    for key in (ngram, (*ngram[:-1], ...))
                )
                prob = (
                    (1 - BACKOFF) * ngram_count / context_count + BACKOFF * prob
                    if context_count
                    else prob
                )
            loss -= math.log2(prob)
        yield loss / len(doc)


@pytest.mark.parametrize(
    "order, sizes", [(2, {}), (3, {"block_bytes": 500, "tokens_per_bucket": 5000})]
)
def test_scores_match_in_memory_reference(spark, order, sizes):
    tokens = [tokenize(text) for _, text in ROWS]
    docs = [extract_ngrams(doc, order) for doc in tokens]
    vocab_size = len(set().union(*tokens))
    target = reference_entropies(
        docs,
        {n for n, (doc_id, _) in enumerate(ROWS) if doc_id and doc_id % 2},
        vocab_size,
    )
    background = reference_entropies(docs, range(len(ROWS)), vocab_size)
    expected = sorted(
        (row[0] or 0, len(doc), t, b, t - b)
        for row, doc, t, b in zip(ROWS, docs, target, background)
    )

    result = cross_entropy_difference(
        documents(spark, ROWS), F.col("doc_id") % 2 != 0, order, **sizes
    )
    assert np.allclose(
        sorted(result.drop("in_target").fillna(0).collect()),
        expected,
        rtol=1e-9,
        atol=1e-9,
    )


def test_unlabelled_in_domain_documents_score_lowest(spark):
    in_target = (F.col("doc_id") % 2 == 1) & (F.col("doc_id") < 120)
    scores = cross_entropy_difference(
        documents(spark, ROWS[len(EDGE_CASE_ROWS) :]), in_target
    ).filter("not in_target")
    assert {row.doc_id for row in scores.orderBy("score").take(10)} == set(
        range(121, 140, 2)
    )


def test_empty_target_uses_uniform_model_and_empty_input_returns_no_rows(spark):
    assert (
        cross_entropy_difference(documents(spark, [(1, "a b c")]), F.lit(False))
        .first()
        .target_entropy
        == 2
    )
    assert cross_entropy_difference(documents(spark, []), F.lit(True)).isEmpty()


def test_query_ranks_high_quality_documents_first(spark, large_data):
    scores = dict(
        queries.quality_cross_entropy(spark, large_data)
        .select("doc_id", "score")
        .collect()
    )
    assert len(scores) == len(read_rows(large_data, "documents", "doc_id"))
    labels = read_rows(large_data, "labels", "doc_id", "quality")
    low_quality, high_quality = (
        np.array([scores[doc_id] for doc_id, quality in labels if quality == label])
        for label in (0, 1)
    )
    assert (high_quality[:, None] < low_quality).mean() > 0.9
