import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    row_counts,
    documents,
    generate_text,
    read_rows,
    table,
    verified_row_counts,
    write_corpus,
)
from tillstream.llm import queries
from tillstream.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
# These tests use synthetic toxic terms: any word starting with "grubnik".
TRAINING = [
    (
        100 + n,
        f"{generate_text(n, 30)}\n{f'You grubnik{n}! ' * (n % 4 == 0)}{generate_text(-n, 30)}",
    )
    for n in range(120)
]
LABELS = [(doc_id, int("grubnik" in text)) for doc_id, text in TRAINING]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 1),
        (1, 1),
        (2, 0),
        (4, None),
        (5, 0),
        (5, 0),
        (100, 0),
        (2**62, 0),
        (9999, 1),
    ]
    return train_toxicity_model(
        documents(spark, TRAINING + EDGE_CASE_ROWS),
        table(spark, LABELS + edge_case_labels, LABEL_SCHEMA),
    )


def test_model_trained_on_document_labels_locates_toxic_sentences(spark, model):
    texts = [
        "Ça va très bien 🙂. Quel GRUBNIKOFF, là! Au revoir.",
        f"{generate_text(7, 60_000)}\ngrubniks",
        "grubnik. grubnik",
    ]
    scored_rows = (
        score_toxicity(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.score > 0.9 for row in scored_rows)
    toxic_sentences = [
        [row.text[sentence.start : sentence.end] for sentence in row.toxic_sentences]
        for row in scored_rows
    ]
    assert toxic_sentences == [
        ["Quel GRUBNIKOFF, là! "],
        ["grubniks"],
        ["grubnik. ", "grubnik"],
    ]


def test_edge_case_rows_score_zero_and_pass_through_unchanged(spark, model):
    scores = row_counts(
        score_toxicity(documents(spark, EDGE_CASE_ROWS), model),
        "doc_id",
        "score",
        "toxic_sentences",
    )
    assert scores == Counter((doc_id, 0.0, ()) for doc_id, _ in EDGE_CASE_ROWS)
    docs = documents(spark, [*EDGE_CASE_ROWS, (50, "a grubnik")])
    assert verified_row_counts(drop_toxic(docs, model), docs) == Counter(EDGE_CASE_ROWS)


def test_sentence_scores_combine_by_noisy_or_and_all_ties_are_reported():
    texts = pa.array(["meh", "meh meh", "meh. meh\nmeh"])
    (base_score, repeated_word_score, three_sentence_score), spans = ToxicityModel(
        {"meh ": 4.0}
    ).score(texts)
    assert 0 < base_score == repeated_word_score < 0.5 and math.isclose(
        three_sentence_score, 1 - (1 - base_score) ** 3
    )
    assert spans.value_lengths().to_pylist() == [0, 0, 3]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, TRAINING)
    labels = table(spark, LABELS, LABEL_SCHEMA)
    sampled_model = train_toxicity_model(docs, labels, max_docs=50)
    assert sampled_model.weights and sampled_model == train_toxicity_model(
        docs.repartition(5), labels, max_docs=50
    )
    assert not train_toxicity_model(docs, labels, max_bytes=1000).weights


def test_model_without_training_data_flags_nothing(spark):
    empty_model = train_toxicity_model(
        documents(spark, []), table(spark, [], LABEL_SCHEMA)
    )
    assert drop_toxic(documents(spark, TRAINING), empty_model).count() == len(TRAINING)
    assert score_toxicity(documents(spark, []), empty_model).isEmpty()
    assert not train_toxicity_model(
        documents(spark, [(1, None)]), table(spark, [(1, 1)], LABEL_SCHEMA)
    ).weights


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = [(n, f"{generate_text(n, 20)}{' grubnik' * (n % 2)}") for n in range(400)]
    held_out = [
        (n, None, n % 2) for n in range(400) if zlib.crc32(str(n).encode()) % 5 == 0
    ]
    scores = queries.toxicity_scores(
        spark, write_corpus(tmp_path, documents=docs, labels=held_out)
    ).collect()
    assert {row.score for row in scores} == {0.0}
    assert {row.doc_id for row in scores if row.held_out} == {
        label[0] for label in held_out
    }


def test_query_is_accurate_on_held_out_documents(spark, large_data):
    labels = dict(read_rows(large_data, "labels", "doc_id", "toxic"))
    scores = queries.toxicity_scores(spark, large_data).filter("held_out").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in scores if row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        < 0.02
    )
