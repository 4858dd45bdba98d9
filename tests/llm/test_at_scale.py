"""Scalability tests for the operators: efficient plans, bounded batch sizes and identical results after task retries."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.failures import with_task_retry
from tests.llm.samples import generate_text, table, write_corpus
from tillstream.llm import queries
from tillstream.llm.__main__ import main
from tillstream.llm.corpus import Corpus, tokenizer_file
from tillstream.llm.cross_entropy import cross_entropy_difference
from tillstream.llm.exact_dedup import mark_duplicates
from tillstream.llm.jaccard_join import jaccard_components
from tillstream.llm.style_tree import extract_main_text
from tillstream.llm.tasks import rebatch
from tillstream.llm.token_shards import write_token_shards
from tillstream.llm.toxicity import ToxicityModel, drop_toxic
from tillstream.llm.word_tokenizer import WordTokenizer
from tillstream.operators import relational
from tillstream.scratch import create_scratch_dir
from tillstream.session import settings


def without_toxic(spark, data_dir):
    return drop_toxic(Corpus(spark, data_dir).documents, ToxicityModel({})).select(
        "doc_id"
    )


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.unigram_token_counts, without_toxic]
)
def test_scan_evaluates_udf_once_prunes_columns_and_avoids_shuffle(
    spark, typical_data, query
):
    plan = query(spark, typical_data)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert not re.search("Exchange|n_chars", plan)


@given(st.lists(st.lists(st.integers(1, 9))), st.integers(1, 20))
def test_rebatch_flushes_when_weight_limit_is_reached(weights, limit):
    batches = [
        pa.record_batch({"weight": pa.array(batch, pa.int64())}) for batch in weights
    ]
    groups = [
        group["weight"].to_pylist()
        for group in rebatch(batches, lambda batch: np.array(batch["weight"]), limit)
    ]
    assert sum(groups, []) == sum(weights, [])
    assert all(sum(group[:-1]) < limit for group in groups) and all(
        sum(group) >= limit for group in groups[:-1]
    )


def scored(docs):
    return cross_entropy_difference(
        docs, F.col("doc_id") < 20, block_bytes=2000, tokens_per_bucket=500
    )


def sharded(docs):
    tokenizer = WordTokenizer.from_file(tokenizer_file(queries.WORD_VOCABULARY))
    return write_token_shards(
        docs,
        f"{create_scratch_dir(docs.sparkSession, 'test')}/shards",
        tokenizer,
        2,
        500,
    ).documents()


def extracted(docs):
    return extract_main_text(
        docs.selectExpr(
            "doc_id", "'a.example' AS url", "'<div>Menu</div>' || text AS html"
        )
    )


@pytest.mark.parametrize(
    "operator", [scored, sharded, extracted, mark_duplicates, jaccard_components]
)
def test_results_unchanged_with_task_retries_and_broadcast_disabled(
    spark, monkeypatch, operator
):
    rows = [(n, generate_text(n % 7, 40) + " more" * (n % 3)) for n in range(60)]
    docs = table(spark, rows, "doc_id bigint, text string")
    expected = operator(docs).toArrow()
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(operator(with_task_retry(docs)), expected)


def test_cli_runs_query(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(1, "the end")])
    main(["unigram_token_counts", "--data", data_dir, "--out", f"{data_dir}/counts"])
    assert spark.read.parquet(f"{data_dir}/counts").first().n_tokens == 2
