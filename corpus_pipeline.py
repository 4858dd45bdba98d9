"""Corpus pipeline: filter toxic documents, deduplicate, remove benchmark contamination and tokenize.

Each stage is a function of `(spark, docs, sf_dir)`. Its output is written as Parquet to shared storage and read
back by the next stage, so losing an executor recomputes at most one stage. `sf_dir` contains the `documents`,
`labels` and `benchmark` tables.

The first four stages only filter rows and preserve all input columns, regardless of their names. Every stage treats
null text as an empty string, processes text of any length without truncation, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import bpe
from tillstream.llm.corpus import Corpus, tokenizer_file
from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.exact_dedup import drop_duplicates
from tillstream.llm.jaccard_join import drop_near_duplicates
from tillstream.llm.queries import BYTE_VOCABULARY, is_held_out
from tillstream.llm.tasks import store
from tillstream.llm.toxicity import drop_toxic, train_toxicity_model
from tillstream.scratch import temporary_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels, excluding the 20% holdout, and drop documents that score 0.5 or higher.

    Empty texts are kept, and duplicate rows are kept or dropped together. If there are no labels, all rows are kept.
    """
    return drop_toxic(
        docs,
        train_toxicity_model(docs, Corpus(spark, sf_dir).labels.filter(~is_held_out())),
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id per group. Null ids rank lowest."""
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping one row with the smallest id per connected component.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8. Texts without words
    are never linked. A null id is kept only if its component has no non-null id.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace `ids`, `n_tokens` and `round_trips` (whether the ids decode to the text), keeping all rows."""
    codec = bpe.BytePairCodec.from_file(tokenizer_file(BYTE_VOCABULARY))
    return bpe.encode(docs, codec, verify=True).withColumn(
        "n_tokens", F.size("ids").cast("bigint")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the remaining documents with their token ids. Intermediate tables are deleted."""
    *filter_stages, (last_name, last_stage) = STAGES
    docs = Corpus(spark, sf_dir).documents
    with temporary_folder(spark, "corpus-pipeline") as temp_dir:
        for name, stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir), name, temp_dir)
        return store(last_stage(spark, docs, sf_dir), last_name)
