"""Queries that run each operator with its production parameters over a full table in a corpus directory.

Each query takes `(spark, data_dir)` and returns one row per document or page. Large outputs are replaced with
digests so that two runs can be compared cheaply.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import bpe
from tillstream.llm.corpus import Corpus, tokenizer_file
from tillstream.llm.cross_entropy import cross_entropy_difference
from tillstream.llm.decontamination import find_benchmark_passages
from tillstream.llm.exact_dedup import mark_duplicates
from tillstream.llm.jaccard_join import jaccard_components
from tillstream.llm.secret_scan import INFERRED, RULES, scan_for_secrets
from tillstream.llm.style_tree import extract_main_text
from tillstream.llm.tasks import store, with_computed_columns
from tillstream.llm.token_counts import count_tokens
from tillstream.llm.token_shards import write_token_shards
from tillstream.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity_model
from tillstream.llm.word_tokenizer import WordTokenizer
from tillstream.operators.relational import broadcast_if_small
from tillstream.scratch import create_scratch_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2


def is_held_out() -> Column:
    """Return a predicate for the 20% test split, whose labels are excluded from toxicity model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credentials as kind:start:end, with counts by kind and a digest of the rule matches.

    A rule's span covers its full match, so an assignment's span starts at the keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_for_secrets(
        Corpus(spark, data_dir).documents, with_keywords=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULES
        ),
        F.sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind(INFERRED)).cast("bigint").alias("n_inferred"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a benchmark 10-gram, and the benchmark items matched."""
    corpus = Corpus(spark, data_dir)
    return find_benchmark_passages(corpus.documents, corpus.benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def _id_digests(id_lists: pa.ListArray) -> list[list[str]]:
    return [
        [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in id_lists
        ]
    ]


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    codec = bpe.BytePairCodec.from_file(tokenizer_file(BYTE_VOCABULARY))
    decoded = bpe.decode(bpe.encode(Corpus(spark, data_dir).documents, codec), codec)
    return with_computed_columns(
        decoded, "ids_sha256 string", _id_digests, F.col("ids")
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference. Lower means more similar to those labelled high quality."""
    corpus = Corpus(spark, data_dir)
    labels = store(
        corpus.labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("is_good")),
        "quality-labels",
    )
    docs = corpus.documents.select("doc_id", "text").join(
        broadcast_if_small(labels), "doc_id", "left"
    )
    return cross_entropy_difference(docs, F.col("is_good"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    extracted = extract_main_text(Corpus(spark, data_dir).pages)
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count, using three-word shingles and a Jaccard threshold of 0.9."""
    return jaccard_components(
        Corpus(spark, data_dir).documents, shingle_words=3, threshold=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentences, using a model trained without the held-out labels."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents
    return score_toxicity(
        docs, train_toxicity_model(docs, corpus.labels.filter(~is_held_out()))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "toxic_sentences",
    )


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as wavelet-matrix shards, then read back each document's offset, length and checksum."""
    tokenizer = WordTokenizer.from_file(tokenizer_file(WORD_VOCABULARY))
    shard_dir = f"{create_scratch_dir(spark, 'tokens')}/shards"
    shards = write_token_shards(
        Corpus(spark, data_dir).documents, shard_dir, tokenizer, END_OF_DOCUMENT
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's pre-tokens and unigram tokens, keeping language and source for aggregation."""
    token_counts = count_tokens(
        Corpus(spark, data_dir).documents, tokenizer_file(PIECE_VOCABULARY)
    )
    return token_counts.select("doc_id", "lang", "source", "n_pre_tokens", "n_tokens")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as kept."""
    # Compute the digest first so that the text column is not carried through the final join.
    docs = Corpus(spark, data_dir).documents.withColumn(
        "text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256)
    )
    return mark_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


ALL_QUERIES = (
    secret_spans,
    benchmark_overlap,
    bpe_round_trip,
    quality_cross_entropy,
    page_main_text,
    near_duplicate_components,
    toxicity_scores,
    token_shard_round_trip,
    unigram_token_counts,
    exact_duplicates,
)
