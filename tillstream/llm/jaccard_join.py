"""Exact Jaccard similarity self-join of documents on word shingles, partitioned into size bands and tiles.

1. Documents with identical shingles are deduplicated into one set, so duplicates add no further cost.
2. Similar sets have similar sizes, so each pair is searched for only in the size band of its smaller set.
3. Within a band, similar sets share a blocking key (`Similarity.part_keys`). Sets with no shared key are pruned.
   Each remaining set is assigned to the cell of the most frequent key among its neighbors, and two cells form a
   tile if they share a key. Large cells are split into chunks, so every tile is small and every candidate pair
   falls in exactly one tile.
4. A task compares the sets in a tile: it filters on bitmap signatures, whose bit counts give an upper bound on the
   overlap, then verifies the few remaining pairs on their sorted shingles. It returns a link count and one
   spanning edge per set, without materializing the pairs.
5. The edges are merged into connected components.

No step produces false negatives. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillstream.llm.components import connected_components
from tillstream.llm.shingles import BitmapSignatureSets, Similarity, shingle_sets
from tillstream.llm.tasks import (
    deduplicate_by_key,
    store,
    sanitize_text,
    with_computed_columns,
)
from tillstream.operators.relational import broadcast_if_small, unique_column_name
from tillstream.operators.skew import HotKeys
from tillstream.scratch import temporary_folder

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A tile has two chunks of about CHUNK_SETS sets each, or fewer if a chunk would exceed CHUNK_SHINGLES shingles.
CHUNK_SETS = 512
CHUNK_SHINGLES = 500_000

SKETCH_SCHEMA = "digest binary, size bigint, bands array<struct<band_end: bigint, keys: array<bigint>, spares: int>>"


def _identity() -> Column:
    """Build a composite row key that tolerates null or duplicate ids. Rows with the same key get the same result."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(sanitize_text()).alias("text_hash")
    )


def _compute_sketches(
    docs: DataFrame, shingle_words: int, similarity: Similarity
) -> DataFrame:
    def build_sketch(shingles: np.ndarray) -> tuple:
        bands = [
            (band.stop, *similarity.part_keys(shingles, band))
            for band in similarity.bands(len(shingles))
        ]
        return xxh3_128_digest(shingles), len(shingles), bands

    sketches = with_computed_columns(
        docs,
        SKETCH_SCHEMA,
        lambda texts: zip(*map(build_sketch, shingle_sets(texts, shingle_words))),
        sanitize_text(),
    )
    return sketches.select(_identity().alias("identity"), "digest", "size", "bands")


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set. `set_no` is nondeterministic, so materialize the result before use."""
    sets = (
        sketches.filter(F.col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            F.count("*").alias("copies"),
            F.min("identity.doc_id").alias("first_doc"),
            F.first("bands").alias("bands"),
        )
    )
    return sets.withColumn("set_no", F.monotonically_increasing_id())


def _find_candidates(sets: DataFrame, scratch_dir: str) -> DataFrame:
    """Find sets that may have a match in a band, with their blocking `keys` and the most frequent one (`commonest`)."""
    set_keys = (
        sets.select("set_no", F.inline("bands"))
        .select("*", F.explode("keys").alias("key"))
        .drop("keys")
    )
    shared_keys = store(
        set_keys.groupBy("key").count().filter(F.col("count") > 1),
        "shared-keys",
        scratch_dir,
    )
    # Each collected list holds only one set's keys. Drop the `spares` most frequent ones: they come from passages
    # common to many documents, and a true match also shares a rarer key.
    ranked = (
        set_keys.join(broadcast_if_small(shared_keys), "key")
        .groupBy("set_no", "band_end", "spares")
        .agg(F.sort_array(F.collect_list(F.struct("count", "key"))).alias("ranked"))
        .filter(F.size("ranked") > F.col("spares"))
    )
    usable = F.slice("ranked", 1, F.size("ranked") - F.col("spares"))
    return ranked.select(
        "set_no",
        "band_end",
        usable["key"].alias("keys"),
        F.element_at(usable, -1).alias("commonest"),
    )


def _assign_cells(candidates: DataFrame, scratch_dir: str) -> DataFrame:
    """Assign each candidate a `cell`: the most frequent key of any set it shares a key with.

    Any assignment would find the same links. This one groups a cluster of near-duplicates into very few cells, so
    each member is replicated to very few tiles.
    """
    set_keys = candidates.select(
        "set_no", "band_end", "commonest", F.explode("keys").alias("key")
    )
    best_cells = store(
        set_keys.groupBy("key").agg(F.max("commonest").alias("offer")),
        "offers",
        scratch_dir,
    )
    by_candidate = set_keys.join(broadcast_if_small(best_cells), "key").groupBy(
        "set_no", "band_end"
    )
    return by_candidate.agg(
        F.collect_list("key").alias("keys"), F.max("offer")["key"].alias("cell")
    )


def _with_shingles(
    docs: DataFrame, candidate_sets: DataFrame, shingle_words: int
) -> DataFrame:
    """Add shingles to `candidate_sets`, recomputed from one document each. Other sets' shingles are never stored."""

    def compute_shingles(texts: pa.Array) -> Iterator[tuple]:
        return zip(
            *(
                (xxh3_128_digest(shingles), shingles.view(np.int64))
                for shingles in shingle_sets(texts, shingle_words)
            )
        )

    candidate_sets = broadcast_if_small(candidate_sets)
    sources = docs.join(
        candidate_sets.select("first_doc"),
        F.col("doc_id").eqNullSafe(F.col("first_doc")),
        "left_semi",
    )
    shingled = with_computed_columns(
        sources,
        "digest binary, shingles array<bigint>",
        compute_shingles,
        sanitize_text(),
    )
    return (
        shingled.select("digest", "shingles")
        .dropDuplicates(["digest"])
        .join(candidate_sets, "digest")
    )


def _assign_tiles(
    candidates: DataFrame, set_sizes: DataFrame, chunk_sets: int, scratch_dir: str
) -> DataFrame:
    """Assign each set to its tiles, identified by the set's own chunk (`side`) and the paired chunk (`opposite`)."""
    set_keys = candidates.select(
        "set_no", "band_end", "cell", F.explode("keys").alias("key")
    )
    cells = store(
        set_keys.select("key", F.col("cell").alias("other")).distinct(),
        "cells",
        scratch_dir,
    )
    cell_pairs = set_keys.join(broadcast_if_small(cells), "key").drop("key").distinct()
    cell_pairs = store(
        cell_pairs.join(
            broadcast_if_small(set_sizes).select("set_no", "size"), "set_no"
        ),
        "facing",
        scratch_dir,
    )

    num_chunks = F.ceil(
        F.greatest(F.count("*") / chunk_sets, F.sum("size") / CHUNK_SHINGLES)
    )
    chunks = broadcast_if_small(
        store(
            cell_pairs.groupBy("cell", "other").agg(num_chunks.alias("chunks")),
            "chunks",
            scratch_dir,
        )
    )
    other_chunks = chunks.toDF("other", "cell", "other_chunks")
    assignments = cell_pairs.join(chunks, ["cell", "other"]).join(
        other_chunks, ["cell", "other"]
    )
    return assignments.withColumn(
        "other_chunk", F.explode(F.sequence(F.lit(0), F.col("other_chunks") - 1))
    ).select(
        "set_no",
        "band_end",
        F.struct("cell", F.pmod(F.xxhash64("set_no"), "chunks").alias("chunk")).alias(
            "side"
        ),
        F.struct(
            F.col("other").alias("cell"), F.col("other_chunk").alias("chunk")
        ).alias("opposite"),
    )


def _compare_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """For each set with a match in the tile, return its matching document count and its local component root."""
    sets = BitmapSignatureSets(tile["shingles"].combine_chunks())
    indices = np.arange(len(tile))
    set_ids, doc_counts, is_row, is_column, is_in_band = (
        tile[name].to_numpy()
        for name in ("set_no", "copies", "is_row", "is_column", "is_in_band")
    )
    link_counts = np.zeros(len(tile), np.int64)
    roots = set_ids.copy()
    for row in indices[is_row]:
        # In a diagonal tile every set is both a row and a column, so compare it only with later sets.
        candidate_mask = indices > row if is_column[row] else is_column
        matches = sets.partners(
            row, indices[candidate_mask & (is_in_band | is_in_band[row])], similarity
        )
        if len(matches):
            link_counts[row] += doc_counts[matches].sum()
            link_counts[matches] += doc_counts[row]
            roots_to_merge = roots[np.append(matches, row)]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table(
        {"set_no": set_ids, "leads_to": roots, "links": link_counts}
    ).filter(link_counts > 0)


def _compare_tiles(
    docs: DataFrame,
    sets: DataFrame,
    shingle_words: int,
    similarity: Similarity,
    chunk_sets: int,
    scratch_dir: str,
) -> DataFrame:
    candidates = store(_find_candidates(sets, scratch_dir), "candidates", scratch_dir)
    candidates = store(_assign_cells(candidates, scratch_dir), "gathered", scratch_dir)
    candidate_sets = store(
        sets.drop("bands").join(candidates, "set_no", "left_semi"),
        "wanted",
        scratch_dir,
    )
    assignments = _assign_tiles(
        candidates, candidate_sets, chunk_sets, scratch_dir
    ).join(_with_shingles(docs, candidate_sets, shingle_words), "set_no")
    tiles = assignments.select(
        F.array(F.least("side", "opposite"), F.greatest("side", "opposite")).alias(
            "tile"
        ),
        (F.col("side") <= F.col("opposite")).alias("is_row"),
        (F.col("side") >= F.col("opposite")).alias("is_column"),
        (F.col("size") < F.col("band_end")).alias("is_in_band"),
        *("band_end", "set_no", "copies", "shingles"),
    )
    output_schema = "set_no bigint, leads_to bigint, links bigint"
    return tiles.groupBy("band_end", "tile").applyInArrow(
        lambda tile: _compare_tile(tile, similarity), output_schema
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, threshold: float, chunk_sets: int
) -> DataFrame:
    """Materialize one row per document with its `identity`, its result columns and its component's `root` set id."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    docs = docs.select("doc_id", "text")
    similarity = Similarity.at_least(threshold)
    with temporary_folder(docs.sparkSession, "jaccard") as scratch_dir:
        sketches = store(
            _compute_sketches(docs, shingle_words, similarity), "sketches", scratch_dir
        )
        sets = store(_distinct_sets(sketches), "sets", scratch_dir)
        edges = store(
            _compare_tiles(
                docs, sets, shingle_words, similarity, chunk_sets, scratch_dir
            ),
            "results",
            scratch_dir,
        )
        roots = connected_components(
            edges.select("set_no", "leads_to").toDF("left", "right"), scratch_dir
        )

        linked = (
            sets.drop("bands")
            .join(
                edges.groupBy("set_no").agg(F.sum("links").alias("links")),
                "set_no",
                "left",
            )
            .join(roots.withColumnRenamed("node", "set_no"), "set_no", "left")
            .withColumn("root", F.coalesce("root", "set_no"))
        )
        linked = store(linked, "linked", scratch_dir)
        component_ids = store(
            linked.groupBy("root").agg(F.min("first_doc").alias("component_id")),
            "names",
            scratch_dir,
        )
        n_links = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
        by_digest = linked.join(component_ids, "root").select(
            "digest", "root", "component_id", n_links
        )
        components = HotKeys.of(linked, "digest", weight=F.col("copies")).join(
            sketches.drop("bands"), by_digest, "left"
        )
        component_id = F.when(F.col("size") > 0, F.col("component_id")).otherwise(
            F.col("identity.doc_id")
        )
        components = components.withColumn("component_id", component_id).fillna(
            0, "n_links"
        )
        return store(
            components.withColumnRenamed("size", "n_shingles").drop("digest"),
            "similar-texts",
        )


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    chunk_sets: int = CHUNK_SETS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row of `docs` (doc_id, text).

    Text is split into words on ASCII whitespace. Two rows are linked if the Jaccard similarity of their shingle
    sets is at least `threshold`. `n_links` counts the other rows linked to a row, including its duplicates.
    `component_id` is the smallest id in the connected component, or null if all its ids are null; sharing an id
    does not link rows. A text that is null or has no words has an empty set and no links. Other columns are
    ignored, and empty input produces empty output.

    The result is exact at any threshold, but below about 0.7 the blocking keys prune few pairs. Counting the links
    among `n` distinct, mutually similar texts takes n^2 / 2 comparisons, distributed over many tiles.
    """
    components = _assign_components(docs, shingle_words, threshold, chunk_sets)
    return components.select("identity.doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    chunk_sets: int = CHUNK_SETS,
) -> DataFrame:
    """Keep one unchanged row per component (the smallest id), plus each distinct document that has no words."""
    key_col = unique_column_name(docs, "identity")
    components = _assign_components(docs, shingle_words, threshold, chunk_sets)
    representatives = (
        components.filter(F.col("identity.doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("root", F.when(F.col("root").isNull(), F.col("identity")))
        .agg(F.min("identity").alias(key_col))
    )
    return deduplicate_by_key(
        docs.withColumn(key_col, _identity()),
        key_col,
        among=representatives.select(key_col),
    )
