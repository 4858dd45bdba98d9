import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    row_counts,
    documents,
    generate_text,
    read_rows,
    table,
    verified_row_counts,
)
from tillstream.llm import queries
from tillstream.llm.components import connected_components
from tillstream.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tillstream.llm.shingles import BitmapSignatureSets, Similarity


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"new{rng.random()}"
        ] * rng.randrange(2)
    return " ".join(words)


def numbered_words(start, stop):
    return " ".join(f"n{i}" for i in range(start, stop))


ROWS = [
    *EDGE_CASE_ROWS,
    *[
        (10, apply_random_edits(generate_text(0, 60_000), 50, 0)),
        (11, "ONE"),
        (12, "é"),
        (13, "É"),
        (2, ""),
        (None, generate_text(1, 100)),
    ],
    *(
        (100 + n, apply_random_edits(generate_text(1, 100), n % 5, n))
        for n in range(60)
    ),
    *((200 + n, generate_text(2, 40)) for n in range(50)),
    # A transitive chain whose endpoints share no shingles, and texts whose lengths span several size bands.
    *((300 + (7 * n) % 30, numbered_words(4 * n, 4 * n + 50)) for n in range(30)),
    *((400 + n, numbered_words(1000, 1005 + n)) for n in range(0, 60, 2)),
    # A Jaccard similarity of 8/10 is exactly at the threshold, and 7/9 is just below it.
    *[(500, numbered_words(2000, 2012)), (501, numbered_words(2000, 2014))],
    *[(502, numbered_words(3000, 3011)), (503, numbered_words(3000, 3013))],
    *(
        (600 + n, f"{generate_text(3, 60)} {generate_text(600 + n, 30)}")
        for n in range(30)
    ),
]


def brute_force_components(rows, shingle_size, threshold):
    """Return (doc_id, n_shingles, component_id, n_links) for each row by comparing all pairs."""
    word_lists = [(text or "").encode().lower().split() for _, text in rows]
    shingles = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, 1))
            if w
        }
        for w in word_lists
    ]
    components = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if (
            min_size > 0.5 * max_size
            and Fraction(
                overlap := len(shingles[a] & shingles[b]), min_size + max_size - overlap
            )
            >= threshold
        ):
            link_counts.update((a, b))
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (rows[i][0], len(shingles[i]), component_ids[i], link_counts[i])
        for i in range(len(rows))
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.integers(1, 400),
    st.floats(0, 1),
    st.sampled_from([0.3, 0.8, 0.9, 1.0]),
    st.integers(0, 10**6),
)
def test_pairs_at_minimum_similarity_pass_partition_and_bitmap_filters(
    overlap, split_ratio, threshold, seed
):
    similarity = Similarity.at_least(threshold)
    union = np.random.default_rng(seed).integers(
        0, 2**64, similarity.largest_partner(overlap), np.uint64
    )
    n_left_only = round(split_ratio * (len(union) - overlap))
    small, large = sorted(
        (np.sort(union[: n_left_only + overlap]), np.sort(union[n_left_only:])), key=len
    )

    band = next(band for band in similarity.bands(len(large)) if len(small) in band)
    (small_keys, n_extra_keys), (large_keys, _) = similarity.part_keys(
        small, band
    ), similarity.part_keys(large, band)
    assert len(set(small_keys) & set(large_keys)) > n_extra_keys

    sets = BitmapSignatureSets(pa.array([small.view(np.int64), large.view(np.int64)]))
    candidates = np.array([1])
    assert sets.overlap_bounds(0, candidates) >= sets.overlaps(0, candidates) == overlap
    assert sets.partners(0, candidates, similarity).tolist() == [1]


def test_bitmap_filter_prunes_unrelated_sets():
    sets = BitmapSignatureSets(
        pa.array(list(np.sort(np.random.default_rng(0).integers(0, 2**63, (50, 200)))))
    )
    assert sets.overlap_bounds(0, np.arange(1, 50)).max() < 140


def test_components_and_links_match_brute_force_with_small_chunks(spark):
    result = jaccard_components(documents(spark, ROWS), chunk_sets=4)
    assert row_counts(result, "*") == Counter(
        brute_force_components(ROWS, 5, Fraction(4, 5))
    )


def test_keeps_one_unchanged_row_per_component(spark):
    docs = documents(spark, ROWS)
    expected = {
        row
        for row, result in zip(ROWS, brute_force_components(ROWS, 5, Fraction(4, 5)))
        if row[0] == result[2]
    }
    actual = verified_row_counts(drop_near_duplicates(docs), docs)
    assert actual == Counter(expected)
    assert {doc_id for doc_id, _ in actual} & {500, 501, 502, 503} == {500, 502, 503}


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_path_and_star_graphs_each_form_one_component(spark, tmp_path):
    path_nodes = random.Random(0).sample(range(40), 40)
    edges = [
        *pairwise(path_nodes),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
    ]
    roots = connected_components(
        table(spark, edges, "left bigint, right bigint"), str(tmp_path)
    )
    assert row_counts(roots, "node", "root") == Counter(
        (n, n // 100 * 100) for n in (*range(1, 40), *range(101, 200))
    )


def test_query_matches_brute_force_components(spark, typical_data):
    expected = brute_force_components(
        read_rows(typical_data, "documents", "doc_id", "text"), 3, Fraction(9, 10)
    )
    assert row_counts(
        queries.near_duplicate_components(spark, typical_data), "*"
    ) == Counter(expected)
