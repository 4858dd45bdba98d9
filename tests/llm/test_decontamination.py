import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, run_sql
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    row_counts,
    documents,
    generate_text,
    table,
    verified_row_counts,
)
from tillstream.llm import queries, sql
from tillstream.llm.decontamination import (
    WuManber,
    drop_contaminated,
    find_benchmark_passages,
)

ITEM_SCHEMA = "item_id bigint, text string"
PASSAGE = "a b c d e f g h i j k l"
ITEMS = [
    *[
        (9, PASSAGE),
        (10, PASSAGE),
        (10, PASSAGE),
        (11, "Short, item"),
        (12, "École"),
        (13, None),
        (14, "?!"),
    ],
    *[
        (None, "no id"),
        (15, " ".join(generate_text(0, 60_000).split()[-11:])),
        (16, "x " * 10),
    ],
]
ROWS = [
    *EDGE_CASE_ROWS,
    *[
        (20, "A-b_c d,e\nf  G h i j"),
        (21, "a b c d e f g h i"),
        (22, f"{PASSAGE} and {PASSAGE}"),
    ],
    *[
        (23, "a SHORT item; short items"),
        (24, "école"),
        (25, "ÉCOLE"),
        (26, "No id"),
        (27, "x " * 25),
    ],
]


def extract_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_overlap(text):
    words = extract_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, extract_words(text)) for item_id, text in ITEMS
    ):
        for window in (
            item_words[start : start + 10]
            for start in range(max(len(item_words) - 9, 1))
            if item_words
        ):
            for start in range(len(words)):
                if (
                    words[start] == window[0]
                    and words[start : start + len(window)] == window
                ):
                    hit_positions.update(range(start, start + len(window)))
                    item_ids.add(item_id)
    return (
        len(words),
        tuple(sorted(hit_positions)),
        tuple(sorted(map(str, item_ids - {None}))),
    )


WORDS = st.sampled_from([b"a", b"b", b"c"])


@settings(deadline=None, max_examples=300)
@given(
    st.sets(st.lists(WORDS, min_size=1, max_size=8).map(tuple), min_size=1),
    st.lists(WORDS),
    st.integers(0, 9),
)
def test_wu_manber_finds_all_occurrences(phrases, filler, position):
    words = (*filler[:position], *min(phrases), *filler[position:])
    expected = [
        (start, p)
        for start in range(len(words))
        for p in phrases
        if words[start : start + len(p)] == p
    ]
    assert sorted(WuManber(phrases).occurrences(words)) == sorted(expected)


@pytest.mark.parametrize(
    "max_broadcast_bytes", [10**6, 130], ids=["one block", "several blocks"]
)
def test_hits_match_brute_force_search(spark, max_broadcast_bytes):
    result = find_benchmark_passages(
        documents(spark, ROWS),
        table(spark, ITEMS, ITEM_SCHEMA),
        10,
        max_broadcast_bytes,
    )
    expected = Counter((doc_id, *brute_force_overlap(text)) for doc_id, text in ROWS)
    assert row_counts(result, "doc_id", "n_words", "hit_words", "item_ids") == expected


def test_preserves_uncontaminated_rows(spark):
    docs = documents(spark, ROWS)
    actual = verified_row_counts(
        drop_contaminated(docs, table(spark, ITEMS, ITEM_SCHEMA)), docs
    )
    assert actual == Counter(
        row for row in ROWS if row[0] not in (-7, 20, 22, 23, 25, 26, 27, 2**62)
    )


def test_handles_empty_tables(spark):
    assert drop_contaminated(
        documents(spark, ROWS), table(spark, [], ITEM_SCHEMA)
    ).count() == len(ROWS)
    assert find_benchmark_passages(
        documents(spark, []), table(spark, ITEMS, ITEM_SCHEMA)
    ).isEmpty()


def test_query_matches_reference_sql(spark, typical_data):
    assert_same_rows(
        queries.benchmark_overlap(spark, typical_data),
        run_sql(typical_data, sql.BENCHMARK_OVERLAP),
    )
