from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    row_counts,
    documents,
    generate_text,
    verified_row_counts,
)
from tillstream.llm import queries, sql
from tillstream.llm.exact_dedup import TextIndex, drop_duplicates, mark_duplicates

ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + n, generate_text(n % 70, 12)) for n in range(100)),
    *((300 + n, "a third of all rows") for n in range(60)),
    *((400 + n, text) for n, text in enumerate(["one", "One ", "é", "é"])),
]


def expected_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return {
        text: (max((i for i in ids if i is not None), default=None), len(ids))
        for text, ids in groups.items()
    }


@pytest.mark.parametrize("key_bits", [62, 3], ids=["distinct keys", "colliding keys"])
def test_deduplicates_byte_identical_texts(spark, key_bits):
    docs = documents(spark, ROWS)
    groups = expected_duplicate_groups(ROWS)
    index = TextIndex.build(docs, bucket_bytes=4096, key_bits=key_bits)
    assert (index.entries.agg(F.max("link")).first()[0] > 5) == (key_bits == 3)

    expected = Counter(
        (i, text, *groups[text or ""], i == groups[text or ""][0]) for i, text in ROWS
    )
    assert (
        row_counts(
            mark_duplicates(docs, index),
            "doc_id",
            "text",
            "keep_id",
            "group_size",
            "kept",
        )
        == expected
    )
    actual = verified_row_counts(drop_duplicates(docs, index), docs)
    assert actual == Counter((keep_id, text) for text, (keep_id, _) in groups.items())


def test_index_directory_doubles_until_buckets_fit_and_reopened_index_supports_lookups(
    spark, tmp_path
):
    docs = documents(spark, [(n, f"{n:036}") for n in range(300)])
    TextIndex.build(docs, str(tmp_path), bucket_bytes=2000)
    index = TextIndex.open(spark, str(tmp_path))

    slots = index.directory.collect()
    assert sorted(slot.slot for slot in slots) == list(range(2**index.depth))
    assert len({slot.local_depth for slot in slots}) > 1
    slots_per_bucket = Counter(slot.bucket for slot in slots)
    assert all(
        slots_per_bucket[slot.bucket] == 2 ** (index.depth - slot.local_depth)
        for slot in slots
    )

    entries = index.entries.collect()
    bucket_by_slot = {slot.slot: slot.bucket for slot in slots}
    assert (
        len(entries) == 300
        and max(Counter(entry.bucket for entry in entries).values()) <= 20
    )
    assert all(
        entry.bucket == bucket_by_slot[entry.key >> index.key_bits - index.depth]
        for entry in entries
    )

    new_docs = documents(spark, [(1, f"{7:036}"), (2, "new"), (3, None)])
    assert verified_row_counts(index.unseen(new_docs), new_docs) == Counter(
        [(2, "new"), (3, None)]
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    index = TextIndex.build(docs)
    assert (
        mark_duplicates(docs, index).isEmpty()
        and drop_duplicates(docs, index).isEmpty()
    )


def test_query_matches_reference_sql_without_python_udfs(spark, typical_data):
    result = queries.exact_duplicates(spark, typical_data)
    assert_same_rows(result, run_sql(typical_data, sql.EXACT_DUPLICATES))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
