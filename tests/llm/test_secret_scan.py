import math
import random
import re
import string
from collections import Counter
from hashlib import sha256
from itertools import product

import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    row_counts,
    documents,
    generate_text,
    read_rows,
    write_corpus,
)
from tillstream.llm import queries
from tillstream.llm.automata import Automaton
from tillstream.llm.secret_scan import Formats, find_candidates, scan_for_secrets


def fake_credential(alphabet, length, seed):
    """Generate a fake credential. All credentials in these tests are fake, whether generated or hard-coded."""
    return "".join(random.Random(seed).choices(alphabet, k=length))


HEX = "0123456789abcdef"
UPPER = string.ascii_uppercase + string.digits
FRAGMENTS = [
    "token",
    "API_key",
    "apikey",
    "Passwd",
    "ſecret",
    "toKen",
    "=",
    ":",
    " ",
    '"',
    "'",
    "\n",
    "é🙂",
    "AKIA",
]
FRAGMENTS += [
    fake_credential(HEX, 12, 0),
    fake_credential(HEX, 11, 1),
    "AKIA" + fake_credential(UPPER, 15, 2),
    "abc",
    "token=",
    "secret: ",
]


def reference_scan(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans_by_kind = [
        [
            m.span()
            for m in re.finditer(
                assignment_pattern, text or "", re.IGNORECASE | re.ASCII
            )
            if len(m[2]) >= 6
        ],
        [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20],
        [m.span() for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24],
    ]
    spans = sorted(
        (start, kind, end)
        for kind, spans in enumerate(spans_by_kind)
        for start, end in spans
    )
    serialized = ",".join(
        f"{('assign', 'access', 'hex')[kind]}:{start}:{end}"
        for start, kind, end in spans
    )
    return *map(len, spans_by_kind), sha256(serialized.encode()).hexdigest(), serialized


def test_state_merging_infers_grammar_from_examples():
    rng = random.Random(0)
    examples = ["xy" + "ab" * int(rng.expovariate(0.5)) for _ in range(3000)]
    automaton = Automaton.infer(examples, "abxy")
    assert len(automaton.steps) == 4
    assert automaton.log_likelihood("xy" + "ab" * 30) == pytest.approx(
        -0.5 * 30 + math.log(1 - math.exp(-0.5)), abs=1
    )
    assert automaton.log_likelihood("xyba") < automaton.log_likelihood("xyab") - 15
    strings = (
        "".join(symbols)
        for length in range(7)
        for symbols in product("abxy", repeat=length)
    )
    assert sum(math.exp(automaton.log_likelihood(s)) for s in strings) == pytest.approx(
        1 - math.exp(-1.5), abs=0.03
    )


def test_query_returns_all_rule_based_spans(spark, tmp_path, typical_data):
    rows = [
        *EDGE_CASE_ROWS,
        *((10_000 + n, fake_credential(FRAGMENTS, 30, n)) for n in range(500)),
    ]
    rows += [
        (20_000, f"{generate_text(0, 60_000)} token={fake_credential(HEX, 24, 3)}"),
        (20_001, "token=token: abcdef"),
    ]
    rows += read_rows(typical_data, "documents", "doc_id", "text")
    result = queries.secret_spans(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    actual = (
        (
            *row[:5],
            ",".join(s for s in row.spans.split(",") if not s.startswith("inferred")),
        )
        for row in result
    )
    assert Counter(actual) == Counter(
        (doc_id, *reference_scan(text)) for doc_id, text in rows
    )
    assert all(
        sum(row[kind] for row in result) > 10
        for kind in ("n_assign", "n_access", "n_hex")
    )


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    # These credentials are fake.
    expected = {
        "password=Hunter-2": "assign:0:17",
        'é🙂 {"API_Key" : "abcdef"}': "assign:5:23",
        f"token={fake_credential(HEX, 24, 0)}": "assign:0:30,hex:6:30",
        f"{fake_credential(HEX, 23, 0)}apikey: AKIA{fake_credential(UPPER, 16, 0)}": "hex:0:24,assign:23:51,access:31:51",
        "password = short": "",
    }
    result = queries.secret_spans(
        spark, write_corpus(tmp_path, documents=list(enumerate(expected)))
    )
    actual = [
        (row.spans, row.base_sha256) for row in result.orderBy("doc_id").collect()
    ]
    assert actual == [
        (spans, sha256(spans.encode()).hexdigest()) for spans in expected.values()
    ]


def test_keywords_are_excluded_by_default_and_do_not_affect_scores(spark):
    formats = Formats.from_examples(
        {"session": [fake_credential(HEX, 20, n) for n in range(100)]}
    )
    docs = documents(
        spark,
        [
            (
                1,
                f"token: {fake_credential(HEX, 20, 998)} {fake_credential(HEX, 20, 999)}",
            )
        ],
    )
    without_keywords = scan_for_secrets(docs, formats).first().secrets
    with_keywords = scan_for_secrets(docs, formats, with_keywords=True).first().secrets
    assert [secret[:3] for secret in without_keywords] == [
        ("assign", 7, 27),
        ("inferred", 28, 48),
    ]
    assert [secret[:3] for secret in with_keywords] == [
        ("assign", 0, 27),
        ("inferred", 28, 48),
    ]
    assert [secret[3:] for secret in with_keywords] == [
        secret[3:] for secret in without_keywords
    ]


def test_learned_formats_detect_bare_keys_and_ignore_long_words(spark):
    def make_key(seed):
        return "zq_" + fake_credential(string.ascii_letters + string.digits, 30, seed)

    def make_benign_text(seed):
        return f"{fake_credential(string.ascii_lowercase, 18, seed)} {fake_credential(string.digits, 16, seed)} mail{seed}.example.com."

    rows = [
        (
            n,
            f"{make_benign_text(n)} api_key: {make_key(n)} AKIA{fake_credential(UPPER, 16, n)}",
        )
        for n in range(200)
    ]
    bare_keys = [make_key(999), "ASIA" + fake_credential(UPPER, 16, 999)]
    unseen_words = f"Internationalization CONCEPTUALIZATIONS {'-' * 40}"
    text = f"é {bare_keys[0]}. {make_benign_text(999)} {unseen_words} ({bare_keys[1]})"
    secrets = (
        scan_for_secrets(documents(spark, [*rows, (999, text)]))
        .filter("doc_id = 999")
        .first()
        .secrets
    )
    actual = [
        (secret.kind, secret.format, text[secret.start : secret.end])
        for secret in secrets
    ]
    assert actual == [
        ("inferred", "assign", bare_keys[0]),
        ("inferred", "access", bare_keys[1]),
    ]


def test_learns_formats_from_known_credentials(spark):
    formats = Formats.from_examples(
        {"session": [fake_credential(HEX, 20, n) for n in range(100)]}
    )
    result = scan_for_secrets(
        documents(spark, [(1, f"see {fake_credential(HEX, 20, 999)}")]), formats
    ).first()
    assert [secret[:4] for secret in result.secrets] == [("inferred", 4, 24, "session")]


def test_candidates_mask_secret_values(spark):
    (candidate,) = (
        find_candidates(documents(spark, [(1, "password=Hunter-2")])).first().candidates
    )
    assert candidate[:4] == ("assign", 9, 17, "Zzzzaz-9")


def test_infers_no_secrets_without_training_examples(spark):
    # The only match is too long to be used as a training example.
    expected = Counter(
        (i, (("hex", 0, len(text), None, None),) if i == 8 else ())
        for i, text in EDGE_CASE_ROWS
    )
    assert (
        row_counts(scan_for_secrets(documents(spark, EDGE_CASE_ROWS)), "*") == expected
    )
    assert scan_for_secrets(documents(spark, [])).isEmpty()
