"""Detect credentials in text using regex rules and formats learned from the rule matches.

A single scan extracts the matches of three rules, plus all other long tokens as candidates. The matches serve as
labelled examples: one automaton is inferred per kind, and a background automaton from the unlabelled candidates.
Each candidate is then scored by the log odds of a credential format, which detects keys with no preceding keyword.

The scan emits only a token's shape (its character classes). Secret values are never stored, collected or returned.
"""

import math
import re
import string
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.automata import Automaton
from tillstream.llm.tasks import store, sanitize_text, with_computed_columns
from tillstream.operators.relational import union_all

# Maps each kind to (pattern, minimum length of its `value` group). Spans with the same start are listed in this order.
RULES = {
    "assign": (
        re.compile(
            r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(?P<value>AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"(?P<value>[0-9a-f]{24,})"), 24),
}
# Matches 16 or more credential characters. A trailing period is treated as sentence punctuation and excluded.
LONG_TOKEN_PATTERN = re.compile(
    r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{15,}[A-Za-z0-9+/_=-]"
)
INFERRED = "inferred"

# A shape maps digits to 9, hex letters to a or A, and other letters to z or Z. Punctuation is unchanged.
SHAPE_TRANSLATION = str.maketrans(
    string.digits + string.ascii_letters,
    "9" * 10 + "a" * 6 + "z" * 20 + "A" * 6 + "Z" * 20,
)
SHAPE_ALPHABET = "9azAZ+/_.=-"
PLAIN_SHAPE_PATTERN = re.compile(r"9+|[AZ]+|[AZ]?[az]+")

EXAMPLES_PER_KIND = 1000
MAX_EXAMPLE_LENGTH = 128
MIN_LOG_ODDS = 12.0

CANDIDATES_SCHEMA = "candidates array<struct<kind: string, start: bigint, end: bigint, shape: string, draw: int>>"
SECRETS_SCHEMA = "secrets array<struct<kind: string, start: bigint, end: bigint, format: string, log_odds: double>>"


def _extract_candidates(text: str, with_keywords: bool) -> list[tuple]:
    spans = [
        (kind, *match.span("value"), match.start(0 if with_keywords else "value"))
        for kind, (pattern, min_length) in RULES.items()
        for match in pattern.finditer(text)
        if len(match["value"]) >= min_length
    ]
    spans.sort(key=lambda span: span[1])
    starts = [span[1] for span in spans]
    max_ends = list(accumulate((span[2] for span in spans), max, initial=0))
    token_spans = (match.span() for match in LONG_TOKEN_PATTERN.finditer(text))
    spans += [
        (None, start, end, start)
        for start, end in token_spans
        if max_ends[bisect_left(starts, end)] <= start
    ]
    spans.sort(key=lambda span: span[3])
    # `draw` is a deterministic sampling key, so duplicate texts count as one example. It leaks nothing about the token.
    return [
        (
            kind,
            span_start,
            end,
            text[start:end].translate(SHAPE_TRANSLATION),
            zlib.crc32(b"%d of %d" % (start, len(text))) >> 1,
        )
        for kind, start, end, span_start in spans
    ]


def find_candidates(docs: DataFrame, with_keywords: bool = False) -> DataFrame:
    """Add or replace `candidates`: all rule matches, plus long tokens that overlap no match (with a null `kind`).

    If `with_keywords` is set, an assignment's span starts at its keyword. Shapes and overlap checks always use only
    the value.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        return [
            [_extract_candidates(text, with_keywords) for text in texts.to_pylist()]
        ]

    return with_computed_columns(docs, CANDIDATES_SCHEMA, scan_batch, sanitize_text())


def _prior_log_likelihood(shape: str) -> float:
    """Return a shape's prior log likelihood. Plain words and numbers are likely even if absent from the examples."""
    if PLAIN_SHAPE_PATTERN.fullmatch(shape):
        return sum(
            count * math.log(count / len(shape)) for count in Counter(shape).values()
        )
    return -(len(shape) + 1) * math.log(len(SHAPE_ALPHABET) + 1)


@dataclass(frozen=True)
class Formats:
    """Automata over token shapes: one per credential kind, plus a background model for ordinary tokens."""

    credentials: dict[str, Automaton]
    ordinary: Automaton

    @classmethod
    def from_examples(cls, examples: Mapping[str | None, Sequence[str]]) -> "Formats":
        """Infer formats from tokens or shapes grouped by kind. The key None holds ordinary tokens."""

        def infer_automaton(tokens: Sequence[str]) -> Automaton:
            return Automaton.infer(
                (token.translate(SHAPE_TRANSLATION) for token in tokens), SHAPE_ALPHABET
            )

        kinds = sorted(kind for kind in examples if kind is not None)
        return cls(
            {kind: infer_automaton(examples[kind]) for kind in kinds},
            infer_automaton(examples.get(None, ())),
        )

    def judge(self, shape: str) -> tuple[str | None, float | None]:
        """Return a shape's most likely format and its log odds against the higher of the background and the prior."""
        if not self.credentials:
            return None, None
        likelihood, kind = max(
            (automaton.log_likelihood(shape), kind)
            for kind, automaton in self.credentials.items()
        )
        return kind, likelihood - max(
            self.ordinary.log_likelihood(shape), _prior_log_likelihood(shape)
        )


def learn_formats(
    candidates_df: DataFrame,
    examples_per_kind: int = EXAMPLES_PER_KIND,
    max_example_length: int = MAX_EXAMPLE_LENGTH,
) -> Formats:
    """Infer formats from a deterministic sample of `candidates`, limited in examples per kind and example length."""
    examples = candidates_df.select(F.inline("candidates")).filter(
        F.length("shape") <= max_example_length
    )
    distinct_examples = examples.select("kind", "draw", "shape").distinct()
    per_kind_dfs = (
        distinct_examples.filter(F.col("kind").eqNullSafe(kind))
        for kind in (*RULES, None)
    )
    sample = union_all(
        df.orderBy("draw", "shape").limit(examples_per_kind) for df in per_kind_dfs
    )
    shapes_by_kind = defaultdict(list)
    for kind, _, shape in sample.collect():
        shapes_by_kind[kind].append(shape)
    return Formats.from_examples(shapes_by_kind)


def score_candidates(
    candidates_df: DataFrame, formats: Formats, min_log_odds: float = MIN_LOG_ODDS
) -> DataFrame:
    """Replace `candidates` with `secrets`: all rule matches, plus `inferred` ones scoring at least `min_log_odds`."""

    def select_secrets(candidates: list[dict]) -> list[tuple]:
        scored = (
            (candidate, *formats.judge(candidate["shape"])) for candidate in candidates
        )
        return [
            (
                candidate["kind"] or INFERRED,
                candidate["start"],
                candidate["end"],
                best_format,
                log_odds,
            )
            for candidate, best_format, log_odds in scored
            if candidate["kind"] or (best_format and log_odds >= min_log_odds)
        ]

    def score_batch(candidate_lists: pa.Array) -> list[list]:
        return [list(map(select_secrets, candidate_lists.to_pylist()))]

    return with_computed_columns(
        candidates_df, SECRETS_SCHEMA, score_batch, F.col("candidates")
    ).drop("candidates")


def scan_for_secrets(
    docs: DataFrame,
    formats: Formats | None = None,
    min_log_odds: float = MIN_LOG_ODDS,
    with_keywords: bool = False,
) -> DataFrame:
    """Return `doc_id` and `secrets` for each row of `docs`. If `formats` is omitted, it is learned from `docs`.

    Each secret has a `kind`, `start` and exclusive `end` offsets in code points, and its most likely `format` with
    the corresponding `log_odds`. For `assign`, the span covers the value, or the full match including the keyword
    if `with_keywords` is set; only the value is scored. Secrets are sorted by start offset, then in `RULES` order.
    Texts and secrets are never truncated. A null or empty text has no secrets, and if no rule matches anywhere,
    none are inferred either. Duplicate rows get identical results, null ids are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    candidates_df = find_candidates(docs.select("doc_id", "text"), with_keywords).drop(
        "text"
    )
    if formats is None:
        candidates_df = store(candidates_df, "secret-candidates")
        formats = learn_formats(candidates_df)
    return score_candidates(candidates_df, formats, min_log_odds)
