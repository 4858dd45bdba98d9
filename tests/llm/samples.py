"""Small synthetic datasets and helpers for testing the corpus operators."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.corpus import TABLE_SCHEMAS
from tillstream.llm.tasks import arrow_schema

# Names of the operators' output and intermediate columns, plus two names that require quoting.
CONFLICTING_COLUMNS = [
    *(
        "_piece",
        "bands",
        "block",
        "blocks",
        "bucket",
        "candidates",
        "component_id",
        "computed",
        "content",
        "count",
    ),
    *(
        "decoded",
        "digest",
        "entry",
        "entry_link",
        "group",
        "hit_words",
        "identity",
        "ids",
        "item_id",
        "keep_id",
    ),
    *(
        "kept",
        "key",
        "layout",
        "link",
        "more",
        "n_tokens",
        "n_words",
        "node",
        "part",
        "root",
        "row",
        "score",
    ),
    *(
        "secrets",
        "size",
        "slot",
        "text_digest",
        "toxic",
        "verdicts",
        "words",
        "a.b",
        "with space",
    ),
]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate reproducible random sentences of synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(vocabulary)}" + "." * (rng.random() < 0.1)
        for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (None, "A row without an id, and with some more words."),
    (None, None),
    (5, "The same row twice, word for word."),
    (5, "The same row twice, word for word."),
    (6, "An id that is used again"),
    (6, "for quite another text."),
    (
        -7,
        "ÉCOLE İstanbul ΟΔΟΣ é naïve 東京 🙂\x00 no break\x1c\x85 it's 12,5 <|endoftext|>!\n\n  end  ",
    ),
    (2**62, generate_text(0, 60_000)),
    (8, "ab" * 20_000),
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(_arrow_table(rows, schema), schema).repartition(3)


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame from `rows` and append `CONFLICTING_COLUMNS`, every other one null."""
    extra_columns = [
        F.lit(name if i % 2 else None).cast("string").alias(name)
        for i, name in enumerate(CONFLICTING_COLUMNS)
    ]
    return table(spark, rows, schema).select("*", *extra_columns)


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in `columns`, converting lists to tuples."""
    rows = df.select(*columns).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def verified_row_counts(filtered_df: DataFrame, input_df: DataFrame) -> Counter:
    """Assert that a filter preserved the schema and the columns added by `documents`, and count (doc_id, text) pairs."""
    assert filtered_df.dtypes == input_df.dtypes
    rows = filtered_df.collect()
    assert all(
        row[2:]
        == tuple(name if i % 2 else None for i, name in enumerate(CONFLICTING_COLUMNS))
        for row in rows
    )
    return Counter(row[:2] for row in rows)


def _arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = arrow_schema(schema)
    return pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields)


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus as Parquet and return its directory. Omitted tables are empty and omitted columns are null."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
