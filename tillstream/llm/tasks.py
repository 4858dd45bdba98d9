"""Helpers for running this package's Python code in Spark tasks and materializing the results."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillstream
from tillstream.operators.relational import (
    unique_column_name,
    with_column_evaluated_once,
)
from tillstream.scratch import materialize, create_scratch_dir
from tillstream.session import settings
from tillstream.storage import Storage

# Splitting texts into words uses many times the batch size in memory, so keep batches well below Spark's 64 MB default.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 1024 * 1024

WRITE_CONF = {
    # Once a table is written, its shuffle files are no longer needed, even after executor loss.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.block.size": str(32 * 1024 * 1024),
}

_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship this library to the executors, and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    package_dir = Path(tillstream.__file__).parent
    # A library imported from an archive was shipped with --py-files, so the executors already have it.
    if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = (
        f"{create_scratch_dir(spark, 'code')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    Storage(spark, path).write_file(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def sanitize_text(column: str = "text") -> Column:
    """Make a text column safe to read in Python by replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def make_record_batch(schema: pa.Schema, columns: Iterable[Any]) -> pa.RecordBatch:
    """Build a record batch from one list, NumPy array or Arrow array per schema field."""
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def with_computed_columns(
    df: DataFrame,
    schema_ddl: str,
    compute_fn: Callable[..., Iterable[Any]],
    *inputs: Column,
) -> DataFrame:
    """Add the columns in `schema_ddl` by applying `compute_fn` to Arrow batches of `inputs`, evaluating each row once.

    Only the inputs are sent to Python, so column pruning and predicate pushdown still apply to the other columns.
    """
    prepare_session(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    @F.arrow_udf(schema_ddl)
    def computed(*arrays: pa.Array) -> pa.Array:
        return make_record_batch(schema, compute_fn(*arrays)).to_struct_array()

    result_col = unique_column_name(df, "computed")
    df = with_column_evaluated_once(df, result_col, computed(*inputs))
    return df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame,
    schema_ddl: str,
    transform_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence[Any]]],
) -> DataFrame:
    """Apply `transform_fn` to each partition's Arrow batches. It yields batches of columns matching `schema_ddl`."""
    prepare_session(df.sparkSession)
    schema = arrow_schema(schema_ddl)
    return df.mapInArrow(
        lambda batches: (
            make_record_batch(schema, columns) for columns in transform_fn(batches)
        ),
        schema_ddl,
    )


def rebatch(
    batches: Iterable[pa.RecordBatch],
    weight_fn: Callable[[pa.RecordBatch], np.ndarray],
    target_weight: int,
) -> Iterator[pa.RecordBatch]:
    """Regroup rows in order, ending each batch with the row at which its total weight reaches `target_weight`."""
    buffer, remaining = [], target_weight
    for batch in batches:
        cumulative_weights = np.cumsum(weight_fn(batch), dtype=np.int64)
        start = 0
        consumed = 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(cumulative_weights, consumed + remaining)) + 1,
                len(batch),
            )
            buffer.append(batch[start:end])
            remaining -= cumulative_weights[end - 1] - consumed
            start, consumed = end, cumulative_weights[end - 1]
            if remaining <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining = [], target_weight
    if buffer:
        yield pa.concat_batches(buffer)


def store(df: DataFrame, name: str, directory: str | None = None) -> DataFrame:
    """Materialize `df` to shared storage and clean up its shuffle files."""
    with settings(df.sparkSession, WRITE_CONF):
        return materialize(df, name, directory)


def deduplicate_by_key(
    docs: DataFrame, key_col: str, among: DataFrame | None = None
) -> DataFrame:
    """Keep the row with the largest `doc_id` for each value of `key_col`, optionally only for the keys in `among`.

    The key column is dropped. The other columns break ties, so the result is deterministic across task retries.
    Partial aggregation reduces a hot key to one row per task before the shuffle, which the join then reuses.
    """
    columns = {
        name: F.col("`" + name.replace("`", "``") + "`")
        for name in docs.columns
        if name != key_col
    }
    tiebreaker = F.to_json(
        F.struct(*(column for name, column in columns.items() if name != "text"))
    )
    row_col = unique_column_name(docs, "row")
    deduplicated = docs.groupBy(key_col).agg(
        F.max_by(F.struct(*columns.values()), F.struct("doc_id", tiebreaker)).alias(
            row_col
        )
    )
    return (
        deduplicated
        if among is None
        else deduplicated.join(among, key_col, "left_semi")
    ).select(f"{row_col}.*")
