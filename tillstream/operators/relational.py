"""Relational helpers that the DataFrame API does not provide."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# On-disk size. Narrow rows take about eight times as much space in an in-memory hash table.
MAX_BROADCAST_BYTES = 8 * 1024 * 1024


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if Spark's file-based size estimate is at most `MAX_BROADCAST_BYTES`.

    Intended for lookups by store, item or partition, whose skewed, low-cardinality keys shuffle poorly. Larger
    tables are returned without a hint and use a regular join.
    """
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(table) if estimated_bytes <= MAX_BROADCAST_BYTES else table


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_labelled(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union tables with `union_all`, prepending a `label_column` that names each row's source table."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in tables.items()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on `keys` using null-safe equality. Each join key appears once in the result."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by `order_by` ascending with nulls first."""
    return _select_row_per_key(df, keys, order_by, F.min)


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by `order_by` ascending with nulls first."""
    return _select_row_per_key(df, keys, order_by, F.max)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    # Aggregate instead of using a window, so each task reduces a hot key to one row before the shuffle. The
    # remaining columns break ties, which keeps the result deterministic across task retries.
    tiebreakers = [column for column in df.columns if column not in (*keys, *order_by)]
    aggregated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *tiebreakers)).alias("_picked")
    )
    return aggregated.select(*keys, "_picked.*").select(*df.columns)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    Predicate pushdown inlines a projected expression into the filter, which would reparse a message for each
    field tested. Passing the column through a generator (`explode`) prevents this.
    """
    return df.withColumn(name, expression).withColumn(name, F.explode(F.array(name)))
