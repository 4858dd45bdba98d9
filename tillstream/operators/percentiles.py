"""Exact percentiles of integer values, without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.relational import join_null_safe

BLOCK_BITS = 16


def build_ranked_histogram(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Build a histogram with one row per group and distinct non-null `value`.

    `frequency` is the value's row count and `last_rank` is the cumulative frequency in ascending order.
    `group_size` and `group_mean` describe the whole group. Ranks are accumulated within blocks of adjacent
    values and then across blocks, so even a group of all-distinct values is split across partitions.
    """
    histogram = (
        df.groupBy(*keys, value.cast("bigint").alias("value"))
        .agg(F.count("*").alias("frequency"))
        .filter(F.col("value").isNotNull())
        .withColumn("block", F.shiftright("value", BLOCK_BITS))
    )
    group_window = Window.partitionBy(*keys)
    block_stats = (
        histogram.groupBy(*keys, "block")
        .agg(
            F.sum("frequency").alias("size"),
            F.sum(F.col("value").cast("double") * F.col("frequency")).alias("sum"),
        )
        .select(
            *keys,
            "block",
            (F.sum("size").over(group_window.orderBy("block")) - F.col("size")).alias(
                "rows_before"
            ),
            F.sum("size").over(group_window).alias("group_size"),
            (F.sum("sum").over(group_window) / F.sum("size").over(group_window)).alias(
                "group_mean"
            ),
        )
    )
    rank_in_block = F.sum("frequency").over(
        Window.partitionBy(*keys, "block").orderBy("value")
    )
    return (
        join_null_safe(
            histogram.withColumn("last_rank", rank_in_block),
            block_stats,
            [*keys, "block"],
        )
        .withColumn("last_rank", F.col("rows_before") + F.col("last_rank"))
        .drop("block", "rows_before")
    )


def percentile(percent: int) -> Column:
    """Aggregate a ranked histogram to its nearest-rank percentile: the value at rank ceil(percent * n / 100)."""
    return F.min(
        F.when(
            F.col("last_rank") * 100 >= F.col("group_size") * percent, F.col("value")
        )
    )


def count_rows_where(condition: Column) -> Column:
    """Aggregate a ranked histogram to the number of source rows whose `value` meets the condition."""
    return F.sum(F.when(condition, F.col("frequency")).otherwise(0))


def sample_stddev() -> Column:
    """Aggregate a ranked histogram to its sample standard deviation, or null for a single observation."""
    sum_of_squares = F.sum(
        F.col("frequency") * F.pow(F.col("value") - F.col("group_mean"), 2)
    )
    return F.sqrt(F.try_divide(sum_of_squares, F.sum("frequency") - 1))
