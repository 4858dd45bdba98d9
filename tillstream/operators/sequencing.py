"""Assign consecutive row numbers without moving all rows to a single partition."""

from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.relational import broadcast_if_small
from tillstream.scratch import materialize


class NumberedRows(NamedTuple):
    rows: DataFrame
    row_count: int


def with_sequence(
    df: DataFrame, name: str, scratch_dir: str | None = None
) -> NumberedRows:
    """Add a column `name` that numbers the rows consecutively from 0 in their current order.

    Rows are numbered within each partition, then offset by the row count of the preceding partitions. They are
    materialized between the two steps, because recomputation after an executor loss could reorder them and make
    the numbers inconsistent. Only one summary row per partition is collected to the driver.
    """
    id_columns = {
        "_task": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    indexed = materialize(df.withColumns(id_columns), "numbered", scratch_dir)
    partition_stats = sorted(
        indexed.groupBy("_task")
        .agg(F.min("_id").alias("first"), F.count("*").alias("n"))
        .collect()
    )
    *starts, row_count = accumulate((stats.n for stats in partition_stats), initial=0)
    offsets = pa.table(
        {
            "_task": pa.array(
                [stats["_task"] for stats in partition_stats], pa.int32()
            ),
            "_shift": pa.array(
                [start - stats.first for stats, start in zip(partition_stats, starts)],
                pa.int64(),
            ),
        }
    )
    joined = indexed.join(
        broadcast_if_small(df.sparkSession.createDataFrame(offsets)), "_task"
    )
    return NumberedRows(
        joined.select(*df.columns, (F.col("_id") + F.col("_shift")).alias(name)),
        row_count,
    )
