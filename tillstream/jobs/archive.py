"""Backfill and compaction jobs that read the raw archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.archive import (
    ARCHIVE_PARTITION_COLUMNS,
    extract_archive_partitions,
    build_compaction_report,
    find_missing_orders,
    split_lines,
)
from tillstream.operators.layers import with_silver_types
from tillstream.schemas import ORDERS
from tillstream.sources.archive import read_compacted, write_compacted
from tillstream.sources.batch_tables import BATCH_ID_COLUMN
from tillstream.sources.lake import Lake, write_empty_partition


def backfill_orders(
    archive_files: DataFrame, orders: DataFrame, lake: Lake
) -> DataFrame:
    """Append archived orders missing from the lake's `orders` table and return the appended rows.

    The table is initialized from `orders`. Backfilled rows record the path of their source archive file.
    """
    table = lake.batch_table("orders", f"{ORDERS.typed_schema}, file_path string")
    table.append(
        with_silver_types(orders, ORDERS).withColumn(
            "file_path", F.lit(None).cast("string")
        ),
        0,
    )
    batch_id = max(table.batch_ids()) + 1
    table.append(find_missing_orders(archive_files, table.read()), batch_id)
    return table.read([batch_id]).drop(BATCH_ID_COLUMN)


def compact_archive(archive_files: DataFrame, target_path: str) -> DataFrame:
    """Compact all lines into a few large files per topic and day under `target_path` and return a report.

    Every partition with a source file is overwritten, even if all of its source files are empty.
    """
    spark = archive_files.sparkSession
    daily_files = extract_archive_partitions(archive_files)
    write_compacted(split_lines(daily_files), target_path)
    partitions = daily_files.groupBy(*ARCHIVE_PARTITION_COLUMNS).agg(
        F.count_if(F.col("file_text").rlike(r"[^\n]")).alias("full_files")
    )
    for partition in (
        partitions.filter(F.col("full_files") == 0)
        .select(*ARCHIVE_PARTITION_COLUMNS)
        .collect()
    ):
        write_empty_partition(spark, target_path, partition.asDict())
    return build_compaction_report(daily_files, read_compacted(spark, target_path))
