"""Jobs that resolve bronze and silver tables through the catalog, without needing the lake's storage path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.relational import union_labelled
from tillstream.schemas import TOPICS
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.bronze import bronze_table
from tillstream.streaming.ingest import silver_table

LAYER_TABLES = (*map(bronze_table, TOPICS), *map(silver_table, TOPICS))
# Provenance columns added by a silver rebuild. Only the record's own fields are exported to the warehouse.
PROVENANCE_COLUMNS = ("is_corrupt", "corrupt_record", "producer_timestamp")


def read_by_name(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read all rows committed so far, refreshing the table first so Spark does not reuse a cached file listing."""
    spark.catalog.refreshTable(f"{database}.{table}")
    return spark.table(f"{database}.{table}")


def export_by_name(
    spark: SparkSession,
    database: str,
    warehouse: Warehouse,
    mode: str = "errorifexists",
) -> None:
    """Export each silver table in a catalog database to the warehouse table named after its topic."""
    silver_tables = {
        topic: read_by_name(spark, database, silver_table(topic)).drop(
            *PROVENANCE_COLUMNS
        )
        for topic in TOPICS
    }
    warehouse.export(silver_tables, mode)


def _describe_columns(df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(name).alias("filled_count"),
            F.count_distinct(name).alias("distinct_count"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def describe_tables(
    spark: SparkSession, database: str, tables: Sequence[str] = LAYER_TABLES
) -> DataFrame:
    """Profile the tables, returning each column's data type and exact row, non-null and distinct counts.

    The result covers the rows committed at the time of the call. Each table is scanned once.
    """
    profiles = {
        table: _describe_columns(read_by_name(spark, database, table))
        for table in tables
    }
    return union_labelled(profiles, "table_name")
