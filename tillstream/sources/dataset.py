"""Readers for the store chain's input directory. Each table is a Parquet file or directory named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstream import schemas
from tillstream.schemas import ITEMS, ORDERS, Feed
from tillstream.sources.lake import stream_files
from tillstream.sources.log import FileLog

TABLE_SCHEMAS = {
    "broker_log": schemas.MESSAGE_SCHEMA,
    "consumer_offsets": f"group_id string, {schemas.OFFSETS_SCHEMA}",
    "bronze_order_backlog": "raw_value string, producer_timestamp timestamp",
    "bronze_item_backlog": "raw_value string, producer_timestamp timestamp",
    "archive_files": "file_path string, file_text string",
    "store_orders": schemas.STORED_ORDERS_SCHEMA,
    "order_items": schemas.STORED_ITEMS_SCHEMA,
    "till_lines": schemas.TILL_LINES_SCHEMA,
    "menu": schemas.MENU_SCHEMA,
    "menu_file": "line_no bigint, line_text string",
    "stores": schemas.STORES_SCHEMA,
}
BACKLOG_TABLES = {
    ORDERS.topic: "bronze_order_backlog",
    ITEMS.topic: "bronze_item_backlog",
}


@dataclass(frozen=True)
class Dataset:
    """Input tables, read with explicit schemas to avoid triggering a Spark job for schema inference."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    @property
    def log(self) -> FileLog:
        return FileLog(self.spark, self.path("broker_log"))

    @property
    def messages(self) -> DataFrame:
        return self.read("broker_log")

    @property
    def consumer_offsets(self) -> DataFrame:
        return self.read("consumer_offsets")

    @property
    def archive_files(self) -> DataFrame:
        return self.read("archive_files")

    @property
    def orders(self) -> DataFrame:
        return self.read("store_orders")

    @property
    def items(self) -> DataFrame:
        return self.read("order_items")

    @property
    def till_lines(self) -> DataFrame:
        return self.read("till_lines")

    @property
    def menu(self) -> DataFrame:
        return self.read("menu")

    @property
    def menu_file(self) -> DataFrame:
        return self.read("menu_file")

    @property
    def stores(self) -> DataFrame:
        return self.read("stores")

    def backlog(self, feed: Feed) -> DataFrame:
        """Read a feed's backlog of unparsed bronze rows."""
        return self.read(BACKLOG_TABLES[feed.topic]).withColumnRenamed(
            "raw_value", "value"
        )

    def backlog_stream(self, feed: Feed) -> DataFrame:
        table = BACKLOG_TABLES[feed.topic]
        return stream_files(
            self.spark, self.path(table), TABLE_SCHEMAS[table]
        ).withColumnRenamed("raw_value", "value")
