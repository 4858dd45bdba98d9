"""Readers for CSV price lists with an `Id,Item,Price` header, an optional byte order mark and zero-padded IDs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.orders import parse_strict_int
from tillstream.operators.pricing import get_latest_prices

# Read numbers as strings and validate them later, so a malformed value does not affect the record's other fields.
CSV_SCHEMA = "Id string, Item string, Price string"

# Quotes are escaped by doubling them; backslashes are literal.
CSV_DIALECT = {"quote": '"', "escape": '"'}


def _menu_columns(fields: Column) -> list[Column]:
    return [
        parse_strict_int(fields["Id"]).alias("item_id"),
        F.nullif(fields["Item"], F.lit("")).alias("item_name"),
        parse_strict_int(fields["Price"]).alias("price"),
    ]


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    raw_df = spark.read.options(**CSV_DIALECT).csv(path, schema=CSV_SCHEMA, header=True)
    return raw_df.select(*_menu_columns(F.struct(*raw_df.columns)))


def read_menu(spark: SparkSession, path: str) -> DataFrame:
    """Read (item_id, item_name, price) from each non-empty CSV line. Missing, empty and malformed fields are null."""
    # Spark's CSV reader skips whitespace-only lines, but they count as records with an invalid ID.
    whitespace_rows = (
        spark.read.text(path).filter(F.col("value").rlike(r"\A[\x00-\x20]+\z")).select()
    )
    return _read_records(spark, path).unionByName(
        whitespace_rows, allowMissingColumns=True
    )


def read_price_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV price list, keeping the last valid record for each item ID."""
    file_position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    )
    return get_latest_prices(
        _read_records(spark, path).withColumn("line_no", file_position)
    )


def parse_menu_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed menu columns to a file's (line_no, line_text) rows, dropping the header and empty lines."""
    header_line_no = lines.agg(F.min("line_no")).scalar()
    records = lines.filter(
        (F.col("line_no") > header_line_no) & (F.col("line_text") != "")
    )
    return records.select(
        "*", *_menu_columns(F.from_csv("line_text", CSV_SCHEMA, CSV_DIALECT))
    )
