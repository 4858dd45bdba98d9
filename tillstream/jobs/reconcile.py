"""Reconciliation checks that detect missing, duplicated or modified rows between consecutive layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.measures import total
from tillstream.operators.layers import filter_by_topics, to_bronze, to_silver
from tillstream.operators.relational import union_labelled
from tillstream.schemas import FEEDS, Feed
from tillstream.sources.lake import Lake
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.bronze import BronzeTable
from tillstream.streaming.ingest import SilverLayout, read_silver


def compare_tables(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return one row with both row counts and whether the tables contain the same rows, including duplicates.

    Row hashes are added for one table and subtracted for the other, which avoids shuffling the rows.
    """
    # xxhash64 skips nulls, so include each column's null flag in the hash.
    row_hash = F.xxhash64(*expected.columns, *map(F.isnull, expected.columns)).cast(
        "decimal(20,0)"
    )
    signed = expected.select(F.lit(1).alias("sign"), row_hash.alias("hash")).union(
        actual.select(F.lit(-1), row_hash)
    )
    return signed.agg(
        F.count_if(F.col("sign") > 0).alias("expected_rows"),
        F.count_if(F.col("sign") < 0).alias("stored_rows"),
        ((total("sign") == 0) & (total(F.col("sign") * F.col("hash")) == 0)).alias(
            "is_intact"
        ),
    )


def reconcile_layers(
    messages: DataFrame, lake: Lake, warehouse: Warehouse, unwrap: str = "decode"
) -> DataFrame:
    """Compare each layer of each order topic with the result recomputed from its upstream layer.

    Assumes that all layers have caught up and that `messages` is the complete input to bronze. Rows that have
    expired from bronze are reported as a mismatch.
    """

    def reconcile_feed(feed: Feed) -> DataFrame:
        bronze = BronzeTable(lake, feed.topic).read()
        silver = read_silver(lake, feed)
        comparisons = {
            "bronze": compare_tables(
                to_bronze(filter_by_topics(messages, feed.topic)), bronze
            ),
            "silver": compare_tables(
                to_silver(bronze, SilverLayout.of(lake, feed).feed, unwrap), silver
            ),
            "warehouse": compare_tables(silver, warehouse.read(feed.topic)),
        }
        return union_labelled(comparisons, "layer")

    return union_labelled({feed.topic: reconcile_feed(feed) for feed in FEEDS}, "topic")
