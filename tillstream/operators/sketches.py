"""Approximate aggregations and sampling with bounded memory usage."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import utc_day
from tillstream.operators.baskets import build_order_baskets
from tillstream.operators.layers import parse_messages
from tillstream.operators.relational import join_null_safe
from tillstream.schemas import FEEDS

# 2^14 registers: about 16 kB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14

# 16 bits per id and 6 hashes give a false positive rate of about 0.4%.
BLOOM_IDS_PER_WORD = 4
BLOOM_NUM_HASHES = 6

TOP_K_MERGE_GROUPS = 64


def build_daily_order_sketches(messages: DataFrame) -> DataFrame:
    """Return the message count and a HyperLogLog `sketch` of order ids per order topic and day."""
    return (
        parse_messages(messages, *(feed.only("order_id") for feed in FEEDS))
        .dropna(subset="order_id")
        .groupBy("topic", utc_day(F.col("broker_ts")).alias("broker_day"))
        .agg(
            F.count("*").alias("message_count"),
            F.hll_sketch_agg(F.xxhash64("order_id"), HLL_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_orders_to_date(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct order counts per topic."""
    cumulative = F.hll_union_agg("sketch").over(
        Window.partitionBy("topic").orderBy("broker_day")
    )
    return sketches.withColumns(
        {
            "distinct_orders": F.hll_sketch_estimate("sketch"),
            "distinct_to_date": F.hll_sketch_estimate(cumulative),
        }
    ).drop("sketch")


def estimate_distinct_orders_between(
    sketches: DataFrame, start_date: str, end_date: str
) -> DataFrame:
    """Estimate distinct orders per topic over an inclusive date range."""
    return (
        sketches.filter(F.col("broker_day").between(start_date, end_date))
        .groupBy("topic")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_orders"))
    )


def estimate_order_value_quantiles(
    orders: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per store using mergeable quantile summaries."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "total_amount", [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    return (
        orders.dropna(subset="total_amount")
        .groupBy("country", "global_id")
        .agg(
            F.count("*").alias("order_count"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def estimate_frequent_baskets(
    items: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find complete baskets that account for at least `min_share` of all orders, using frequent-items sketches.

    The count error is less than `max_error` times the number of baskets, and no basket with a share below
    `min_share - max_error` is returned. Sketches are merged in two stages so that no single task receives them all.
    """
    # A sketch with m counters has an error of at most 3.5 / m of the row count; allow half of `max_error` each way.
    num_counters = math.ceil(3.5 / (max_error / 2))
    k = math.ceil(1 / (min_share - max_error))
    sketches = (
        build_order_baskets(items)
        .select(
            F.array_join(F.col("basket").cast("array<string>"), ",").alias("basket")
        )
        .groupBy(F.spark_partition_id() % TOP_K_MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(basket, {num_counters})").alias("sketch"),
            F.count("*").alias("n"),
        )
    )
    # Group by a constant so that empty input, which has no sketches to merge, produces no rows.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("n").alias("total_baskets"),
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {k})")
    return merged.select(
        F.inline(top_k).alias("basket", "basket_count"), "total_baskets"
    ).filter(
        F.col("basket_count") >= F.col("total_baskets") * (min_share - max_error / 2)
    )


def _bloom_word_index(order_id: Column, word_count: Column) -> Column:
    return F.pmod(F.xxhash64(order_id), word_count)


def _bloom_bitmask(order_id: Column) -> Column:
    digest = F.xxhash64(F.lit("bits"), order_id)
    mask = F.lit(0).cast("bigint")
    for hash_index in range(BLOOM_NUM_HASHES):
        bit_position = F.shiftright(digest, 6 * hash_index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
        )
    return mask


def build_order_bloom_filter(orders: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of order ids as a table of 64-bit words, using about three bytes per id.

    All bits for an id fall in one word, so a membership test is a regular join and the filter never has to fit
    on a single machine.
    """
    word_count = F.lit(orders.count() // BLOOM_IDS_PER_WORD + 1).cast("bigint")
    order_id = F.col("order_id")
    return (
        orders.filter(order_id.isNotNull())
        .groupBy(_bloom_word_index(order_id, word_count).alias("word_no"))
        .agg(F.bit_or(_bloom_bitmask(order_id)).alias("word"))
        .withColumn("word_count", word_count)
    )


def probe_order_bloom_filter(
    order_ids: DataFrame, bloom_filter: DataFrame
) -> DataFrame:
    """Add a `maybe_known` flag that is true for every id in `bloom_filter` and for a few false positives."""
    order_id = F.col("order_id")
    word_count = bloom_filter.select("word_count").limit(1).scalar()
    all_bits_set = F.col("word").bitwiseAND(_bloom_bitmask(order_id)) == _bloom_bitmask(
        order_id
    )
    return (
        order_ids.withColumn("word_no", _bloom_word_index(order_id, word_count))
        .join(bloom_filter, "word_no", "left")
        .select(
            *order_ids.columns,
            F.coalesce(all_bits_set, F.lit(False)).alias("maybe_known"),
        )
    )


def stratified_sample(
    orders: DataFrame, per_store: int = 20, seed: int = 0
) -> DataFrame:
    """Sample each store's distinct orders uniformly, adding a sampling `weight` for estimating store totals.

    Selects the rows with the smallest seeded hashes, so the result is independent of input order. Each
    task keeps only its top `per_store` rows for each store before the shuffle.
    """
    strata_columns = ["country", "global_id"]
    population = orders.filter(F.col("order_id").isNotNull()).distinct()
    row_hash = F.xxhash64(
        F.lit(seed).cast("bigint"), F.to_json(F.struct(*orders.columns))
    )
    window = Window.partitionBy(*strata_columns).orderBy(row_hash, *orders.columns)
    sampled = population.withColumn("sample_no", F.row_number().over(window)).filter(
        F.col("sample_no") <= per_store
    )
    stratum_sizes = population.groupBy(*strata_columns).agg(
        F.count("*").alias("stratum_size")
    )
    return join_null_safe(sampled, stratum_sizes, strata_columns).select(
        *strata_columns,
        "sample_no",
        "order_id",
        "order_date",
        "total_amount",
        "stratum_size",
        (F.col("stratum_size") / F.least("stratum_size", F.lit(per_store))).alias(
            "weight"
        ),
    )
