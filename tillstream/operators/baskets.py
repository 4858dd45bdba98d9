"""Market basket analysis.

A basket is the set of an order's item ids, so its size is bounded by the number of distinct items, not by the
order's line count. Identical baskets are aggregated into one weighted row before combinations are generated.
"""

from itertools import accumulate, count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.measures import share_within, total
from tillstream.operators.pricing import filter_on_menu
from tillstream.operators.relational import broadcast_if_small, union_all
from tillstream.scratch import materialize, temporary_folder, create_scratch_dir


def build_order_baskets(items: DataFrame) -> DataFrame:
    """Return (order_id, basket), where `basket` holds the distinct item ids in ascending order."""
    lines = items.dropna(subset=["order_id", "item_id"])
    return lines.groupBy("order_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("basket")
    )


def materialize_weighted_baskets(
    baskets: DataFrame, scratch_dir: str | None = None
) -> DataFrame:
    """Materialize the distinct baskets, each with its order count in `orders`."""
    return materialize(
        baskets.groupBy("basket").agg(F.count("*").alias("orders")),
        "baskets",
        scratch_dir,
    )


def _init_itemsets(baskets: DataFrame) -> DataFrame:
    return baskets.select(
        F.array().cast("array<bigint>").alias("item_set"),
        F.col("basket").alias("rest"),
        "orders",
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each (item_set, rest, orders) row by one item, using only later basket items to avoid duplicates."""
    return itemsets.select("*", F.posexplode("rest").alias("place", "item_id")).select(
        F.array_append("item_set", F.col("item_id")).alias("item_set"),
        F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
        "orders",
    )


def _count_itemsets(itemsets: DataFrame) -> DataFrame:
    return itemsets.groupBy("item_set").agg(F.sum("orders").alias("basket_count"))


def count_items(baskets: DataFrame) -> DataFrame:
    """Return (item_id, item_baskets) counts from weighted baskets."""
    return (
        baskets.select(F.explode("basket").alias("item_id"), "orders")
        .groupBy("item_id")
        .agg(F.sum("orders").alias("item_baskets"))
    )


def count_item_pairs(baskets: DataFrame) -> DataFrame:
    """Return (item_a, item_b, pair_baskets) counts from weighted baskets, with item_a < item_b.

    Pairs are aggregated map-side, so only one count per task and pair is shuffled.
    """
    return (
        _extend_itemsets(_init_itemsets(baskets))
        .select(
            F.col("item_set")[0].alias("item_a"),
            F.explode("rest").alias("item_b"),
            "orders",
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("orders").alias("pair_baskets"))
    )


def compute_pair_affinity(items: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for every pair of items that share a basket."""
    baskets = materialize_weighted_baskets(build_order_baskets(items))
    item_counts = count_items(baskets)
    count_ab, count_a, count_b, total_baskets = map(
        F.col, ["pair_baskets", "with_a", "with_b", "all_baskets"]
    )
    return (
        count_item_pairs(baskets)
        .join(item_counts.toDF("item_a", "with_a"), "item_a")
        .join(item_counts.toDF("item_b", "with_b"), "item_b")
        .withColumn("all_baskets", baskets.agg(F.sum("orders")).scalar())
        .select(
            "item_a",
            "item_b",
            count_ab,
            (count_ab / total_baskets).alias("support"),
            (count_ab / count_a).alias("confidence_ab"),
            (count_ab / count_b).alias("confidence_ba"),
            (
                count_ab
                / total_baskets
                / ((count_a / total_baskets) * (count_b / total_baskets))
            ).alias("lift"),
        )
    )


def find_frequent_itemsets(
    items: DataFrame, min_support: float = 0.005, min_baskets: int = 5
) -> DataFrame:
    """Find the itemsets of any size that meet both the `min_support` and `min_baskets` thresholds.

    Uses a level-wise (Apriori-style) search that extends only frequent itemsets. Unlike a prefix tree
    approach, it keeps only counts in memory and partitions the work by basket rather than by item.
    """
    scratch_dir = create_scratch_dir(items.sparkSession, "item-sets")
    baskets = materialize_weighted_baskets(build_order_baskets(items), scratch_dir)
    support = F.try_divide(
        "basket_count", F.lit(baskets.agg(total("orders")).first()[0])
    )
    is_frequent = (support >= min_support) & (F.col("basket_count") >= min_baskets)

    levels = []
    candidates = _init_itemsets(baskets)
    for size in count(1):
        candidates = _extend_itemsets(candidates)
        frequent = materialize(
            _count_itemsets(candidates).filter(is_frequent), f"size-{size}", scratch_dir
        )
        levels.append(frequent)
        # A frequent itemset at the next level requires size + 1 frequent subsets at this level.
        if frequent.count() <= size:
            break
        # Prune items that are in no frequent itemset. The array is bounded by the number of distinct items sold.
        frequent_items = (
            frequent.select(F.explode("item_set").alias("item_id"))
            .agg(F.collect_set("item_id"))
            .scalar()
        )
        extensible = (
            candidates.join(broadcast_if_small(frequent), "item_set", "left_semi")
            .withColumn("rest", F.array_intersect("rest", frequent_items))
            .filter(F.size("rest") > 0)
        )
        candidates = materialize(extensible, f"extensible-{size}", scratch_dir)

    return union_all(levels).select(
        F.array_join(F.col("item_set").cast("array<string>"), ",").alias("item_set"),
        F.size("item_set").alias("set_size"),
        "basket_count",
        support.alias("support"),
    )


def select_max_coverage_items(
    items: DataFrame, menu: DataFrame, max_items: int = 10
) -> DataFrame:
    """Greedily select menu items, at each step taking the one that appears in the most uncovered orders."""
    spark = items.sparkSession
    selected: dict[int, int] = {}
    with temporary_folder(spark, "reach") as scratch_dir:
        uncovered = materialize_weighted_baskets(
            build_order_baskets(filter_on_menu(items, menu)), scratch_dir
        )
        total_orders = uncovered.agg(total("orders")).first()[0]
        while len(selected) < max_items and sum(selected.values()) < total_orders:
            top_item = (
                count_items(uncovered)
                .orderBy(F.desc("item_baskets"), "item_id")
                .first()
            )
            selected[top_item.item_id] = top_item.item_baskets
            uncovered = uncovered.filter(~F.array_contains("basket", top_item.item_id))

    selection = {
        "pick_no": pa.array(range(1, len(selected) + 1), pa.int32()),
        "item_id": pa.array(list(selected), pa.int64()),
        "new_orders": pa.array(selected.values(), pa.int64()),
        "reached_orders": pa.array(accumulate(selected.values()), pa.int64()),
    }
    coverage = F.col("reached_orders") / total_orders
    return spark.createDataFrame(pa.table(selection)).withColumn(
        "reach_share", coverage
    )


def aggregate_order_lines(items: DataFrame) -> DataFrame:
    """Deduplicate lines and return the line count, units, total and unpriced line count per order id."""
    return (
        items.filter(F.col("order_id").isNotNull())
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum("total_price").alias("lines_total"),
            F.count_if(F.col("total_price").isNull()).alias("unpriced_lines"),
        )
    )


def compute_basket_size_distribution(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each country's distribution of orders by line count, with mean units and order value."""
    return (
        orders.dropna(subset="order_id")
        .select("order_id", "country")
        .distinct()
        .join(aggregate_order_lines(items), "order_id", "left")
        .fillna(0, ["line_count", "units", "lines_total"])
        .groupBy("country", "line_count")
        .agg(
            F.count("*").alias("order_count"),
            (F.sum("units") / F.count("*")).alias("mean_units"),
            (F.sum("lines_total") / F.count("*")).alias("mean_value"),
        )
        .withColumn("order_share", share_within("order_count", "country"))
        .select(
            "country",
            "line_count",
            "order_count",
            "order_share",
            "mean_units",
            "mean_value",
        )
    )
