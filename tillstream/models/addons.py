"""Add-on item recommendations for partial baskets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.baskets import (
    count_items,
    build_order_baskets,
    count_item_pairs,
    materialize_weighted_baskets,
)
from tillstream.operators.pricing import filter_on_menu
from tillstream.operators.relational import broadcast_if_small, join_null_safe
from tillstream.operators.skew import HotKeys
from tillstream.scratch import materialize

# Pseudo-count added to each item's basket count to downweight chance co-occurrences of rare items.
PRIOR_BASKETS = 5

# Weight of overall item popularity, the fallback when a basket has no co-occurrence signal.
POPULARITY_WEIGHT = 0.05

# Scores are fixed-point integers (parts per billion), so sums do not depend on aggregation order.
SCORE_SCALE = 1_000_000_000


def _scale_score(fraction: Column) -> Column:
    return F.coalesce((fraction * SCORE_SCALE).cast("bigint"), F.lit(0)).alias("score")


def fit_addon_model(items: DataFrame, menu: DataFrame) -> DataFrame:
    """Return (given_item, item_id, score) rows that score menu item pairs by smoothed P(item_id | given_item).

    Rows with a null `given_item` hold popularity scores. They apply to every basket and make each menu item a candidate.
    """
    baskets = materialize_weighted_baskets(
        build_order_baskets(filter_on_menu(items, menu))
    )
    item_counts = count_items(baskets)
    directed_pairs = F.stack(F.lit(2), "item_a", "item_b", "item_b", "item_a").alias(
        "given_item", "item_id"
    )
    conditional_scores = (
        count_item_pairs(baskets)
        .select(directed_pairs, "pair_baskets")
        .join(item_counts.withColumnRenamed("item_id", "given_item"), "given_item")
        .select(
            "given_item",
            "item_id",
            _scale_score(
                F.col("pair_baskets") / (F.col("item_baskets") + PRIOR_BASKETS)
            ),
        )
    )
    popularity = F.col("item_baskets") / baskets.agg(F.sum("orders")).scalar()
    popularity_scores = menu.join(item_counts, "item_id", "left").select(
        "item_id", _scale_score(popularity * POPULARITY_WEIGHT)
    )
    return conditional_scores.unionByName(popularity_scores, allowMissingColumns=True)


def recommend_addons(baskets: DataFrame, model: DataFrame, top_k: int = 3) -> DataFrame:
    """Add `suggestions`: the `top_k` items not already in `basket`, by descending score.

    `basket` must be sorted. Each distinct basket is scored once, and the menu size bounds the number of candidates.
    """
    given_item = F.explode(F.array_append("basket", F.lit(None).cast("bigint"))).alias(
        "given_item"
    )
    ranked_items = F.sort_array(F.collect_list(F.struct(-F.col("score"), "item_id")))
    distinct_baskets = baskets.select("basket").distinct()
    suggestions = (
        join_null_safe(
            distinct_baskets.select("basket", given_item),
            broadcast_if_small(model),
            ["given_item"],
        )
        .filter(~F.array_contains("basket", F.col("item_id")))
        .groupBy("basket", "item_id")
        .agg(F.sum("score").alias("score"))
        .groupBy("basket")
        .agg(F.slice(ranked_items["item_id"], 1, top_k).alias("suggestions"))
    )
    with_suggestions = HotKeys.of(baskets, "basket").join(baskets, suggestions, "left")
    return with_suggestions.withColumn(
        "suggestions", F.coalesce("suggestions", F.array())
    )


def evaluate_leave_one_out(
    items: DataFrame, menu: DataFrame, model: DataFrame
) -> DataFrame:
    """Hold out one item from each order with multiple menu items and check whether the model recommends it."""
    partial_baskets = (
        filter_on_menu(items.dropna(subset="order_id"), menu)
        .groupBy("order_id")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("basket"),
            F.max(F.struct("order_item_id", "item_id"))["item_id"].alias(
                "hidden_item_id"
            ),
        )
        .filter(F.size("basket") > 1)
        .withColumn("basket", F.array_remove("basket", F.col("hidden_item_id")))
    )
    return recommend_addons(
        materialize(partial_baskets, "partial_baskets"), model
    ).select(
        "order_id",
        "hidden_item_id",
        "suggestions",
        F.array_contains("suggestions", F.col("hidden_item_id")).alias("is_hit"),
    )
