"""Histogram-based anomaly scoring of orders, per store.

Each feature is discretized into a few bins. An order's surprisal for a feature is the log ratio of the frequency of
the store's most common bin to that of the order's bin, and its score is the sum over all features. The method is
non-parametric, and a high score can be attributed to the feature that caused it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import to_local_ntz, parse_order_date
from tillstream.functions.measures import share_within
from tillstream.functions.orders import size_band, normalize_spelling
from tillstream.operators.baskets import aggregate_order_lines
from tillstream.operators.orders import with_store_details
from tillstream.operators.relational import broadcast_if_small, join_null_safe
from tillstream.operators.skew import HotKeys
from tillstream.schemas import PAYMENT_METHODS, STORE_KEY_COLUMNS
from tillstream.scratch import materialize, create_scratch_dir

FEATURES = ("amount", "basket", "hour", "payment", "balance")

# Pseudo-count, in orders, that shrinks a store's bin shares towards the chain-wide shares.
PRIOR_ORDERS = 100


def _feature_bins() -> dict[str, Column]:
    method = normalize_spelling(F.col("payment_method"), PAYMENT_METHODS)
    local_ts = to_local_ntz(
        parse_order_date(F.col("order_date")), F.coalesce("time_zone", F.lit("UTC"))
    )
    return {
        "amount": size_band(F.col("total_amount"), bands_per_doubling=1),
        "basket": size_band(F.coalesce("units", F.lit(0)), bands_per_doubling=1),
        "hour": F.floor(F.hour(local_ts) / 2),
        "payment": F.when(method.isin(*PAYMENT_METHODS), method).when(
            method.isNotNull(), "other"
        ),
        # Whether the amount charged is less than, equal to or greater than the sum of the order lines.
        "balance": F.signum(F.col("total_amount") - F.col("lines_total")),
    }


def extract_order_features(
    orders: DataFrame, items: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return distinct orders with a non-null id, with a bin column for each of the `FEATURES`."""
    orders = orders.dropna(subset="order_id")
    with_lines = HotKeys.of(orders, "order_id").join(
        orders.distinct(), aggregate_order_lines(items), "left"
    )
    return with_store_details(with_lines, stores, "time_zone").select(
        "order_id",
        "order_date",
        *STORE_KEY_COLUMNS,
        "payment_method",
        "total_amount",
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        *(
            F.coalesce(bin_expr.cast("string"), F.lit("unknown")).alias(feature)
            for feature, bin_expr in _feature_bins().items()
        ),
    )


def fit_surprisal_model(features: DataFrame) -> DataFrame:
    """Return one row per store, with a `surprises` map from `<feature>:<bin>` to surprisal for each bin seen there."""
    counts = (
        features.unpivot(STORE_KEY_COLUMNS, list(FEATURES), "trait", "band")
        .groupBy(*STORE_KEY_COLUMNS, "trait", "band")
        .count()
    )
    chain_shares = (
        counts.groupBy("trait", "band")
        .agg(F.sum("count").alias("count"))
        .select("trait", "band", share_within("count", "trait").alias("chain_share"))
    )
    # Leave-one-out: exclude the scored order from its bin count, so a one-off does not lower its own score.
    smoothed_count = F.col("count") - 1 + PRIOR_ORDERS * F.col("chain_share")
    surprisal = F.ln(
        F.max(smoothed_count).over(Window.partitionBy(*STORE_KEY_COLUMNS, "trait"))
        / smoothed_count
    )
    return (
        counts.join(chain_shares, ["trait", "band"])
        .select(
            *STORE_KEY_COLUMNS,
            F.struct(F.concat_ws(":", "trait", "band"), surprisal).alias("entry"),
        )
        .groupBy(*STORE_KEY_COLUMNS)
        .agg(F.map_from_entries(F.collect_list("entry")).alias("surprises"))
    )


def score_orders(orders: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each order with its per-feature surprisals, their sum as `score`, and the top feature as `main_reason`."""
    scratch_dir = create_scratch_dir(orders.sparkSession, "unusual-orders")
    features = materialize(
        extract_order_features(orders, items, stores), "traits", scratch_dir
    )
    model = materialize(fit_surprisal_model(features), "surprises", scratch_dir)
    surprisal_cols = {
        f"{feature}_surprise": F.col("surprises")[
            F.concat(F.lit(f"{feature}:"), feature)
        ]
        for feature in FEATURES
    }
    max_surprisal = F.greatest(*surprisal_cols)
    reasons = [
        F.when(F.col(f"{feature}_surprise") == max_surprisal, feature)
        for feature in FEATURES
    ]
    return (
        join_null_safe(features, broadcast_if_small(model), STORE_KEY_COLUMNS)
        .withColumns(surprisal_cols)
        .withColumn("score", sum(map(F.col, surprisal_cols)))
        .withColumn("main_reason", F.when(max_surprisal > 0, F.coalesce(*reasons)))
        .drop("surprises", *FEATURES)
    )
