"""Payment method prediction.

The model is naive Bayes with a hierarchical prior. It starts from the chain-wide payment shares and multiplies
them by a lift for the order's country, store, amount and time of day. Fitting takes a single aggregation
over the orders and produces a small, interpretable table.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import to_local_ntz
from tillstream.functions.orders import size_band
from tillstream.operators.orders import (
    filter_by_listed_stores,
    filter_dated_orders,
    with_store_details,
)
from tillstream.operators.relational import broadcast_if_small, union_all
from tillstream.schemas import PAYMENT_METHODS, STORE_KEY_COLUMNS
from tillstream.scratch import materialize

# Output columns, in the same order as `PAYMENT_METHODS`.
PROBABILITY_COLUMNS = ("p_card", "p_cash", "p_mobile")

# Maps each factor to the parent factor whose shares serve as its prior.
PARENT_FACTOR = {
    "chain": None,
    "country": "chain",
    "store": "country",
    "amount": "chain",
    "daypart": "chain",
}

# Pseudo-count, in orders, that shrinks a level's shares towards its parent's.
PRIOR_ORDERS = 40


def filter_eligible_orders(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Return distinct dated orders from listed stores that have an id, a positive amount and a standard payment method."""
    valid_orders = orders.filter(
        F.col("order_id").isNotNull()
        & (F.col("total_amount") > 0)
        & F.col("payment_method").isin(*PAYMENT_METHODS)
    )
    return with_store_details(
        filter_dated_orders(filter_by_listed_stores(valid_orders, stores)).distinct(),
        stores,
        "time_zone",
    )


def _factor_levels() -> dict[str, Column]:
    """Map each factor to a string expression for the order's level of that factor."""
    local_ts = to_local_ntz(F.col("order_ts"), F.coalesce("time_zone", F.lit("UTC")))
    return {
        "chain": F.lit("all"),
        "country": F.col("country"),
        "store": F.concat_ws("/", *STORE_KEY_COLUMNS),
        "amount": size_band(F.col("total_amount"), bands_per_doubling=2).cast("string"),
        "daypart": F.floor(F.hour(local_ts) / 4).cast("string"),
    }


def fit_payment_model(orders: DataFrame) -> DataFrame:
    """Fit (factor, level, lifts) rows on the output of `filter_eligible_orders`, with one lift per payment method."""
    method_indices = range(len(PAYMENT_METHODS))
    count_exprs = [
        F.count_if(F.col("payment_method") == PAYMENT_METHODS[m]).alias(f"paid_{m}")
        for m in method_indices
    ]
    payment_counts = orders.groupBy(
        *(level.alias(factor) for factor, level in _factor_levels().items())
    ).agg(*count_exprs)
    payment_counts = materialize(payment_counts, "payment_counts")

    shares: dict[str, DataFrame] = {}
    for factor, parent in PARENT_FACTOR.items():
        level_counts = payment_counts.groupBy(
            F.col(factor).alias("level"), F.col(parent or factor).alias("parent")
        ).agg(F.array(*(F.sum(f"paid_{m}") for m in method_indices)).alias("paid"))
        if parent:
            level_counts = level_counts.join(
                shares[parent].select("level", "shares").toDF("parent", "prior"),
                "parent",
            )
        else:
            level_counts = level_counts.withColumn(
                "prior", F.lit([1 / len(method_indices)] * len(method_indices))
            )
        smoothed_total = sum(F.col("paid")[m] for m in method_indices) + PRIOR_ORDERS
        smoothed_shares = [
            (F.col("paid")[m] + PRIOR_ORDERS * F.col("prior")[m]) / smoothed_total
            for m in method_indices
        ]
        shares[factor] = level_counts.withColumn("shares", F.array(*smoothed_shares))

    lifts = F.zip_with("shares", "prior", lambda share, prior: share / prior).alias(
        "lifts"
    )
    return union_all(
        df.select(F.lit(factor).alias("factor"), "level", lifts)
        for factor, df in shares.items()
    )


def predict_payment(orders: DataFrame, model: DataFrame) -> DataFrame:
    """Add a probability column per payment method. Levels unseen in training get a neutral lift of 1."""

    def select_lifts(factor: str) -> DataFrame:
        return model.filter(F.col("factor") == factor).select(
            "level", F.col("lifts").alias(f"{factor}_lifts")
        )

    scored = orders.withColumn(
        "chain_lifts", select_lifts("chain").drop("level").scalar()
    )
    for factor, level in _factor_levels().items():
        if PARENT_FACTOR[factor]:
            scored = scored.withColumn("level", level).join(
                broadcast_if_small(select_lifts(factor)), "level", "left"
            )

    scores = [
        math.prod(
            F.coalesce(F.col(f"{factor}_lifts")[m], F.lit(1.0))
            for factor in PARENT_FACTOR
        )
        for m in range(len(PAYMENT_METHODS))
    ]
    return scored.select(
        *orders.columns,
        *(
            (score / sum(scores)).alias(name)
            for score, name in zip(scores, PROBABILITY_COLUMNS)
        ),
    )
