"""Prepare orders for reporting: date parsing, store lookups, normalization and joins to order lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import parse_order_date, utc_day
from tillstream.functions.measures import total
from tillstream.functions.orders import global_store_id, normalize_spelling
from tillstream.operators.relational import (
    broadcast_if_small,
    first_row_per_key,
    union_labelled,
    with_column_evaluated_once,
)
from tillstream.schemas import COUNTRIES, PAYMENT_METHODS, STORE_KEY_COLUMNS


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a valid date, adding the `order_ts` timestamp and the UTC `order_day`."""
    return (
        with_column_evaluated_once(
            orders, "order_ts", parse_order_date(F.col("order_date"))
        )
        .filter(F.col("order_ts").isNotNull())
        .withColumn("order_day", utc_day(F.col("order_ts")))
    )


def deduplicate_stores(stores: DataFrame, *detail_columns: str) -> DataFrame:
    """Return one row per store with `detail_columns`, so that joins do not double-count sales."""
    if not detail_columns:
        return stores.select(*STORE_KEY_COLUMNS).distinct()
    columns = dict.fromkeys([*STORE_KEY_COLUMNS, "store_key", *detail_columns])
    return first_row_per_key(
        stores.select(*columns), STORE_KEY_COLUMNS, ["store_key"]
    ).select(*STORE_KEY_COLUMNS, *detail_columns)


def filter_by_listed_stores(df: DataFrame, stores: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(stores), STORE_KEY_COLUMNS, "left_semi")


def with_store_details(
    df: DataFrame, stores: DataFrame, *detail_columns: str
) -> DataFrame:
    """Add `detail_columns` from the store table. They are null for unlisted stores."""
    return df.join(
        broadcast_if_small(deduplicate_stores(stores, *detail_columns)),
        STORE_KEY_COLUMNS,
        "left",
    )


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union feeds by column name, adding a `feed` column that identifies each row's source."""
    return union_labelled(feeds, "feed")


def rejection_reason() -> Column:
    """Return the reason an order is rejected from reporting, or null if it is valid."""
    return (
        F.when(F.col("order_id").isNull(), "no_order_id")
        .when(F.col("store_id").isNull(), "no_store_id")
        .when(F.col("total_amount").isNull(), "no_total")
        .when(F.coalesce(F.trim("country"), F.lit("")) == "", "no_country")
        .when(parse_order_date(F.col("order_date")).isNull(), "bad_date")
    )


def rejected_orders(orders: DataFrame) -> DataFrame:
    return orders.withColumn("reason", rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Return distinct valid orders with normalized spellings, a parsed timestamp and a recomputed global id."""
    country = normalize_spelling(F.col("country"), COUNTRIES)
    payment_method = normalize_spelling(F.col("payment_method"), PAYMENT_METHODS)
    cleaned = orders.filter(rejection_reason().isNull()).select(
        "order_id",
        parse_order_date(F.col("order_date")).alias("order_ts"),
        "store_id",
        global_store_id(country, F.col("store_id")).alias("global_id"),
        country.alias("country"),
        F.nullif(payment_method, F.lit("")).alias("payment_method"),
        "total_amount",
    )
    return cleaned.distinct()


def aggregate_lines_by(
    items: DataFrame,
    orders: DataFrame,
    order_columns: Sequence[str],
    measures: Mapping[str, Column | str],
    line_columns: Sequence[str] = ("item_id",),
) -> DataFrame:
    """Sum `measures` over order lines, grouped by `order_columns` and `line_columns`.

    A line counts once for each distinct value of `order_columns` for its order id, so duplicate orders do not
    inflate the sums. Lines without a matching order are dropped. Both sides are pre-aggregated by order id to
    limit skew, so even an id that is on a third of all lines joins as one row per item.
    """
    line_totals = (
        items.filter(F.col("order_id").isNotNull())
        .groupBy("order_id", *line_columns)
        .agg(*(F.sum(column).alias(name) for name, column in measures.items()))
    )
    order_attributes = orders.select("order_id", *order_columns).distinct()
    return (
        line_totals.join(order_attributes, "order_id")
        .groupBy(*order_columns, *line_columns)
        .agg(*(total(name).alias(name) for name in measures))
    )


def sum_store_item_units(
    items: DataFrame, orders: DataFrame, stores: DataFrame, *extra_keys: str
) -> DataFrame:
    """Sum the `units` sold per listed store and item, counting only lines with a positive quantity."""
    sold_items = items.filter(F.col("item_id").isNotNull() & (F.col("quantity") > 0))
    return filter_by_listed_stores(
        aggregate_lines_by(
            sold_items, orders, [*STORE_KEY_COLUMNS, *extra_keys], {"units": "quantity"}
        ),
        stores,
    )
