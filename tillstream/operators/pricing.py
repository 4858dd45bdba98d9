"""Maintain the menu and convert point-of-sale lines into priced lines and orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.orders import due_date, global_store_id, line_total
from tillstream.operators.relational import broadcast_if_small, last_row_per_key

# Composite key for grouping till lines into orders, since order ids can be reused.
ORDER_DETAIL_COLUMNS = [
    "order_id",
    "country",
    "store_id",
    "payment_method",
    "rung_at",
    "lead_minutes",
]


def price_lines(lines: DataFrame, menu: DataFrame, strict: bool = False) -> DataFrame:
    """Add `item_name`, `unit_price`, `total_price` and `on_menu` to lines with an item id and a quantity.

    Items that are not on the menu get a null name and prices, or fail the job if `strict` is set.
    """
    prices = menu.select(
        "item_id",
        "item_name",
        F.col("price").alias("unit_price"),
        F.lit(True).alias("on_menu"),
    )
    priced_lines = lines.join(broadcast_if_small(prices), "item_id", "left").select(
        *lines.columns,
        "item_name",
        "unit_price",
        line_total(F.col("quantity"), F.col("unit_price")).alias("total_price"),
        F.col("on_menu").isNotNull().alias("on_menu"),
    )
    if not strict:
        return priced_lines
    # Apply the check as a filter so that it still runs when the menu columns are pruned downstream.
    unknown_item_error = F.raise_error(
        F.format_string("item %s is not on the menu", "item_id")
    )
    return priced_lines.filter(
        F.when(F.col("on_menu"), True).otherwise(unknown_item_error)
    )


def assemble_orders(priced_lines: DataFrame) -> DataFrame:
    """Aggregate lines into orders by `ORDER_DETAIL_COLUMNS`. An order's total is null if any line is unpriced."""
    grouped_lines = priced_lines.filter(F.col("order_id").isNotNull()).groupBy(
        *ORDER_DETAIL_COLUMNS
    )
    return grouped_lines.agg(
        F.sum("total_price").alias("priced_total"),
        F.count("*").alias("line_count"),
        F.count_if(F.col("total_price").isNull()).alias("unpriced_lines"),
    ).select(
        "order_id",
        due_date(F.col("rung_at"), F.col("lead_minutes")).alias("order_date"),
        "store_id",
        global_store_id(F.col("country"), F.col("store_id")).alias("global_id"),
        "country",
        "payment_method",
        F.when(F.col("unpriced_lines") == 0, F.col("priced_total")).alias(
            "total_amount"
        ),
        "line_count",
        "unpriced_lines",
    )


def filter_on_menu(df: DataFrame, menu: DataFrame) -> DataFrame:
    """Keep rows whose `item_id` is on the menu."""
    return df.join(broadcast_if_small(menu), "item_id", "left_semi")


def with_max_item_id(menu: DataFrame) -> DataFrame:
    return menu.withColumn("max_item_id", menu.agg(F.max("item_id")).scalar())


def is_usable_price() -> Column:
    """Check whether a parsed price list line has an id, a name and a price."""
    return (
        F.col("item_id").isNotNull()
        & F.col("item_name").isNotNull()
        & F.col("price").isNotNull()
    )


def get_latest_prices(parsed_lines: DataFrame) -> DataFrame:
    """Build a menu from a price list, keeping the last valid line for each item id."""
    latest_prices = last_row_per_key(
        parsed_lines.filter(is_usable_price()), ["item_id"], ["line_no"]
    )
    return latest_prices.select(F.col("item_id").cast("bigint"), "item_name", "price")


def merge_menu(menu: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert `changes` into the menu, returning each item with its `old_price` and `merge_action`."""
    old, new = F.col("old"), F.col("new")
    entry = F.struct("item_name", "price")
    joined = menu.select("item_id", entry.alias("old")).join(
        changes.select("item_id", entry.alias("new")), "item_id", "full"
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return joined.select(
        "item_id",
        F.coalesce(new, old)["item_name"].alias("item_name"),
        F.coalesce(new, old)["price"].alias("price"),
        old["price"].alias("old_price"),
        action.alias("merge_action"),
    )
