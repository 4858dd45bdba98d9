"""Jobs that load the lake's curated tables. Each returns its main table as stored."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.facts import (
    get_latest_order_versions,
    build_order_documents,
    sales_facts,
)
from tillstream.operators.layers import from_silver
from tillstream.operators.message_checks import validate_messages
from tillstream.operators.orders import (
    clean_orders,
    filter_dated_orders,
    rejected_orders,
)
from tillstream.operators.pricing import is_usable_price, merge_menu, get_latest_prices
from tillstream.operators.relational import union_all
from tillstream.operators.sales import build_daily_dashboard
from tillstream.operators.skew import HotKeys
from tillstream.schemas import FEEDS, ITEMS, MENU_SCHEMA, ORDERS, POSITION_COLUMNS, Feed
from tillstream.scratch import materialize, temporary_folder
from tillstream.session import run_concurrently
from tillstream.sources.lake import Lake
from tillstream.sources.menu_csv import parse_menu_lines
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.ingest import read_silver


def refresh_dashboard(
    orders: DataFrame, items: DataFrame, warehouse: Warehouse, table: str = "dashboard"
) -> DataFrame:
    """Overwrite the daily dashboard table."""
    warehouse.write(build_daily_dashboard(orders, items), table, "overwrite")
    return warehouse.read(table)


def refresh_dashboard_from_silver(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Rebuild the daily dashboard table from the current contents of the silver tables."""
    orders, items = (
        from_silver(read_silver(lake, feed), feed) for feed in (ORDERS, ITEMS)
    )
    return refresh_dashboard(orders, items, warehouse)


def load_clean_orders(orders: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite `clean_orders` with the cleaned rows, and `rejected_orders` with the rejected rows and reasons."""
    cleaned, _ = run_concurrently(
        lake.spark,
        partial(lake.replace, clean_orders(orders), "clean_orders"),
        partial(lake.replace, rejected_orders(orders), "rejected_orders"),
    )
    return cleaned


def quarantine_messages(messages: DataFrame, lake: Lake) -> DataFrame:
    """Route each order and item message to `accepted_<topic>`, or to `quarantine` with its text and failure reason."""
    spark = lake.spark
    is_accepted = F.col("reason").isNull()
    with temporary_folder(spark, "quarantine") as temp_dir:

        def route_feed(feed: Feed) -> DataFrame:
            # Materializing the validation results is much cheaper than re-parsing the messages for the second table.
            validated = materialize(
                validate_messages(messages, feed), feed.topic, temp_dir
            )
            lake.replace(
                validated.filter(is_accepted).drop("value", "reason"),
                f"accepted_{feed.topic}",
            )
            return validated.filter(~is_accepted).select(
                *POSITION_COLUMNS, "value", "reason"
            )

        rejected = run_concurrently(
            spark, *(partial(route_feed, feed) for feed in FEEDS)
        )
        return lake.replace(union_all(rejected), "quarantine")


def load_sales_facts(
    items: DataFrame,
    orders: DataFrame,
    stores: DataFrame,
    menu: DataFrame,
    lake: Lake,
    days: Sequence[date] | None = None,
    list_orphans: bool = True,
) -> DataFrame:
    """Load `sales_facts`, overwriting only the partitions for `days` (by default, every day present in `orders`).

    Partitions that no longer have lines are overwritten too. Orders are filtered to these days before the join.
    Orphan lines have no order day and overwrite the `lines_without_order` table. Finding them requires scanning all
    order ids, so disable `list_orphans` to speed up a reload of a few days.
    """
    with temporary_folder(lake.spark, "sales-facts") as temp_dir:
        hot_keys, latest_orders = HotKeys.of(
            items, "order_id"
        ), get_latest_order_versions(orders)
        if days is None:
            days = _collect_order_days(filter_dated_orders(orders))
        else:
            latest_orders = latest_orders.filter(F.col("order_day").isin(*days))
        lines = materialize(
            hot_keys.join(
                items, materialize(latest_orders, "orders", temp_dir)
            ).distinct(),
            "lines",
            temp_dir,
        )
        empty_days = set(days) - set(_collect_order_days(lines))
        facts = lake.replace_partitions(
            sales_facts(lines, stores, menu), "sales_facts", "order_day", empty_days
        )
    if list_orphans:
        orphans = hot_keys.join(
            items,
            filter_dated_orders(orders).select("order_id").distinct(),
            "left_anti",
        )
        lake.replace(orphans.select(*items.columns).distinct(), "lines_without_order")
    return facts


def _collect_order_days(df: DataFrame) -> list[date]:
    return [day for (day,) in df.select("order_day").distinct().collect()]


def export_order_documents(
    orders: DataFrame, items: DataFrame, target_path: str
) -> DataFrame:
    """Write orders with their nested items as newline-delimited JSON. `target_path` must not already exist."""
    documents = build_order_documents(orders, items)
    documents.write.json(target_path, ignoreNullFields=False)
    return orders.sparkSession.read.schema(documents.schema).json(target_path)


def upsert_menu(menu: DataFrame, price_list: DataFrame, lake: Lake) -> DataFrame:
    """Upsert a price list of (line_no, line_text) rows into the lake's `menu` table, initialized from `menu`.

    Lines without a valid id, name and price are written to `unusable_menu_lines`.
    """
    lines = parse_menu_lines(price_list)
    table = lake.keyed_table(
        "menu", f"{MENU_SCHEMA}, old_price int, merge_action string", ["item_id"]
    )
    batch_id = table.next_batch_id()
    merged = merge_menu(table.read() if batch_id else menu, get_latest_prices(lines))
    run_concurrently(
        lake.spark,
        partial(table.upsert, merged, batch_id),
        partial(lake.replace, lines.filter(~is_usable_price()), "unusable_menu_lines"),
    )
    return table.read()
