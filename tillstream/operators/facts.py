"""Row-level joins of orders and their lines. Lines may be heavily skewed toward a single order id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import utc_day
from tillstream.operators.orders import filter_dated_orders, with_store_details
from tillstream.operators.relational import broadcast_if_small, last_row_per_key
from tillstream.operators.skew import HotKeys
from tillstream.schemas import ITEMS, ORDERS, STORE_KEY_COLUMNS


def get_latest_order_versions(orders: DataFrame) -> DataFrame:
    """Return the timestamp, day, store and payment method of each order's latest version with a valid date."""
    detail_columns = ["order_ts", *STORE_KEY_COLUMNS, "payment_method"]
    latest = last_row_per_key(
        filter_dated_orders(orders)
        .dropna(subset="order_id")
        .select("order_id", *detail_columns),
        ["order_id"],
        detail_columns,
    )
    return latest.withColumn("order_day", utc_day(F.col("order_ts")))


def sales_facts(lines: DataFrame, stores: DataFrame, menu: DataFrame) -> DataFrame:
    """Add the store key, sales region and menu name to lines already joined to `get_latest_order_versions`."""
    return (
        with_store_details(lines, stores, "store_key", "sales_region")
        .join(
            broadcast_if_small(
                menu.select("item_id", F.col("item_name").alias("menu_name"))
            ),
            "item_id",
            "left",
        )
        .select(
            "order_item_id",
            "order_id",
            "item_id",
            "quantity",
            "total_price",
            "order_ts",
            "order_day",
            *STORE_KEY_COLUMNS,
            "payment_method",
            "store_key",
            "sales_region",
            "menu_name",
        )
    )


def build_order_documents(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each distinct order with its deduplicated lines nested in a sorted `lines` array.

    Lines are semi-joined to orders before aggregation, so arrays are built only for orders in the result.
    This avoids collecting the many lines that share the offline tills' placeholder id.
    """
    orders = orders.filter(F.col("order_id").isNotNull())
    line = F.struct(*(column for column in ITEMS.columns if column != "order_id"))
    lines_by_order = (
        HotKeys.of(items, "order_id")
        .join(items.distinct(), orders.select("order_id").distinct(), "left_semi")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list(line)).alias("lines"))
    )
    lines = F.coalesce("lines", F.array())
    documents = HotKeys.of(orders, "order_id").join(
        orders.distinct(), lines_by_order, "left"
    )
    return documents.select(
        *ORDERS.columns, F.size(lines).alias("line_count"), lines.alias("lines")
    )
