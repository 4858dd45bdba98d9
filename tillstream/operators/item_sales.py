"""Item sales by location and price. Window functions run on rows pre-aggregated by item, or by item and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.measures import share_within, top_value
from tillstream.functions.orders import line_total
from tillstream.operators.orders import (
    filter_by_listed_stores,
    filter_dated_orders,
    aggregate_lines_by,
    sum_store_item_units,
    with_store_details,
)
from tillstream.operators.relational import broadcast_if_small
from tillstream.schemas import STORE_KEY_COLUMNS

# An item gets the first class whose limit exceeds the cumulative revenue percentage of higher-ranked items.
REVENUE_CLASS_LIMITS = {"A": 80, "B": 95, "C": 100}


def get_top_items(sales: DataFrame, group_column: str, top_n: int) -> DataFrame:
    """Return the `top_n` rows by `units` per `group_column` value, breaking ties by lowest item id."""
    rank_window = Window.partitionBy(group_column).orderBy(F.desc("units"), "item_id")
    return sales.withColumn("item_rank", F.row_number().over(rank_window)).filter(
        F.col("item_rank") <= top_n
    )


def get_top_items_by_country(
    orders: DataFrame, items: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each country's best-selling items with their units and revenue."""
    measures = {"units": "quantity", "revenue": "total_price"}
    return get_top_items(
        aggregate_lines_by(
            items.dropna(subset="item_id"), orders, ["country"], measures
        ),
        "country",
        top_n,
    )


def classify_items_by_revenue(
    items: DataFrame, orders: DataFrame, stores: DataFrame
) -> DataFrame:
    """Classify each listed store's items by cumulative share of store revenue (ABC analysis)."""
    sales = aggregate_lines_by(
        items.dropna(subset="item_id"),
        orders,
        STORE_KEY_COLUMNS,
        {"revenue": "total_price"},
    )
    store_window = Window.partitionBy(*STORE_KEY_COLUMNS)
    store_total = F.sum("revenue").over(store_window)
    running_total = F.sum("revenue").over(
        store_window.orderBy(F.desc("revenue"), "item_id")
    )
    preceding_total = running_total - F.col("revenue")
    classes = [
        F.when(preceding_total * 100 < store_total * limit, name)
        for name, limit in REVENUE_CLASS_LIMITS.items()
    ]
    return filter_by_listed_stores(
        sales.filter(F.col("revenue") > 0), stores
    ).withColumns(
        {
            "cumulative_share": running_total / store_total,
            "revenue_class": F.coalesce(*classes),
        }
    )


def compute_regional_lift(
    items: DataFrame, orders: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute each item's regional share of units relative to its chain-wide share."""
    region_columns = ["country", "sales_region"]
    sales = (
        with_store_details(
            sum_store_item_units(items, orders, stores), stores, "sales_region"
        )
        .groupBy(*region_columns, "item_id")
        .agg(F.sum("units").alias("units"))
    )
    chain_units = sales.agg(F.sum("units")).scalar()
    return sales.withColumns(
        {
            "region_share": share_within("units", *region_columns),
            "chain_share": F.sum("units").over(Window.partitionBy("item_id"))
            / chain_units,
        }
    ).withColumn("lift", F.col("region_share") / F.col("chain_share"))


def compute_reprice_impact(
    items: DataFrame, orders: DataFrame, menu: DataFrame, price_changes: DataFrame
) -> DataFrame:
    """Value each store's historical sales at current menu prices and with `price_changes` applied."""
    prices = menu.select("item_id", "price").join(
        price_changes.select("item_id", F.col("price").alias("next_price")),
        "item_id",
        "left",
    )
    measures = {
        "units": "quantity",
        "current_revenue": line_total(F.col("quantity"), F.col("price")),
        "next_revenue": line_total(
            F.col("quantity"), F.coalesce("next_price", "price")
        ),
    }
    lines = items.dropna(subset="quantity").join(broadcast_if_small(prices), "item_id")
    store_totals = aggregate_lines_by(
        lines, orders, STORE_KEY_COLUMNS, measures, line_columns=()
    )
    return store_totals.withColumn(
        "change_ratio", F.try_divide("next_revenue", "current_revenue")
    )


def compute_daily_prices(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each item's daily `units` and most frequent `unit_price`, using each order's earliest day."""
    order_days = (
        filter_dated_orders(orders)
        .groupBy("order_id")
        .agg(F.min("order_day").alias("order_day"))
    )
    measures = {"lines": F.lit(1), "units": "quantity"}
    priced_lines = items.dropna(subset=["item_id", "unit_price"])
    return (
        aggregate_lines_by(
            priced_lines,
            order_days,
            ["order_day"],
            measures,
            line_columns=("item_id", "unit_price"),
        )
        .groupBy("item_id", "order_day")
        .agg(
            top_value("unit_price", "lines").alias("unit_price"),
            F.sum("units").alias("units"),
        )
    )


def build_price_history(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Build each item's price validity periods (SCD Type 2). Days without sales do not end a period."""
    item_window = Window.partitionBy("item_id").orderBy("order_day")
    price_changed = ~F.col("unit_price").eqNullSafe(
        F.lag("unit_price").over(item_window)
    )
    periods = (
        compute_daily_prices(items, orders)
        .withColumn("changed_on", F.when(price_changed, F.col("order_day")))
        .withColumn("valid_from", F.max("changed_on").over(item_window))
        .groupBy("item_id", "valid_from", "unit_price")
        .agg(F.count("*").alias("sales_days"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("item_id").orderBy("valid_from")
    )
    return periods.select(
        "item_id", "valid_from", valid_to.alias("valid_to"), "unit_price", "sales_days"
    )


def estimate_price_elasticity(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Fit a least squares regression of log daily unit share on log daily price for each item.

    Using share instead of units controls for effects common to all items, such as day of week and growth.
    """
    valid_lines = items.filter((F.col("quantity") > 0) & (F.col("unit_price") > 0))
    daily_prices = compute_daily_prices(valid_lines, orders).withColumns(
        {
            "log_price": F.ln("unit_price"),
            "log_share": F.ln(share_within("units", "order_day")),
        }
    )
    price_levels = F.count_distinct("unit_price")
    return daily_prices.groupBy("item_id").agg(
        F.count("*").alias("sales_days"),
        price_levels.alias("price_levels"),
        F.when(price_levels > 1, F.regr_slope("log_share", "log_price")).alias(
            "elasticity"
        ),
        F.when(price_levels > 1, F.regr_intercept("log_share", "log_price")).alias(
            "intercept"
        ),
    )
