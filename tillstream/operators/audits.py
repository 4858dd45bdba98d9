"""Data quality checks that validate stored orders and items against each other, the menu and the store list."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.measures import join_matching_names, top_value, total
from tillstream.functions.orders import global_store_id, line_total
from tillstream.operators.baskets import aggregate_order_lines
from tillstream.operators.orders import filter_dated_orders, with_store_details
from tillstream.operators.relational import broadcast_if_small
from tillstream.operators.sessions import (
    aggregate_by_time_slot,
    time_slot,
    with_session_start,
)
from tillstream.schemas import STORE_KEY_COLUMNS
from tillstream.scratch import materialize

SALTS_PER_SLOT = 1024


def reconcile_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Reconcile the reported total with the sum of line totals for each order id in either table."""
    versions = (
        orders.filter(F.col("order_id").isNotNull())
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count("*").alias("order_versions"),
            F.when(F.count("*") == 1, F.max("total_amount")).alias("total_amount"),
        )
    )
    status = (
        F.when(F.col("order_versions") == 0, "no_order")
        .when(F.col("line_count") == 0, "no_items")
        .when(F.col("order_versions") > 1, "conflict")
        .when(F.col("total_amount").isNull() | (F.col("unpriced_lines") > 0), "unknown")
        .when(F.col("total_amount") != F.col("lines_total"), "mismatch")
        .otherwise("ok")
    )
    joined = versions.join(aggregate_order_lines(items), "order_id", "full")
    return joined.fillna(0, ["order_versions", "line_count"]).select(
        "order_id",
        "order_versions",
        "line_count",
        "total_amount",
        "lines_total",
        (F.col("total_amount") - F.col("lines_total")).alias("difference"),
        status.alias("status"),
    )


def find_id_conflicts(df: DataFrame, id_column: str) -> DataFrame:
    """Classify duplicate ids as `redelivered` (identical rows) or `reused`, and list the columns that differ.

    Duplicates are rare, so they are found from the id column alone, and only their rows are compared.
    """
    value_columns = [column for column in df.columns if column != id_column]

    def has_multiple_values(column: str) -> Column:
        partly_null = F.count(column).between(1, F.count("*") - 1)
        return partly_null | (F.min(column) != F.max(column))

    duplicate_ids = materialize(
        df.groupBy(id_column).count().filter(F.col("count") > 1), "repeated_ids"
    )
    versions = (
        df.join(broadcast_if_small(duplicate_ids), id_column, "left_semi")
        # Grouping by the columns directly would reuse the join's partitioning, leaving a hot key in one task.
        .groupBy(F.struct(*df.columns).alias("version"))
        .agg(F.count("*").alias("_copies"))
        .select("version.*", "_copies")
    )
    return versions.groupBy(F.col(id_column).alias("record_id")).agg(
        F.sum("_copies").alias("row_count"),
        F.count("*").alias("versions"),
        F.when(F.count("*") == 1, "redelivered").otherwise("reused").alias("kind"),
        join_matching_names(
            {column: has_multiple_values(column) for column in value_columns}
        ).alias("differing_columns"),
    )


def audit_line_prices(items: DataFrame, menu: DataFrame) -> DataFrame:
    """Count the order lines per item id that do not match the menu or have an invalid total or quantity.

    Lines are pre-aggregated by item name and unit price to keep the menu join small.
    """
    quantity = F.col("quantity")
    unit_price = F.col("unit_price")
    menu_price = F.col("price")
    line_stats = items.groupBy("item_id", "item_name", "unit_price").agg(
        F.count("*").alias("lines"),
        F.sum(quantity).alias("units"),
        F.count_if(F.col("total_price") != line_total(quantity, unit_price)).alias(
            "wrong_totals"
        ),
        F.count_if(quantity.isNull() | ~quantity.between(1, 3)).alias("odd_quantities"),
    )
    menu_lookup = menu.select(
        "item_id",
        F.col("item_name").alias("menu_name"),
        "price",
        F.lit(1).alias("listed"),
    )
    return (
        line_stats.join(menu_lookup, "item_id", "full")
        .groupBy("item_id")
        .agg(
            (F.count("listed") > 0).alias("on_menu"),
            total("lines").alias("line_count"),
            total(
                F.when(F.col("item_name") != F.col("menu_name"), F.col("lines"))
            ).alias("name_mismatches"),
            total(F.when(unit_price != menu_price, F.col("lines"))).alias(
                "price_mismatches"
            ),
            total("wrong_totals").alias("total_mismatches"),
            total("odd_quantities").alias("odd_quantities"),
            total(F.col("units") * (unit_price.cast("bigint") - menu_price)).alias(
                "price_gap"
            ),
        )
    )


def audit_store_ids(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Check each (country, store_id, global_id) for an incorrect or shared global id and an unlisted store."""
    store_ids = orders.groupBy(*STORE_KEY_COLUMNS, "global_id").agg(
        F.count("*").alias("order_count")
    )
    countries = F.collect_set("country").over(Window.partitionBy("global_id"))
    expected_id = global_store_id(F.col("country"), F.col("store_id"))
    return with_store_details(store_ids, stores, "store_key").select(
        *store_ids.columns,
        expected_id.alias("expected_id"),
        F.coalesce(F.col("global_id") == expected_id, F.lit(False)).alias("id_ok"),
        F.when(F.col("global_id").isNull(), 0)
        .otherwise(F.size(countries))
        .cast("bigint")
        .alias("countries_sharing"),
        F.col("store_key").isNotNull().alias("is_listed"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column as a string: null, empty and distinct counts, maximum length and most frequent value."""
    value = F.col("value")
    frequency = F.col("frequency")
    frequencies = (
        df.select(*(F.col(column).cast("string") for column in df.columns))
        .unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("frequency"))
    )
    # Add a zero-count row per column so that an empty table still gets a profile.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)), F.lit(None), F.lit(0)
    )
    return (
        frequencies.union(zero_counts)
        .groupBy("column_name")
        .agg(
            total(frequency).alias("row_count"),
            total(F.when(value.isNull(), frequency)).alias("null_count"),
            total(F.when(value == "", frequency)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            top_value("value", "frequency").alias("top_value"),
            F.max(F.when(value.isNull(), 0).otherwise(frequency)).alias("top_count"),
        )
    )


def find_double_charges(orders: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Find sessions of closely spaced orders with different ids but the same store, payment method and amount.

    Sessions are built from time slots and joined back to the orders, which avoids pairwise comparisons.
    The join key is salted with a hash of the order id, so even a single hot slot is spread across tasks.
    """
    keys = [*STORE_KEY_COLUMNS, "payment_method", "total_amount"]
    charges = filter_dated_orders(
        orders.dropna(subset=["order_id", *keys]).filter(F.col("total_amount") > 0)
    )
    salt = F.pmod(F.xxhash64("order_id"), F.lit(SALTS_PER_SLOT)).alias("piece")
    charges = charges.select(*keys, "order_id", "order_ts", salt)
    slots = aggregate_by_time_slot(
        charges,
        keys,
        "order_ts",
        gap_seconds,
        F.count("*").alias("charges"),
        F.collect_set("piece").alias("pieces"),
    )
    sessions = (
        with_session_start(slots, keys, gap_seconds)
        .withColumn(
            "charges", F.sum("charges").over(Window.partitionBy(*keys, "session_start"))
        )
        .filter(F.col("charges") > 1)
        .select(
            *keys,
            "slot",
            F.explode("pieces").alias("piece"),
            F.col("session_start").alias("first_ts"),
        )
    )
    session_orders = (
        charges.distinct()
        .select("*", time_slot("order_ts", gap_seconds))
        .join(sessions, [*keys, "slot", "piece"])
        .groupBy(*keys, "first_ts", "order_id")
        .agg(F.min("order_ts").alias("earliest"), F.max("order_ts").alias("latest"))
    )
    return (
        session_orders.groupBy(*keys, "first_ts")
        .agg(
            F.max("latest").alias("last_ts"),
            F.count("*").alias("order_count"),
            F.min(F.struct("earliest", "order_id"))["order_id"].alias("first_order_id"),
        )
        .filter(F.col("order_count") > 1)
        .withColumn("excess_amount", F.col("total_amount") * (F.col("order_count") - 1))
    )
