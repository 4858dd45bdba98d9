"""Time series metrics for store sales.

Orders are pre-aggregated by second, hour, day or week before any window function runs. Window partition size is
therefore bounded by the time range, regardless of a store's order volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import DAY, MINUTE, floor_time, to_local_ntz, week_start
from tillstream.functions.measures import share_within, top_value
from tillstream.operators.orders import (
    filter_by_listed_stores,
    filter_dated_orders,
    deduplicate_stores,
    with_store_details,
)
from tillstream.operators.sales import sales_performance
from tillstream.schemas import STORE_KEY_COLUMNS
from tillstream.scratch import materialize

QUARTER_HOUR = 15 * MINUTE


def _aggregate_sales_by_period(
    orders: DataFrame, name: str, period: Column
) -> DataFrame:
    return sales_performance(
        filter_dated_orders(orders).withColumn(name, period), [*STORE_KEY_COLUMNS, name]
    ).drop("mean_order_value")


def compute_daily_store_sales(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Return daily `order_count` and `revenue` per listed store, zero-filled over the full order date range."""
    daily_sales = filter_by_listed_stores(
        _aggregate_sales_by_period(orders, "order_day", F.col("order_day")), stores
    )
    daily_sales = materialize(daily_sales, "store_days")
    date_spine = daily_sales.agg(
        F.sequence(F.min("order_day"), F.max("order_day"))
    ).scalar()
    return (
        deduplicate_stores(stores)
        .withColumn("calendar", date_spine)
        .select(*STORE_KEY_COLUMNS, F.explode("calendar").alias("order_day"))
        .join(daily_sales, [*STORE_KEY_COLUMNS, "order_day"], "left")
        .fillna(0, ["order_count", "revenue"])
    )


def compute_daily_trend(daily_sales: DataFrame) -> DataFrame:
    """Add 7-day average, week-over-week change and month-to-date revenue to `compute_daily_store_sales` output."""
    store_window = Window.partitionBy(*STORE_KEY_COLUMNS).orderBy("order_day")
    month_window = Window.partitionBy(
        *STORE_KEY_COLUMNS, F.trunc("order_day", "month")
    ).orderBy("order_day")
    return daily_sales.withColumns(
        {
            "revenue_7d_mean": F.avg("revenue").over(store_window.rowsBetween(-6, 0)),
            "week_change": F.col("revenue") - F.lag("revenue", 7).over(store_window),
            "month_to_date": F.sum("revenue").over(month_window),
        }
    )


def detect_daily_anomalies(
    daily_sales: DataFrame, min_score: float = 3.0, min_relative_change: float = 0.5
) -> DataFrame:
    """Return the rows of `compute_daily_store_sales` output with an anomalous order count.

    The baseline is the median for the same weekday over the previous four weeks. The score is the deviation from
    that baseline in units of Poisson noise (the square root of the count).
    """
    store_window = Window.partitionBy(*STORE_KEY_COLUMNS).orderBy("order_day")
    lagged_counts = [
        F.lag("order_count", 7 * weeks).over(store_window) for weeks in (1, 2, 3, 4)
    ]
    middle_two_sum = (
        sum(lagged_counts) - F.least(*lagged_counts) - F.greatest(*lagged_counts)
    )
    deviation = F.col("order_count") - F.col("usual_count")
    return (
        daily_sales.select(
            *STORE_KEY_COLUMNS,
            "order_day",
            "order_count",
            (middle_two_sum / 2).alias("usual_count"),
        )
        .withColumn("score", deviation / F.sqrt(F.col("usual_count") + 1))
        .filter(
            (F.abs("score") >= min_score)
            & (F.abs(deviation) >= F.col("usual_count") * min_relative_change)
        )
        .withColumn("direction", F.when(F.col("score") > 0, "spike").otherwise("drop"))
    )


def rank_stores_weekly(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank listed stores by revenue within each country and week, with week-over-week changes."""
    rank_window = Window.partitionBy("country", "week_start").orderBy(F.desc("revenue"))
    store_window = Window.partitionBy(*STORE_KEY_COLUMNS).orderBy("week_start")
    has_previous_week = (
        F.datediff("week_start", F.lag("week_start").over(store_window)) == 7
    )

    def lag_one_week(column: str) -> Column:
        return F.when(has_previous_week, F.lag(column).over(store_window))

    weekly_sales = filter_by_listed_stores(
        _aggregate_sales_by_period(
            orders, "week_start", week_start(F.col("order_day"))
        ),
        stores,
    )
    return weekly_sales.withColumn("store_rank", F.rank().over(rank_window)).select(
        *STORE_KEY_COLUMNS,
        "week_start",
        "revenue",
        "store_rank",
        (lag_one_week("store_rank") - F.col("store_rank")).alias("rank_gain"),
        F.when(
            lag_one_week("revenue") > 0, F.col("revenue") / lag_one_week("revenue")
        ).alias("revenue_ratio"),
    )


def compute_local_peak_hours(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate orders by region, weekday and hour in store-local time, flagging each weekday's peak hour.

    UTC offsets are whole minutes, so the time zone conversion runs per store and minute rather than per order.
    """
    region_columns = ["country", "sales_region"]
    local_ts = to_local_ntz(F.col("minute"), F.col("time_zone"))
    minute_sales = _aggregate_sales_by_period(
        orders, "minute", floor_time(F.col("order_ts"), MINUTE)
    )
    hourly_sales = (
        with_store_details(minute_sales, stores, "sales_region", "time_zone")
        .dropna(subset="time_zone")
        .groupBy(
            *region_columns,
            (F.weekday(local_ts) + 1).alias("local_weekday"),
            F.hour(local_ts).alias("local_hour"),
        )
        .agg(
            F.sum("order_count").alias("order_count"), F.sum("revenue").alias("revenue")
        )
    )
    rank_window = Window.partitionBy(*region_columns, "local_weekday").orderBy(
        F.desc("order_count"), "local_hour"
    )
    return hourly_sales.withColumns(
        {
            "region_share": share_within("order_count", *region_columns),
            "is_peak": F.row_number().over(rank_window) == 1,
        }
    )


def compute_peak_load(
    orders: DataFrame, window_seconds: int = QUARTER_HOUR
) -> DataFrame:
    """Return the peak order count per store and day over sliding windows starting at each of that day's orders."""
    if not 0 < window_seconds <= DAY:
        raise ValueError("the span must be between a second and a day")
    orders_per_second = (
        filter_dated_orders(orders.dropna(subset=["order_id", *STORE_KEY_COLUMNS]))
        .groupBy(
            *STORE_KEY_COLUMNS, "order_day", F.unix_seconds("order_ts").alias("second")
        )
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    # A window can cross midnight, so replicate each day's first seconds into the previous day's partition.
    in_overlap = (F.pmod("second", F.lit(DAY)) < window_seconds).cast("int")
    replicated = orders_per_second.withColumn(
        "days_back", F.explode(F.sequence(F.lit(0), in_overlap))
    )
    replicated = replicated.withColumn(
        "order_day", F.date_sub("order_day", "days_back")
    )

    def sum_orders_up_to(offset_seconds: int) -> Column:
        day_window = Window.partitionBy(*STORE_KEY_COLUMNS, "order_day").orderBy(
            "second"
        )
        return F.sum("orders").over(
            day_window.rangeBetween(Window.unboundedPreceding, offset_seconds)
        )

    # Subtracting two running sums is O(1) per row, whereas a sliding frame would re-sum the whole window each time.
    load = sum_orders_up_to(window_seconds - 1) - sum_orders_up_to(0) + F.col("orders")
    return (
        replicated.withColumn("load", load)
        .filter(F.col("days_back") == 0)
        .groupBy(*STORE_KEY_COLUMNS, "order_day")
        .agg(
            F.sum("orders").alias("order_count"),
            F.max("load").alias("peak_orders"),
            F.timestamp_seconds(top_value("second", "load")).alias("peak_start"),
        )
    )
