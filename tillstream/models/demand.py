"""Demand forecasting: orders per store, and units per store and item."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.measures import share_within
from tillstream.operators.orders import filter_dated_orders, sum_store_item_units
from tillstream.schemas import STORE_KEY_COLUMNS
from tillstream.scratch import materialize

# Half-life of a day's weight in a store's level. It is long so that a single outlier day cannot dominate.
LEVEL_HALF_LIFE_DAYS = 84

# Pseudo-count, in orders, that shrinks a store's weekday factors towards its country's, and a country's towards 1.
WEEKDAY_PRIOR_ORDERS = 40


def fit_order_forecast(history: DataFrame) -> DataFrame:
    """Fit each store's baseline mean, recency-weighted `level` and `weekday_factors` from gap-free daily counts.

    Weekday seasonality is noisy for small stores, so it is shrunk towards the country's. A spike far above a store's
    90th percentile may be a real event or a till replaying orders, so only half of the excess over the outlier
    threshold is counted.
    """
    store_window = Window.partitionBy(*STORE_KEY_COLUMNS)
    country_weekday_window = Window.partitionBy("country", "weekday")
    prior = WEEKDAY_PRIOR_ORDERS
    age_days = F.datediff(F.max("order_day").over(store_window), "order_day")
    outlier_threshold = 2 * F.percentile("order_count", 0.9).over(store_window) + 3
    damped_count = F.least(
        "order_count", (F.col("order_count") + outlier_threshold) / 2
    )
    country_factor = (F.sum("orders").over(country_weekday_window) + prior) / (
        F.sum("flat").over(country_weekday_window) + prior
    )
    level = F.sum("recent_orders").over(store_window) / F.sum(
        F.col("factor") * F.col("recent_days")
    ).over(store_window)
    return (
        history.withColumns(
            {
                "weight": F.pow(0.5, age_days / LEVEL_HALF_LIFE_DAYS),
                "believed": damped_count,
            }
        )
        .groupBy(*STORE_KEY_COLUMNS, F.weekday("order_day").alias("weekday"))
        .agg(
            F.sum("order_count").alias("counted"),
            F.sum("believed").alias("orders"),
            F.count("*").alias("days"),
            F.sum(F.col("weight") * F.col("believed")).alias("recent_orders"),
            F.sum("weight").alias("recent_days"),
        )
        .withColumn(
            "baseline_orders",
            F.sum("counted").over(store_window) / F.sum("days").over(store_window),
        )
        .withColumn(
            "flat",
            F.sum("orders").over(store_window)
            * share_within("days", *STORE_KEY_COLUMNS),
        )
        .withColumn(
            "factor",
            (F.col("orders") + prior * country_factor) / (F.col("flat") + prior),
        )
        .withColumn("level", level)
        .groupBy(*STORE_KEY_COLUMNS, "baseline_orders", "level")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("weekday", "factor"))).alias(
                "weekday_factors"
            )
        )
    )


def predict_orders(store_days: DataFrame, model: DataFrame) -> DataFrame:
    """Add `baseline_orders` and `predicted_orders` to rows with a store key and an `order_day`."""
    weekday_factor = F.coalesce(
        F.col("weekday_factors")[F.weekday("order_day")], F.lit(1.0)
    )
    return (
        store_days.join(model, STORE_KEY_COLUMNS, "left")
        .select(
            *store_days.columns,
            "baseline_orders",
            (F.col("level") * weekday_factor).alias("predicted_orders"),
        )
        .fillna(0.0, ["baseline_orders", "predicted_orders"])
    )


def backtest_order_forecast(
    daily_counts: DataFrame, horizon_days: int = 14
) -> DataFrame:
    """Hold out each store's last `horizon_days` of gap-free daily counts and return their forecasts and actuals."""
    last_day = F.max("order_day").over(Window.partitionBy(*STORE_KEY_COLUMNS))
    daily_counts = daily_counts.withColumn(
        "held_out", F.datediff(last_day, "order_day") < horizon_days
    )
    actuals = daily_counts.filter("held_out").select(
        *STORE_KEY_COLUMNS, "order_day", F.col("order_count").alias("actual_orders")
    )
    return predict_orders(
        actuals, fit_order_forecast(daily_counts.filter(~F.col("held_out")))
    )


def _apply_exponential_smoothing(
    sales: Column, last_day: Column, alpha: float
) -> Column:
    """Reduce sorted (day, units) entries, with zero-based days, to the final `level` and total absolute `error`.

    On days without sales the level decays geometrically, and each day's error equals the level. Both have a
    closed form, so `sales` can omit those days.
    """

    def make_state(day: Column, level: Column, error: Column) -> Column:
        return F.struct(day.alias("day"), level.alias("level"), error.alias("error"))

    def decay_until(day: Column, state: Column) -> tuple[Column, Column]:
        level = state["level"] * F.pow(F.lit(1 - alpha), day - state["day"])
        return level, state["error"] + (state["level"] - level) / alpha

    def update_state(state: Column, sale: Column) -> Column:
        day = sale["day"]
        units = sale["units"].cast("double")
        level, error = decay_until(day - 1, state)
        next_state = make_state(
            day, alpha * units + (1 - alpha) * level, error + F.abs(units - level)
        )
        return F.when(day == 0, make_state(day, units, F.lit(0.0))).otherwise(
            next_state
        )

    initial_state = make_state(F.lit(0), F.lit(0.0), F.lit(0.0))
    return F.aggregate(
        sales,
        initial_state,
        update_state,
        lambda state: make_state(last_day, *decay_until(last_day, state)),
    )


def forecast_item_demand(
    items: DataFrame, orders: DataFrame, stores: DataFrame, alpha: float = 0.2
) -> DataFrame:
    """Forecast next-day units per store and item by exponential smoothing, with the in-sample mean absolute error."""
    if not 0 < alpha < 1:
        raise ValueError("the weight of a new day must lie between 0 and 1")
    daily_units = materialize(
        sum_store_item_units(items, filter_dated_orders(orders), stores, "order_day"),
        "item_days",
    )
    day_index = F.datediff("order_day", daily_units.agg(F.min("order_day")).scalar())
    return (
        daily_units.withColumn("day", day_index)
        .groupBy(*STORE_KEY_COLUMNS, "item_id")
        .agg(
            F.sum("units").alias("total_units"),
            F.sort_array(F.collect_list(F.struct("day", "units"))).alias("sales"),
        )
        .withColumn(
            "last_day",
            daily_units.agg(
                F.datediff(F.max("order_day"), F.min("order_day"))
            ).scalar(),
        )
        .withColumn(
            "end",
            _apply_exponential_smoothing(F.col("sales"), F.col("last_day"), alpha),
        )
        .select(
            *STORE_KEY_COLUMNS,
            "item_id",
            "total_units",
            F.col("end.level").alias("next_day_units"),
            F.try_divide("end.error", "last_day").alias("mean_abs_error"),
        )
    )
