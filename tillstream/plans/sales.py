"""Plans for sales metrics by country, region and store, and for reporting tables."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import lake_tables
from tillstream.operators import sales, store_activity
from tillstream.sources.dataset import Dataset
from tillstream.sources.lake import Lake
from tillstream.sources.warehouse import Warehouse


def sales_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, revenue and mean order value per store."""
    return sales.sales_performance(Dataset(spark, data_dir).orders)


def order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per country by hour, day and week."""
    return sales.compute_order_volume(Dataset(spark, data_dir).orders)


def payment_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payment method breakdown per country."""
    return sales.compute_payment_preferences(Dataset(spark, data_dir).orders)


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact order value percentiles per country and payment method."""
    return sales.compute_order_value_percentiles(Dataset(spark, data_dir).orders)


def regional_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales to store, region, country and chain level, for drill-down."""
    data = Dataset(spark, data_dir)
    return sales.build_regional_rollup(data.orders, data.stores)


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zero-filled daily revenue per store, with moving average, weekly change and month-to-date total."""
    data = Dataset(spark, data_dir)
    return store_activity.compute_daily_trend(
        store_activity.compute_daily_store_sales(data.orders, data.stores)
    )


def store_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in each store's daily order count, such as those caused by outages."""
    data = Dataset(spark, data_dir)
    return store_activity.detect_daily_anomalies(
        store_activity.compute_daily_store_sales(data.orders, data.stores)
    )


def weekly_store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by weekly revenue within each country, with week-over-week rank changes."""
    data = Dataset(spark, data_dir)
    return store_activity.rank_stores_weekly(data.orders, data.stores)


def local_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order volume per region by weekday and hour in store-local time, for staffing."""
    data = Dataset(spark, data_dir)
    return store_activity.compute_local_peak_hours(data.orders, data.stores)


def store_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 15-minute window per store and day, for kitchen capacity planning."""
    return store_activity.compute_peak_load(Dataset(spark, data_dir).orders)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard table of sales, order volume and customer preferences per country and day."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_folder(spark, Lake.scratch(spark, "dashboard").root)
    return lake_tables.refresh_dashboard(data.orders, data.items, warehouse)


def sales_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales fact table: one row per line item, enriched with order, store and menu attributes."""
    data = Dataset(spark, data_dir)
    lake = Lake.scratch(spark, "facts")
    return lake_tables.load_sales_facts(
        data.items, data.orders, data.stores, data.menu, lake
    )


def nested_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each order as a JSON document with nested line items."""
    data = Dataset(spark, data_dir)
    lake = Lake.scratch(spark, "documents")
    return lake_tables.export_order_documents(
        data.orders, data.items, lake.path("order_documents")
    )
