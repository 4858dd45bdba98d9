"""Plans for cleaning and auditing the stored orders and items."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.lake_tables import load_clean_orders
from tillstream.operators import audits
from tillstream.operators.relational import union_labelled
from tillstream.operators.sketches import stratified_sample
from tillstream.sources.dataset import Dataset
from tillstream.sources.lake import Lake


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders for reporting: normalize spellings, parse timestamps and deduplicate rows."""
    return load_clean_orders(
        Dataset(spark, data_dir).orders, Lake.scratch(spark, "clean-orders")
    )


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order totals with their line items, including orders without items and orphaned items."""
    data = Dataset(spark, data_dir)
    return audits.reconcile_totals(data.orders, data.items)


def order_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order and line item ids, distinguishing harmless redeliveries from conflicting records."""
    data = Dataset(spark, data_dir)
    conflicts = {
        "store_orders": audits.find_id_conflicts(data.orders, "order_id"),
        "order_items": audits.find_id_conflicts(data.items, "order_item_id"),
    }
    return union_labelled(conflicts, "source_table")


def line_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per item, order lines that don't match the current menu or have inconsistent amounts."""
    data = Dataset(spark, data_dir)
    return audits.audit_line_prices(data.items, data.menu)


def store_identity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the store ids in use, flagging those that are incorrect, shared across countries or unlisted."""
    data = Dataset(spark, data_dir)
    return audits.audit_store_ids(data.orders, data.stores)


def order_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the order tables: nulls, distinct values, lengths and most frequent value."""
    data = Dataset(spark, data_dir)
    profiles = {
        "store_orders": audits.profile_columns(data.orders),
        "order_items": audits.profile_columns(data.items),
    }
    return union_labelled(profiles, "source_table")


def double_charge_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges: orders entered repeatedly in quick succession under different ids."""
    return audits.find_double_charges(Dataset(spark, data_dir).orders)


def audit_order_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly sample 20 orders per store, with sampling weights for extrapolating audit findings."""
    return stratified_sample(Dataset(spark, data_dir).orders, seed=seed)
