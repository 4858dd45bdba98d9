"""Plans for monitoring log health, message quality and ingestion."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.lake_tables import quarantine_messages
from tillstream.jobs.reconcile import reconcile_layers
from tillstream.operators import log_health, message_checks
from tillstream.operators.relational import union_all
from tillstream.schemas import FEEDS
from tillstream.sources.dataset import Dataset
from tillstream.sources.lake import Lake
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.freshness import FreshnessMonitor
from tillstream.streaming.ingest import run_all_layers


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load, skew, offset gaps and out-of-order timestamps per topic partition."""
    return log_health.compute_partition_health(Dataset(spark, data_dir).messages)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer's lag and whether messages expired before it consumed them."""
    data = Dataset(spark, data_dir)
    return log_health.compute_consumer_lag(data.consumer_offsets, data.messages)


def delivery_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile order-to-broker latency per store, to determine how long reports must wait for late data."""
    return log_health.compute_delivery_delays(Dataset(spark, data_dir).messages)


def wire_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message with any double encoding removed, along with its original wire format."""
    return message_checks.classify_message_encoding(Dataset(spark, data_dir).messages)


def unwrap_damage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that are dropped or corrupted by stripping escapes, so that silver can be repaired."""
    messages = Dataset(spark, data_dir).messages
    return union_all(
        message_checks.find_unwrap_corruption(messages, feed) for feed in FEEDS
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine order and item messages that fail validation, with their payload and failure reason."""
    return quarantine_messages(
        Dataset(spark, data_dir).messages, Lake.scratch(spark, "quarantine")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed payload keys and value types and when each first appeared, including keys silver drops."""
    return message_checks.detect_schema_drift(Dataset(spark, data_dir).messages)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and check that each layer holds exactly the rows produced by its upstream layer."""
    data = Dataset(spark, data_dir)
    lake = Lake.scratch(spark, "reconciliation")
    warehouse = Warehouse.in_folder(spark, lake.path("warehouse"))
    run_all_layers(data.log, lake, warehouse)
    return reconcile_layers(data.messages, lake, warehouse)


def ingest_freshness_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-batch latency to bronze, silver and the warehouse, and flag stalled layers."""
    data = Dataset(spark, data_dir)
    lake = Lake.scratch(spark, "freshness")
    monitor = FreshnessMonitor(lake)
    monitor.run_all_layers(data.log, Warehouse.in_folder(spark, lake.path("warehouse")))
    return monitor.report(data.messages)
