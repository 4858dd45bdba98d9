import time

import pytest

from tests.comparing import sorted_rows
from tests.made_up import START, append_messages, at, order, order_message
from tillstream.operators.layers import filter_by_topics
from tillstream.plans.monitoring import ingest_freshness_monitor
from tillstream.schemas import TOPICS
from tillstream.sources.dataset import Dataset
from tillstream.sources.log import EARLIEST
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.freshness import FreshnessMonitor
from tillstream.streaming.ingest import start_bronze, start_silver
from tillstream.streaming.runner import DRAIN_TRIGGER


def test_message_count_matches_source_in_every_layer(spark, any_data):
    report_pdf = ingest_freshness_monitor(spark, any_data).toArrow().to_pandas()
    expected_count = filter_by_topics(
        Dataset(spark, any_data).messages, *TOPICS
    ).count()
    for layer in ("bronze", "silver", "warehouse"):
        assert (
            report_pdf[report_pdf.layer == layer].message_count.sum() == expected_count
        )
    assert not report_pdf.is_stalled.any() and not report_pdf.waiting_messages.any()


def test_alert_flags_first_stalled_layer(spark, log, lake):
    monitor = FreshnessMonitor(lake)
    warehouse = Warehouse.in_folder(spark, lake.path("warehouse"))

    def get_stalled_layers(seconds_from_now=3600):
        report_df = monitor.report(
            log.read(), stall_seconds=1800, now=time.time() + seconds_from_now
        )
        return sorted_rows(
            report_df.where("is_stalled").select(
                "layer", "batch_no", "waiting_messages"
            )
        )

    append_messages(
        log.path, [order_message(0, order()), order_message(1, order(), at(seconds=10))]
    )
    assert get_stalled_layers() == [("bronze", None, 2)]
    monitor.run_all_layers(log, warehouse)
    append_messages(log.path, [order_message(2, order(), at(seconds=20))])
    assert get_stalled_layers() == [("bronze", 0, 1)]
    monitor.watch(
        "bronze", start_bronze(log, lake, start=EARLIEST, trigger=DRAIN_TRIGGER)
    )
    assert get_stalled_layers(seconds_from_now=0) == []
    assert get_stalled_layers() == [("silver", 0, 1)]
    monitor.watch("silver", start_silver(lake, trigger=DRAIN_TRIGGER))
    assert get_stalled_layers() == [("warehouse", 0, 1)]
    monitor.export(warehouse)
    assert get_stalled_layers() == []

    report_pdf = (
        monitor.report(log.read())
        .toArrow()
        .to_pandas()
        .sort_values(["batch_no", "committed_at"])
    )
    assert list(report_pdf.layer) == ["bronze", "silver", "warehouse"] * 2
    assert list(report_pdf.message_count) == [2, 2, 2, 1, 1, 1]
    for batch in report_pdf[report_pdf.batch_no == 0].itertuples():
        expected_max = (batch.committed_at - START).total_seconds()
        latencies = batch.min_latency, batch.mean_latency, batch.max_latency
        assert latencies == pytest.approx(
            (expected_max - 10, expected_max - 5, expected_max), abs=0.01
        )


def test_pending_messages_are_counted_by_offset_not_timestamp(log, lake):
    def get_stalled_bronze_lag():
        report_df = monitor.report(log.read(), now=time.time() + 3600)
        return sorted_rows(
            report_df.where("is_stalled AND layer = 'bronze'").select(
                "waiting_messages"
            )
        )

    def run_bronze():
        monitor.watch(
            "bronze", start_bronze(log, lake, ["orders"], trigger=DRAIN_TRIGGER)
        )

    monitor = FreshnessMonitor(lake)
    future_ts = at(days=36_500)
    append_messages(log.path, [order_message(0, order("skipped backlog"), partition=1)])
    run_bronze()
    append_messages(log.path, [order_message(0, order(), future_ts)])
    assert get_stalled_bronze_lag() == [(1,)]
    run_bronze()
    assert get_stalled_bronze_lag() == []
    append_messages(
        log.path, [order_message(1, order()), order_message(2, order(), at(days=-20))]
    )
    assert get_stalled_bronze_lag() == [(2,)]
