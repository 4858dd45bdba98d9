from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, sorted_rows, run_sql
from tests.failures import delete_last_commit
from tests.made_up import (
    START,
    append_messages,
    at,
    item,
    item_message,
    order,
    order_message,
    to_naive_utc,
    table,
)
from tests.measuring import count_input_rows
from tillstream.jobs.daily_sales import DailySales
from tillstream.plans.sql import load_plan_sql
from tillstream.schemas import MESSAGE_SCHEMA, STORED_ORDERS_SCHEMA
from tillstream.session import settings
from tillstream.sources.dataset import Dataset
from tillstream.streaming import metrics, orders
from tillstream.streaming.price_alerts import PriceAlerts

LIVE_TABLES = {
    "stream_store_sales": metrics.StoreSales,
    "stream_order_volume": metrics.HourlyVolume,
    "stream_sliding_payment_mix": metrics.PaymentMix,
    "stream_top_items": metrics.TopItems,
    "stream_store_sessions": metrics.StoreSessions,
    "stream_feed_health": metrics.FeedHealth,
    "stream_dedup_orders": orders.DistinctOrders,
    "stream_order_item_join": orders.ItemOrderJoin,
    "stream_order_completion": orders.OrderCompletion,
}


@pytest.fixture
def assert_survives_restart(awkward_tables, awkward_data, log):
    """Check a table against its reference SQL after three out-of-order batches, replaying the second on restart."""

    def check(table_factory, plan):
        messages = awkward_tables["broker_log"]
        append_messages(log.path, messages[0::3])
        append_messages(log.path, messages[1::3])
        table_factory().catch_up(log)
        delete_last_commit(table_factory().checkpoint)
        append_messages(log.path, messages[2::3])
        assert_same_rows(
            table_factory().catch_up(log), run_sql(awkward_data, load_plan_sql(plan))
        )

    return check


@pytest.mark.parametrize("plan", LIVE_TABLES)
def test_result_is_unaffected_by_batching_restarts_and_replays(
    assert_survives_restart, lake, plan
):
    assert_survives_restart(partial(LIVE_TABLES[plan], lake), plan)


def test_price_alerts_survive_restart(
    spark, assert_survives_restart, lake, awkward_data
):
    assert_survives_restart(
        partial(PriceAlerts, lake, Dataset(spark, awkward_data).menu),
        "stream_menu_price_alerts",
    )


def test_current_orders_survive_restart(
    spark, assert_survives_restart, lake, awkward_data
):
    def create_table():
        current_orders = orders.CurrentOrders(lake)
        current_orders.create(Dataset(spark, awkward_data).orders)
        return current_orders

    assert_survives_restart(create_table, "warehouse_order_upsert")


def test_starting_stream_preserves_session_config(spark, log, lake):
    original_conf = dict(spark.conf.getAll)
    metrics.StoreSales(lake).catch_up(log)
    orders.DistinctOrders(lake).catch_up(log)
    assert spark.conf.getAll == original_conf


def test_late_orders_are_routed_to_late_table(log, lake):
    lateness_cutoff = at(minutes=90)
    append_messages(
        log.path,
        [
            order_message(0, order("in time"), lateness_cutoff),
            order_message(1, order("late"), at(days=9)),
        ],
    )
    volume = metrics.HourlyVolume(lake)
    assert sorted_rows(volume.catch_up(log)) == [
        ("UK", to_naive_utc(START), 1, 100.0, 1)
    ]
    assert sorted_rows(lake.read(volume.late_table).select("order_id")) == [("late",)]


def test_late_message_merges_two_sessions(log, lake):
    sessions = metrics.StoreSessions(lake)
    append_messages(
        log.path, [order_message(0, order()), order_message(1, order(), at(minutes=60))]
    )
    assert sessions.catch_up(log).count() == 2
    append_messages(log.path, [order_message(2, order(), at(minutes=30))])
    assert sorted_rows(sessions.catch_up(log)) == [
        ("UK", "UK-7", to_naive_utc(START), to_naive_utc(at(minutes=60)), 3, 300.0)
    ]


def test_deduplication_keeps_late_orders_and_drops_late_duplicates(log, lake):
    for offset, (order_id, day) in enumerate(
        [("a", 0), ("b", 50), ("a", 50), ("c", -50)]
    ):
        append_messages(
            log.path, [order_message(offset, order(order_id), at(days=day))]
        )
    assert [
        order_id
        for order_id, *_ in sorted_rows(orders.DistinctOrders(lake).catch_up(log))
    ] == list("abc")


def test_state_partition_count_matches_lake_config(log, lake):
    append_messages(log.path, [order_message(0, order())])
    sales = metrics.StoreSales(replace(lake, state_partitions=3))
    sales.catch_up(log)
    assert len(list(Path(sales.checkpoint).glob("state/0/[0-9]*"))) == 3


HISTORY = 60_000


@pytest.fixture(scope="module")
def history():
    return [order_message(n, order(f"o{n}"), at(minutes=-n)) for n in range(HISTORY)]


@pytest.mark.parametrize(
    "live_table", [orders.ItemOrderJoin, orders.OrderCompletion, orders.CurrentOrders]
)
def test_small_batch_avoids_full_history_scan(spark, log, lake, history, live_table):
    append_messages(log.path, history)
    live_table(lake).catch_up(log)
    append_messages(log.path, [order_message(HISTORY, order("o7"))])
    assert (
        0
        < count_input_rows(spark, lambda: live_table(lake).catch_up(log))
        < HISTORY / 10
    )


def test_small_merge_avoids_full_scan_of_ledger_and_known_orders(spark, lake, history):
    known_orders_df = table(
        spark, STORED_ORDERS_SCHEMA, [order(f"known{n}") for n in range(HISTORY)]
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        daily_sales = DailySales(lake, known_orders_df)
        daily_sales.merge(table(spark, MESSAGE_SCHEMA, history))
    late_df = table(
        spark,
        MESSAGE_SCHEMA,
        [order_message(HISTORY, order("late", order_date="2024-04-01 10:00:00"))],
    )
    assert (
        0 < count_input_rows(spark, lambda: daily_sales.merge(late_df)) < HISTORY / 10
    )
    assert sorted_rows(daily_sales.read().select("order_count")) == [
        (1,),
        (2 * HISTORY,),
    ]


def test_interrupted_merge_is_recovered_by_next_merge(spark, lake, monkeypatch):
    daily_sales = DailySales(lake, table(spark, STORED_ORDERS_SCHEMA, []))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(daily_sales.summary, "upsert", lambda df, batch_id: 1 / 0)
        daily_sales.merge(table(spark, MESSAGE_SCHEMA, [order_message(0, order())]))
    daily_sales.merge(table(spark, MESSAGE_SCHEMA, []))
    assert sorted_rows(daily_sales.read()) == [
        ("UK", date(2024, 4, 27), 1, 100.0, 1, "inserted")
    ]


def test_unmatched_item_is_joined_when_order_arrives(log, lake):
    item_order_join = orders.ItemOrderJoin(lake)
    append_messages(log.path, [item_message(0, item())])
    assert sorted_rows(
        item_order_join.catch_up(log).select("order_item_id", "country")
    ) == [("i1", None)]
    append_messages(log.path, [order_message(0, order(), at(hours=-1))])
    assert sorted_rows(
        item_order_join.catch_up(log).select("order_item_id", "country")
    ) == [("i1", "UK")]


def test_incremental_daily_sales_match_full_recomputation(spark, lake, awkward_data):
    dataset = Dataset(spark, awkward_data)
    for offset_parity in (0, 1, 0):
        DailySales(lake, dataset.orders).merge(
            dataset.messages.filter(F.col("msg_offset") % 2 == offset_parity)
        )
    expected = run_sql(awkward_data, load_plan_sql("daily_sales_late_merge"))
    assert_same_rows(DailySales(lake, dataset.orders).read(), expected)


def test_order_date_correction_updates_only_affected_days(spark, lake):
    def merge_and_get_changed_days(offset, order_date):
        daily_sales.merge(
            table(
                spark,
                MESSAGE_SCHEMA,
                [order_message(offset, order("new", order_date=order_date))],
            )
        )
        last_batch_path = (
            f"daily_sales/changes/batch_id={daily_sales.summary.next_batch_id() - 1}"
        )
        return [
            day.day
            for (day,) in sorted_rows(lake.read(last_batch_path).select("order_day"))
        ]

    daily_sales = DailySales(lake, table(spark, STORED_ORDERS_SCHEMA, [order("known")]))
    assert merge_and_get_changed_days(0, "2024-04-01 10:00:00") == [1]
    assert merge_and_get_changed_days(1, "2024-04-02 10:00:00") == [1, 2]
    assert merge_and_get_changed_days(1, "2024-04-02 10:00:00") == []
    assert sorted_rows(daily_sales.read()) == [
        ("UK", date(2024, 4, 2), 1, 100.0, 1, "inserted"),
        ("UK", date(2024, 4, 27), 1, 100.0, 0, "kept"),
    ]
