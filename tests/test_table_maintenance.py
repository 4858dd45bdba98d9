"""Tests for bronze retention, silver schema upgrades and catalog reads across stream restarts."""

import shutil
from dataclasses import replace

import pytest

from tests.comparing import sorted_rows
from tests.failures import delete_last_commit
from tests.made_up import (
    append_messages,
    at,
    item,
    item_message,
    message,
    order,
    order_message,
    encode_record,
)
from tillstream.jobs.named_tables import describe_tables, export_by_name, read_by_name
from tillstream.jobs.retention import expire_bronze, retention_report
from tillstream.schemas import ORDERS
from tillstream.sources.lake import Lake
from tillstream.sources.log import EARLIEST
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming import ingest
from tillstream.streaming.bronze import BronzeTable
from tillstream.streaming.runner import DRAIN_TRIGGER, await_all


def ingest_bronze_orders(
    log, lake, day_by_offset: dict[int, int], *columns: str
) -> None:
    """Ingest one order per offset into bronze, each in its own batch and timestamped on the given day."""
    for offset, day in day_by_offset.items():
        append_messages(
            log.path, [order_message(offset, order(f"o{offset:02}"), at(days=day))]
        )
    await_all(
        ingest.start_bronze(
            log,
            lake,
            ["orders"],
            start=EARLIEST,
            trigger=DRAIN_TRIGGER,
            extra_columns=columns,
        ).values()
    )


def drain_silver(lake) -> list[int]:
    await_all(ingest.start_silver(lake, [ORDERS], trigger=DRAIN_TRIGGER).values())
    return [
        int(order_id[1:])
        for order_id, *_ in sorted_rows(ingest.read_silver(lake, ORDERS))
    ]


def bronze_offsets(lake) -> list[int]:
    return [
        offset
        for (offset,) in sorted_rows(
            BronzeTable(lake, "orders").read(None).select("source_position.msg_offset")
        )
    ]


def test_retention_expires_only_old_rows_consumed_by_silver_and_streams_resume(
    spark, log, lake, tmp_path
):
    lake = replace(lake, root=str(tmp_path / "a lake"))
    ingest_bronze_orders(log, lake, {0: 0, 1: 1, **dict.fromkeys(range(2, 10), 5)})
    drain_silver(lake)
    ingest_bronze_orders(log, lake, {10: 0}, "msg_offset")
    expected = sorted_rows(
        BronzeTable(lake, "orders").read(None).filter("source_position.msg_offset > 0")
    )

    expire_bronze(lake, "orders", at(days=1))
    shutil.rmtree(lake.path("bronze_orders"))
    assert sorted_rows(BronzeTable(lake, "orders").read(None)) == expected
    catalog_df = spark.table("bronze_orders")
    assert (catalog_df.count(), len(catalog_df.inputFiles())) == (10, 2)
    assert catalog_df.columns == ["value", "producer_timestamp", "msg_offset"]

    expire_bronze(lake, "orders", at(days=2))
    assert bronze_offsets(lake) == list(range(2, 11))
    ingest_bronze_orders(log, lake, dict.fromkeys(range(11, 21), 5))
    assert drain_silver(lake) == list(range(21))

    expire_bronze(lake, "orders", at(days=9))
    assert bronze_offsets(lake) == [] and drain_silver(lake) == list(range(21))
    assert sorted_rows(ingest.get_bronze_offsets(lake, ["orders"])) == [
        ("orders", 0, 21)
    ]
    report = retention_report(lake, [ORDERS]).drop("topic", "broker_day")
    assert sorted_rows(report) == [(1, 0, 0, 21), (2, 0, 0, 21), (18, 0, 0, 21)]


def test_interrupted_maintenance_leaves_data_unchanged_and_can_be_retried(
    log, lake, monkeypatch
):
    def fail(*args):
        raise OSError("cut short")

    ingest_bronze_orders(log, lake, {0: 0, 1: 5})
    drain_silver(lake)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="cut short"):
        patch.setattr(Lake, "switch_to", fail)
        expire_bronze(lake, "orders", at(days=1))
    ingest_bronze_orders(log, lake, {2: 5})
    assert bronze_offsets(lake) == [0, 1, 2]

    delete_last_commit(lake.checkpoint("bronze_orders"))
    expire_bronze(lake, "orders", at(days=1))
    ingest_bronze_orders(log, lake, {3: 5})
    assert bronze_offsets(lake) == [1, 2, 3] and drain_silver(lake) == [0, 1, 2, 3]


def test_maintenance_raises_on_active_stream_or_uncommitted_batch(log, lake):
    ingest_bronze_orders(log, lake, {0: 0})
    query = ingest.start_silver(lake, [ORDERS])["orders"]
    try:
        query.processAllAvailable()
        with pytest.raises(RuntimeError, match="stop the"):
            expire_bronze(lake, "orders", at(days=1))
    finally:
        query.stop()
    delete_last_commit(lake.checkpoint("silver_orders"))
    with pytest.raises(RuntimeError, match="unfinished"):
        expire_bronze(lake, "orders", at(days=1))
    assert bronze_offsets(lake) == [0]


def test_silver_can_be_rebuilt_from_compacted_bronze_unless_rows_expired(log, lake):
    ingest_bronze_orders(log, lake, {0: 0, 1: 5})
    drain_silver(lake)
    expire_bronze(lake, "orders", at(days=0))
    assert ingest.upgrade_silver(lake, ORDERS) and drain_silver(lake) == [0, 1]
    expire_bronze(lake, "orders", at(days=1))
    with pytest.raises(ValueError, match="have expired"):
        ingest.rebuild_silver(lake, ORDERS)
    assert drain_silver(lake) == [0, 1]


def test_schema_upgrade_backfills_rows_and_is_visible_to_all_readers(
    spark, log, lake, tmp_path
):
    def ingest_order(offset: int, **extra_fields) -> None:
        append_messages(
            log.path,
            [
                message(
                    "orders",
                    offset,
                    encode_record(ORDERS, order(f"o{offset}"), **extra_fields),
                )
            ],
        )
        ingest.catch_up(log, lake)

    # The customer data is synthetic.
    ingest_order(0, CustomerID=7, CustomerName="Zoë", Status="")
    assert spark.table("silver_orders").columns == ORDERS.keys
    bronze_files = BronzeTable(lake, "orders").read().inputFiles()
    assert ingest.upgrade_silver(lake, ORDERS)
    assert BronzeTable(lake, "orders").read().inputFiles() == bronze_files
    ingest_order(1, Status="ready")
    assert not ingest.upgrade_silver(lake, ORDERS)

    warehouse = Warehouse.in_folder(spark, str(tmp_path / "warehouse"))
    export_by_name(spark, lake.database, warehouse)
    expected = [
        (*order("o0", store_id="7"), "7", "Zoë", ""),
        (*order("o1", store_id="7"), None, None, "ready"),
    ]
    for orders in (
        ingest.read_silver(lake, ORDERS),
        spark.table("silver_orders"),
        warehouse.read("orders"),
    ):
        assert sorted_rows(orders) == expected
    ingest.rebuild_silver(lake, ORDERS)
    assert sorted_rows(ingest.read_silver(lake, ORDERS)) == expected


def test_catalog_table_reflects_streaming_appends_and_rerun_is_idempotent(
    spark, log, lake
):
    query = ingest.start_bronze(
        log, lake, ["orderitems"], start=EARLIEST, trigger="100 milliseconds"
    )["orderitems"]
    try:
        for offset in range(2):
            append_messages(log.path, [item_message(offset, item())])
            query.processAllAvailable()
            assert (
                read_by_name(spark, lake.database, "bronze_orderitems").count()
                == offset + 1
            )
    finally:
        query.stop()
    ingest.catch_up(log, lake)
    assert sorted_rows(
        describe_tables(spark, lake.database, ["bronze_orderitems"]).drop("table_name")
    ) == [
        ("producer_timestamp", "timestamp", 2, 2, 1),
        ("value", "string", 2, 2, 1),
    ]
