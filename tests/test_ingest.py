import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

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
)
from tillstream.jobs.reconcile import reconcile_layers
from tillstream.schemas import ITEMS, ORDERS
from tillstream.sources.dataset import Dataset
from tillstream.sources.log import EARLIEST, Subscription
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming import ingest
from tillstream.streaming.runner import (
    IMMEDIATE_TRIGGER,
    DRAIN_TRIGGER,
    await_all,
    start_foreach_batch,
)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.in_folder(spark, str(tmp_path / "warehouse"))


def silver_order_ids(lake) -> list[str | None]:
    return [order_id for order_id, *_ in sorted_rows(ingest.read_silver(lake, ORDERS))]


def test_incremental_run_ingests_only_new_messages(log, lake):
    batches = [
        [order_message(0, order()), message("orders", 1, None)],
        [item_message(0, item())],
        [],
    ]
    counts = []
    for messages in batches:
        append_messages(log.path, [*messages, message("orders_dlq", len(counts), "{}")])
        ingest.catch_up(log, lake)
        counts.append(ingest.count_rows_by_layer(lake))
    assert sorted_rows(ingest.count_rows_added_per_run(counts)) == [
        ("orderitems", 1, 0, 0, 0),
        ("orderitems", 2, 1, 1, 1),
        ("orderitems", 3, 0, 0, 1),
        ("orders", 1, 2, 2, 2),
        ("orders", 2, 0, 0, 2),
        ("orders", 3, 0, 0, 2),
    ]


def test_interrupted_batch_leaves_no_partial_or_duplicate_rows(spark, log, lake):
    append_messages(log.path, [order_message(0, order("a"))])
    ingest.catch_up(log, lake)
    for table_name in ("bronze_orders", "silver_orders"):
        delete_last_commit(lake.checkpoint(table_name))
        part_file = next(Path(lake.path(table_name)).glob("part-*"))
        shutil.copy(part_file, part_file.with_name("part-of-a-lost-task.parquet"))
    append_messages(log.path, [order_message(1, order("b"))])
    ingest.catch_up(log, lake)
    assert silver_order_ids(lake) == ["a", "b"]
    assert (
        spark.table("bronze_orders").count()
        == spark.table("silver_orders").count()
        == 2
    )


def test_bronze_defaults_to_latest_offsets_and_resumes_from_them(log, lake):
    append_messages(log.path, [message("orders", 10, "backlog")])
    await_all(
        ingest.start_bronze(log, lake, ["orders"], trigger=DRAIN_TRIGGER).values()
    )
    append_messages(log.path, [message("orders", 11, "dated early", at(days=-9))])
    append_messages(log.path, [message("orders", 0, "new partition", partition=5)])
    await_all(
        ingest.start_bronze(log, lake, ["orders"], trigger=DRAIN_TRIGGER).values()
    )
    assert sorted_rows(lake.read("bronze_orders").select("value")) == [
        ("dated early",),
        ("new partition",),
    ]


def test_schema_evolution_on_restart_does_not_rewrite_existing_files(spark, log, lake):
    def snapshot_files():
        return {
            (file, file.stat().st_mtime_ns)
            for file in Path(lake.path("bronze_orders")).glob("part-*")
        }

    def run_bronze(*columns):
        await_all(
            ingest.start_bronze(
                log, lake, start=EARLIEST, trigger=DRAIN_TRIGGER, extra_columns=columns
            ).values()
        )

    append_messages(log.path, [message("orders", 1, "old")])
    run_bronze()
    files_before = snapshot_files()
    assert spark.table("bronze_orders").count() == 1
    append_messages(log.path, [message("orders", 2, "new")])
    run_bronze("msg_offset")
    assert files_before < snapshot_files()
    assert sorted_rows(lake.read("bronze_orders").select("value", "msg_offset")) == [
        ("new", 2),
        ("old", None),
    ]
    assert sorted_rows(spark.sql("SELECT value, msg_offset FROM bronze_orders")) == [
        ("new", 2),
        ("old", None),
    ]
    await_all(ingest.start_silver(lake, trigger=DRAIN_TRIGGER).values())
    assert (
        ingest.read_silver(lake, ORDERS).count()
        == spark.table("silver_orders").count()
        == 2
    )


def test_active_streams_propagate_new_messages_to_silver(log, lake):
    bronze_queries = ingest.start_bronze(
        log, lake, ["orders"], trigger="100 milliseconds"
    )
    queries = [bronze_queries["orders"], ingest.start_silver(lake, [ORDERS])["orders"]]
    try:
        for offset, order_id in enumerate("ab"):
            append_messages(log.path, [order_message(offset, order(order_id))])
            for query in queries:
                query.processAllAvailable()
            assert silver_order_ids(lake) == list("ab"[: offset + 1])
    finally:
        for query in queries:
            query.stop()


def test_query_failure_stops_other_queries_and_raises(log, lake):
    def fail_batch(batch_df, batch_id):
        raise OSError("disk full")

    append_messages(log.path, [order_message(0, order())])
    healthy_query = ingest.start_bronze(log, lake, ["orders"], start=EARLIEST)["orders"]
    checkpoint = lake.checkpoint("failing")
    failing_query = start_foreach_batch(
        log.stream(Subscription(), checkpoint),
        fail_batch,
        checkpoint,
        IMMEDIATE_TRIGGER,
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        await_all([healthy_query, failing_query])
    assert not healthy_query.isActive


def test_export_fails_on_existing_tables_unless_overwriting(log, lake, warehouse):
    append_messages(
        log.path,
        [order_message(0, order()), item_message(0, item(item_name='Crêpe "XL"'))],
    )
    ingest.run_all_layers(log, lake, warehouse)
    with pytest.raises(AnalysisException, match="already exists"):
        ingest.export_silver(lake, warehouse)
    ingest.run_all_layers(log, lake, warehouse)
    assert warehouse.read("orderitems").columns == ITEMS.keys
    assert sorted_rows(warehouse.read("orderitems")) == [
        item(item_id="1", item_name='Crêpe "XL"')
    ]


def test_lake_supports_orc_and_custom_checkpoint_root(spark, log, lake, tmp_path):
    lake = replace(
        lake, checkpoint_root=str(tmp_path / "checkpoints"), file_format="orc"
    )
    append_messages(log.path, [order_message(0, order())])
    ingest.catch_up(log, lake)
    lake.register("silver_orders")
    assert sorted_rows(spark.table("silver_orders")) == [order(store_id="7")]
    checkpoints = sorted(folder.name for folder in (tmp_path / "checkpoints").iterdir())
    assert checkpoints == [
        "bronze_orderitems",
        "bronze_orders",
        "silver_orderitems",
        "silver_orders",
    ]


def test_reconciliation_detects_missing_rows_and_swapped_columns(log, lake, warehouse):
    append_messages(
        log.path, [order_message(0, order(global_id=None)), item_message(0, item())]
    )
    ingest.run_all_layers(log, lake, warehouse)
    silver_df = ingest.read_silver(lake, ORDERS)
    warehouse.write(
        silver_df.withColumns(
            {"GlobalID": silver_df.Country, "Country": silver_df.GlobalID}
        ),
        "orders",
        "overwrite",
    )
    append_messages(log.path, [item_message(1, item())])
    assert sorted_rows(
        reconcile_layers(log.read(), lake, warehouse).filter("NOT is_intact")
    ) == [
        ("orderitems", "bronze", 2, 1, False),
        ("orders", "warehouse", 1, 1, False),
    ]


def test_rebuild_repairs_silver_and_stream_resumes_without_duplicates(
    spark, log, lake, warehouse
):
    append_messages(log.path, [item_message(0, item("i1", item_name="Café"))])
    ingest.run_all_layers(log, lake, warehouse, unwrap="strip")
    assert sorted_rows(warehouse.read("orderitems").select("ItemName")) == [
        ("Cafu00e9",)
    ]
    ingest.rebuild_silver(lake, ITEMS)
    append_messages(log.path, [item_message(1, item("i2", item_name="Thé"))])
    ingest.run_all_layers(log, lake, warehouse)
    for items_df in (
        ingest.read_silver(lake, ITEMS),
        spark.table("silver_orderitems"),
        warehouse.read("orderitems"),
    ):
        assert sorted_rows(items_df.select("OrderItemID", "ItemName")) == [
            ("i1", "Café"),
            ("i2", "Thé"),
        ]
    assert warehouse.read("orderitems").columns == ITEMS.keys


def test_rebuild_overwrites_silver_rows(spark, awkward_data, lake):
    dataset = Dataset(spark, awkward_data)
    for _ in range(2):
        rebuilt_df = ingest.rebuild_silver(lake, ITEMS, dataset.backlog_stream(ITEMS))
        assert (
            rebuilt_df.count()
            == ingest.read_silver(lake, ITEMS).count()
            == dataset.backlog(ITEMS).count()
        )


def test_export_writes_nothing_if_any_table_exists(spark, warehouse):
    warehouse.write(spark.range(1), "orders")
    with pytest.raises(AnalysisException, match="already exists"):
        warehouse.export({"orderitems": spark.range(2), "orders": spark.range(2)})
    assert (
        not warehouse.has_table("orderitems") and warehouse.read("orders").count() == 1
    )


def test_register_does_not_replace_managed_table(spark, lake):
    spark.range(3).write.saveAsTable("managed_elsewhere")
    lake.append(spark.range(1), "managed_elsewhere")
    with pytest.raises(ValueError, match="is taken"):
        lake.register("managed_elsewhere")
    assert spark.table("managed_elsewhere").count() == 3
