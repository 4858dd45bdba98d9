import json
from datetime import date

import pytest

from tests import made_up
from tests.comparing import sorted_rows
from tests.made_up import item, order, table
from tillstream.jobs import lake_tables
from tillstream.operators.layers import filter_by_topics
from tillstream.operators.orders import union_feeds
from tillstream.operators.sales import build_regional_rollup
from tillstream.schemas import (
    MENU_SCHEMA,
    STORED_ITEMS_SCHEMA,
    STORED_ORDERS_SCHEMA,
    STORES_SCHEMA,
    TOPICS,
)
from tillstream.sources.dataset import Dataset
from tillstream.sources.warehouse import Warehouse


def test_every_message_is_accepted_without_nulls_or_quarantined(
    spark, awkward_data, lake
):
    messages_df = Dataset(spark, awkward_data).messages
    quarantined_count = lake_tables.quarantine_messages(messages_df, lake).count()
    accepted_per_topic = [
        sorted_rows(lake.read(f"accepted_{topic}")) for topic in TOPICS
    ]
    assert (
        quarantined_count + sum(map(len, accepted_per_topic))
        == filter_by_topics(messages_df, *TOPICS).count()
    )
    assert all(
        rows and all(None not in row for row in rows) for rows in accepted_per_topic
    )


def test_rejected_orders_are_stored_with_reason(spark, lake):
    invalid_rows = [
        order(None),
        order(store_id=None),
        order(total_amount=None),
        order(country=" "),
        order(order_date=""),
    ]
    orders_df = table(
        spark,
        STORED_ORDERS_SCHEMA,
        [*invalid_rows, order(), order(country=" uk", payment_method="CASH ")],
    )
    assert lake_tables.load_clean_orders(orders_df, lake).count() == 1
    reasons = [
        reason
        for (reason,) in sorted_rows(lake.read("rejected_orders").select("reason"))
    ]
    assert reasons == [
        "bad_date",
        "no_country",
        "no_order_id",
        "no_store_id",
        "no_total",
    ]


def test_fact_reload_overwrites_only_requested_day_partition(spark, lake):
    orders_df = table(
        spark,
        STORED_ORDERS_SCHEMA,
        [order("o1"), order("o2", order_date="2024-04-28 00:00:00")],
    )
    stores_df = table(spark, STORES_SCHEMA, made_up.STORES)
    menu_df = table(spark, MENU_SCHEMA, made_up.MENU)

    def load_facts(quantity, days=None):
        items_df = table(
            spark,
            STORED_ITEMS_SCHEMA,
            [item(f"i{n}", f"o{n}", quantity=quantity) for n in (1, 2, 3)],
        )
        facts_df = lake_tables.load_sales_facts(
            items_df, orders_df, stores_df, menu_df, lake, days
        )
        return sorted_rows(facts_df.select("order_day", "quantity"))

    assert load_facts(1) == [(date(2024, 4, 27), 1), (date(2024, 4, 28), 1)]
    assert load_facts(2, [date(2024, 4, 28)]) == [
        (date(2024, 4, 27), 1),
        (date(2024, 4, 28), 2),
    ]
    assert sorted_rows(lake.read("lines_without_order")) == [item("i3", "o3")]


@pytest.mark.parametrize("days", [[date(2024, 4, 27), date(2024, 4, 28)], None])
def test_fact_reload_clears_day_partition_with_no_remaining_orders(spark, lake, days):
    stores_df = table(spark, STORES_SCHEMA, made_up.STORES)
    menu_df = table(spark, MENU_SCHEMA, made_up.MENU)
    for versions in ([order()], [order(), order(order_date="2024-04-28 00:00:00")]):
        items_df = table(spark, STORED_ITEMS_SCHEMA, [item()])
        orders_df = table(spark, STORED_ORDERS_SCHEMA, versions)
        lake_tables.load_sales_facts(
            items_df, orders_df, stores_df, menu_df, lake, days, list_orphans=False
        )
    assert sorted_rows(lake.read("sales_facts").select("order_day")) == [
        (date(2024, 4, 28),)
    ]


def test_order_documents_are_exported_as_json_lines(spark, tmp_path):
    orders_df = table(spark, STORED_ORDERS_SCHEMA, [order("o1"), order("o2")])
    items_df = table(spark, STORED_ITEMS_SCHEMA, [item()])
    lake_tables.export_order_documents(orders_df, items_df, str(tmp_path / "documents"))
    lines = [
        line
        for file in (tmp_path / "documents").glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert {doc["order_id"]: len(doc["lines"]) for doc in map(json.loads, lines)} == {
        "o1": 1,
        "o2": 0,
    }


def test_refresh_overwrites_dashboard_table(spark, tmp_path):
    warehouse = Warehouse.in_folder(spark, str(tmp_path))
    items_df = table(spark, STORED_ITEMS_SCHEMA, [item()])
    for country in ("India", "UK"):
        lake_tables.refresh_dashboard(
            table(spark, STORED_ORDERS_SCHEMA, [order(country=country)]),
            items_df,
            warehouse,
        )
    assert sorted_rows(warehouse.read("dashboard")) == [
        ("UK", date(2024, 4, 27), 1, 100, 1, 2, 1, "Cash")
    ]


def test_union_feeds_matches_columns_by_name(spark):
    feeds = {
        "plain": table(spark, "a int, b string", [(1, "x"), (1, "x")]),
        "reversed": table(spark, "b string, a int", [("y", 2)]),
        "short": table(spark, "a int", [(3,)]),
    }
    assert sorted_rows(union_feeds(feeds)) == [("plain", 1, "x")] * 2 + [
        ("reversed", 2, "y"),
        ("short", 3, None),
    ]


def test_duplicate_store_rows_do_not_double_count_sales(spark):
    stores_df = table(
        spark,
        STORES_SCHEMA,
        [
            (key, "UK", 7, None, region, None, None)
            for key, region in [(2, "A"), (1, "B")]
        ],
    )
    rollup_df = build_regional_rollup(
        table(spark, STORED_ORDERS_SCHEMA, [order()]), stores_df
    )
    assert sorted_rows(rollup_df.select("rollup_level", "sales_region", "revenue")) == [
        ("chain", None, 100),
        ("country", None, 100),
        ("region", "B", 100),
        ("store", "B", 100),
    ]
