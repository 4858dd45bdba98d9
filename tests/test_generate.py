import math
import uuid
from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest

from tests import made_up
from tests.comparing import sorted_rows
from tillstream.operators.generate import SyntheticOrders
from tillstream.plans import tills
from tillstream.schemas import COUNTRIES, ITEMS, MENU_SCHEMA, ORDERS, PAYMENT_METHODS
from tillstream.sources.dataset import Dataset


@pytest.fixture(scope="module")
def generated(spark) -> SyntheticOrders:
    return SyntheticOrders(
        made_up.table(spark, MENU_SCHEMA, made_up.MENU),
        5000,
        datetime(2024, 3, 10, 1, 55),
    )


@pytest.fixture(scope="module")
def orders(generated):
    return generated.orders().toArrow().to_pandas()


@pytest.fixture(scope="module")
def items(generated):
    return generated.items().toArrow().to_pandas()


def assert_uniform(samples, domain):
    counts = Counter(samples)
    probability = 1 / len(domain)
    assert set(counts) == set(domain)
    stddev = math.sqrt(counts.total() * probability * (1 - probability))
    assert all(
        abs(count - counts.total() * probability) <= 5 * stddev
        for count in counts.values()
    )


def test_generated_values_are_uniformly_distributed(orders, items):
    assert_uniform(orders.store_id, range(1, 51))
    assert_uniform(orders.payment_method, PAYMENT_METHODS)
    assert_uniform(orders.line_count, range(1, 6))
    assert_uniform(
        orders.order_date,
        [f"2024-03-10 {m // 60:02}:{m % 60:02}:00" for m in range(117, 126)],
    )
    assert_uniform(items.quantity, range(1, 4))
    assert_uniform(zip(items.item_id, items.item_name, items.unit_price), made_up.MENU)


def test_store_id_and_line_count_are_independent(orders):
    assert_uniform(
        zip(orders.store_id % 5, orders.line_count),
        [(a, b) for a in range(5) for b in range(1, 6)],
    )


def test_ids_are_distinct_version_4_uuids(orders, items):
    ids = [*orders.order_id, *items.order_item_id]
    assert len(set(ids)) == len(ids)
    assert all(str(uuid.UUID(record_id, version=4)) == record_id for record_id in ids)


def test_orders_are_consistent_with_line_items(orders, items):
    join_keys = ["country", "order_no", "order_id"]
    totals_pdf = items.groupby(join_keys).agg(
        n=("line_no", "size"), last=("line_no", "max"), amount=("total_price", "sum")
    )
    joined_pdf = orders.join(totals_pdf, on=join_keys)
    assert len(totals_pdf) == len(joined_pdf) == 5000 * len(COUNTRIES)
    assert (joined_pdf.line_count == joined_pdf.n).all() and (
        joined_pdf.line_count == joined_pdf["last"]
    ).all()
    assert (joined_pdf.total_amount == joined_pdf.amount).all()
    assert (items.total_price == items.quantity * items.unit_price).all()
    assert (
        orders.global_id == orders.country.str[:3] + "-" + orders.store_id.astype(str)
    ).all()


def test_generated_orders_are_deterministic_per_seed(generated):
    uk_generator = replace(
        generated,
        orders_per_country=7,
        countries=["UK"],
        menu=generated.menu.repartition(3),
    )
    assert sorted_rows(uk_generator.items()) == sorted_rows(
        generated.items().where("country = 'UK' AND order_no <= 7")
    )
    assert not set(sorted_rows(uk_generator.orders().select("order_id"))) & set(
        sorted_rows(replace(uk_generator, seed=1).orders().select("order_id"))
    )


def test_empty_menu_raises_value_error(generated):
    with pytest.raises(ValueError, match="empty menu"):
        replace(generated, menu=generated.menu.limit(0)).orders()


def test_generated_orders_match_dataset_size_and_are_published_unchanged(
    spark, any_data
):
    orders_df = tills.generate_orders(spark, any_data)
    items_df = tills.generate_order_items(spark, any_data)
    assert orders_df.count() == 3 * math.ceil(
        Dataset(spark, any_data).orders.count() / 3
    )
    published_df = tills.publish_generated_orders(spark, any_data)
    for feed, expected_df in {ORDERS: orders_df, ITEMS: items_df}.items():
        topic_df = published_df.where(published_df.topic == feed.topic)
        assert sorted_rows(topic_df.select(*feed.columns)) == sorted_rows(
            expected_df.select(*feed.columns)
        )
