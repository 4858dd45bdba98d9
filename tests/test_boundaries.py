"""Boundary-value tests for the reports, with hand-computed expected results."""

from datetime import date, datetime

from tests.comparing import sorted_rows
from tests.made_up import item, order, write_dataset
from tillstream.plans import menu, quality, sales

LONDON_STORE = [(1, "UK", 7, "Quay", "South", "Europe/London", None)]


def orders_at(*times: str) -> list[tuple]:
    return [
        order(f"o{index}", order_date=f"2024-{time}")
        for index, time in enumerate(times)
    ]


def test_double_charges_are_grouped_at_60_second_gap_but_not_61(spark, tmp_path):
    orders = orders_at(
        "04-27 12:00:59", "04-27 12:01:59", "04-27 12:02:59", "04-27 12:04:00"
    )
    groups = quality.double_charge_groups(
        spark, write_dataset(tmp_path, store_orders=orders)
    )
    assert sorted_rows(
        groups.select("first_ts", "last_ts", "order_count", "excess_amount")
    ) == [(datetime(2024, 4, 27, 12, 0, 59), datetime(2024, 4, 27, 12, 2, 59), 3, 200)]


def test_peak_window_spans_midnight_with_exclusive_end_at_900_seconds(spark, tmp_path):
    orders = orders_at("04-27 23:50:00", "04-28 00:04:59", "04-28 00:05:00")
    peaks = sales.store_peak_load(spark, write_dataset(tmp_path, store_orders=orders))
    assert sorted_rows(
        peaks.select("order_day", "order_count", "peak_orders", "peak_start")
    ) == [
        (date(2024, 4, 27), 1, 2, datetime(2024, 4, 27, 23, 50)),
        (date(2024, 4, 28), 2, 2, datetime(2024, 4, 28, 0, 4, 59)),
    ]


def test_abc_class_changes_after_exactly_80_and_95_percent_cumulative_share(
    spark, tmp_path
):
    order_items = [
        item(f"i{n}", item_id=n, total_price=price)
        for n, price in enumerate([50, 30, 10, 5, 5], start=1)
    ]
    data_dir = write_dataset(
        tmp_path, store_orders=[order()], order_items=order_items, stores=LONDON_STORE
    )
    classes = menu.item_revenue_classes(spark, data_dir).select(
        "item_id", "cumulative_share", "revenue_class"
    )
    assert sorted_rows(classes) == [
        (1, 0.5, "A"),
        (2, 0.8, "A"),
        (3, 0.9, "B"),
        (4, 0.95, "B"),
        (5, 1.0, "C"),
    ]


def test_dst_gap_hour_is_empty_and_repeated_hour_counts_both_occurrences(
    spark, tmp_path
):
    # Europe/London had a DST transition at 01:00 UTC on both of these Sundays.
    orders = orders_at(
        "03-31 00:59:59", "03-31 01:00:00", "10-27 00:59:59", "10-27 01:00:00"
    )
    hours = sales.local_peak_hours(
        spark, write_dataset(tmp_path, store_orders=orders, stores=LONDON_STORE)
    )
    assert sorted_rows(
        hours.select("local_weekday", "local_hour", "order_count", "is_peak")
    ) == [
        (7, 0, 1, False),
        (7, 1, 2, True),
        (7, 2, 1, False),
    ]
