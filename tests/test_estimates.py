"""Check that approximate results are within their error bounds, using exact results from DuckDB."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import sorted_rows, sql_rows
from tests.made_up import order, table
from tillstream.operators import sketches
from tillstream.plans import estimates
from tillstream.plans.quality import audit_order_sample
from tillstream.schemas import STORED_ORDERS_SCHEMA
from tillstream.sources.dataset import Dataset
from tillstream.storage import Storage


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def order_ids_by_day(data_dir: str) -> dict[tuple, tuple]:
    rows = sql_rows(
        data_dir,
        """SELECT topic, broker_ts::DATE, list(payload ->> 'OrderID') FROM {messages}
        WHERE topic IN ('orders', 'orderitems') AND (payload ->> 'OrderID') IS NOT NULL GROUP BY ALL""",
    )
    return {(topic, day): ids for topic, day, ids in rows}


def test_approx_distinct_orders_are_within_five_percent(spark, every_data):
    daily_ids = order_ids_by_day(every_data)
    cumulative_ids = defaultdict(set)
    rows = sorted_rows(estimates.approx_distinct_orders(spark, every_data))
    assert [row[:2] for row in rows] == list(daily_ids)
    for topic, day, message_count, distinct_orders, distinct_to_date in rows:
        ids = daily_ids[topic, day]
        cumulative_ids[topic].update(ids)
        assert message_count == len(ids)
        assert is_close(distinct_orders, len(set(ids))) and is_close(
            distinct_to_date, len(cumulative_ids[topic])
        )


def test_stored_sketches_estimate_distinct_orders_for_date_range(
    spark, typical_data, lake
):
    sketches_df = lake.replace(
        sketches.build_daily_order_sketches(Dataset(spark, typical_data).messages),
        "sketches",
    )
    ids_by_topic = defaultdict(set)
    for (topic, day), ids in order_ids_by_day(typical_data).items():
        ids_by_topic[topic].update(
            ids if "2024-04-26" <= str(day) <= "2024-04-28" else ()
        )
    estimated = dict(
        sorted_rows(
            sketches.estimate_distinct_orders_between(
                sketches_df, "2024-04-26", "2024-04-28"
            )
        )
    )
    assert all(
        is_close(estimated[topic], len(ids)) for topic, ids in ids_by_topic.items()
    )


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, every_data):
    exact_rows = sql_rows(
        every_data,
        """SELECT country, global_id, list(total_amount ORDER BY total_amount) FROM store_orders
        WHERE total_amount IS NOT NULL GROUP BY ALL""",
    )
    rows = sorted_rows(estimates.approx_order_value_quantiles(spark, every_data))
    for (*store_key, n, p50, p90, p99), (*expected_key, amounts) in zip(
        rows, exact_rows, strict=True
    ):
        assert (store_key, n) == (expected_key, len(amounts)) and p50 <= p90 <= p99
        for quantile, estimate in {0.5: p50, 0.9: p90, 0.99: p99}.items():
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert max(min_rank, math.floor((quantile - 0.005) * n)) <= min(
                max_rank, math.ceil((quantile + 0.005) * n) + 1
            )


def assert_popular_baskets_match(popular_df, exact_counts: Counter) -> None:
    basket_count = exact_counts.total()
    rows = sorted_rows(popular_df)
    assert {
        label for label, count in exact_counts.items() if count >= 0.005 * basket_count
    } <= {row[0] for row in rows}
    for label, estimate, total_baskets in rows:
        assert (
            total_baskets == basket_count
            and exact_counts[label] >= 0.004 * basket_count
        )
        assert abs(estimate - exact_counts[label]) <= 0.001 * basket_count


def test_approx_popular_baskets_have_full_recall_and_bounded_count_error(
    spark, every_data
):
    labels = sql_rows(
        every_data,
        "SELECT string_agg(item_id, ',' ORDER BY item_id) FROM {basket_items} GROUP BY order_id",
    )
    popular_df = estimates.approx_popular_baskets(spark, every_data)
    assert_popular_baskets_match(popular_df, Counter(label for (label,) in labels))


def test_popular_baskets_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    item_counts = {1: 1000, 2: 799, 3: 60_000}
    item_ids = [
        *Counter(item_counts).elements(),
        *range(10, 10 + 200_000 - sum(item_counts.values())),
    ]
    items_df = table(spark, "order_id bigint, item_id bigint", enumerate(item_ids))
    assert_popular_baskets_match(
        sketches.estimate_frequent_baskets(items_df), Counter(map(str, item_ids))
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, every_data):
    exact_rows = sql_rows(
        every_data,
        """SELECT order_id, count(*), coalesce(order_id IN (SELECT order_id FROM store_orders), false)
        FROM {order_messages} WHERE order_id IS NOT NULL GROUP BY order_id""",
    )
    rows = sorted_rows(estimates.approx_known_order_screen(spark, every_data))
    assert [row[:2] for row in rows] == [row[:2] for row in exact_rows]
    confusion_matrix = Counter(
        (is_known, passed) for (*_, is_known), (*_, passed) in zip(exact_rows, rows)
    )
    assert confusion_matrix[True, False] == 0
    assert (
        confusion_matrix[False, True]
        <= 0.02 * (confusion_matrix[False, True] + confusion_matrix[False, False]) + 5
    )


def test_stored_bloom_filter_is_much_smaller_than_order_ids(spark, large_data, lake):
    orders_df = Dataset(spark, large_data).orders
    lake.replace(sketches.build_order_bloom_filter(orders_df), "filter")
    lake.replace(orders_df.select("order_id"), "ids")
    storage = Storage(spark, lake.root)
    assert storage.size_of(lake.path("filter")) * 8 < storage.size_of(lake.path("ids"))


def test_audit_sample_has_up_to_twenty_weighted_orders_per_store(spark, any_data):
    strata = sql_rows(
        any_data,
        """SELECT country, global_id, list(struct_pack(order_id, order_date, total_amount))
        FROM (SELECT DISTINCT * FROM store_orders WHERE order_id IS NOT NULL) GROUP BY ALL""",
    )
    samples_by_store = defaultdict(list)
    for country, global_id, *row in sorted_rows(audit_order_sample(spark, any_data)):
        samples_by_store[country, global_id].append(row)
    assert len(samples_by_store) == len(strata)
    for country, global_id, population in strata:
        sample, stratum_size = samples_by_store[country, global_id], len(population)
        assert [row[0] for row in sample] == list(range(1, min(stratum_size, 20) + 1))
        assert Counter(tuple(row[1:4]) for row in sample) <= Counter(population)
        assert all(
            row[4:] == [stratum_size, pytest.approx(stratum_size / len(sample))]
            for row in sample
        )


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    orders_df = table(
        spark,
        STORED_ORDERS_SCHEMA,
        [order(f"o{n}", global_id=f"s{s}") for s in range(400) for n in range(10)],
    )
    sample = sorted_rows(sketches.stratified_sample(orders_df, per_store=2))
    assert (
        sorted_rows(
            sketches.stratified_sample(
                orders_df.orderBy(F.desc("order_id")), per_store=2
            )
        )
        == sample
    )
    assert (
        sorted_rows(sketches.stratified_sample(orders_df, per_store=2, seed=1))
        != sample
    )
    sample_counts = Counter(row[3] for row in sample)
    assert len(sample_counts) == 10 and all(
        abs(count - 80) <= 4 * 8 for count in sample_counts.values()
    )
