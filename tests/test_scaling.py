"""Scalability checks on physical plans and data partitioning."""

import re
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tests.comparing import assert_same_rows, sorted_rows, run_sql
from tillstream.operators import relational
from tillstream.operators.generate import SyntheticOrders
from tillstream.operators.layers import (
    to_bronze,
    to_silver,
    serialize_records,
    parse_messages,
)
from tillstream.operators.sequencing import with_sequence
from tillstream.operators.skew import HotKeys
from tillstream.plans.catalog import all_plans
from tillstream.plans.sql import load_plan_sql
from tillstream.schemas import ITEMS, ORDERS
from tillstream.session import settings
from tillstream.sources.dataset import Dataset

# Makes the small test tables behave like tables that are too large to broadcast or to fit in a single task.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def data(spark, typical_data) -> Dataset:
    return Dataset(spark, typical_data)


def explain_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in sorted_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the query plans of all batch and streaming writes during a test."""
    plans = []

    def with_plan_capture(write):
        def wrapper(writer, *args, **kwargs):
            execution = writer._df._jdf.queryExecution()
            plans.append(
                (
                    execution.analyzed()
                    if writer._df.isStreaming
                    else execution.executedPlan()
                ).toString()
            )
            return write(writer, *args, **kwargs)

        return wrapper

    for method in ("save", "parquet", "text", "json"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    monkeypatch.setattr(
        DataStreamWriter, "start", with_plan_capture(DataStreamWriter.start)
    )
    return plans


@pytest.mark.parametrize("name", all_plans())
def test_plan_has_no_python_udf_cross_join_broadcast_or_global_window(
    spark, empty_data, name, monkeypatch, written_plans
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", -1)
    with settings(spark, LARGE_DATA_CONF):
        result = all_plans()[name](spark, empty_data)
        plan = "\n".join([explain_plan(result), *written_plans])
    assert not re.search("Python|InPandas|InArrow|Cartesian|Broadcast", plan)
    assert not re.search(
        r"windowspecdefinition\((\w+#\d+L? (ASC|DESC)|specifiedwindowframe)", plan
    )


@pytest.mark.parametrize(("unwrap", "json_passes"), [("strip", 1), ("decode", 2)])
def test_ingestion_never_shuffles(data, unwrap, json_passes):
    plan = explain_plan(to_silver(to_bronze(data.messages), ORDERS, unwrap))
    assert (count_shuffles(plan), plan.count("from_json(")) == (0, json_passes)
    assert count_shuffles(explain_plan(serialize_records(data.items, ITEMS))) == 0


def test_filters_do_not_reparse_json_and_topic_filter_is_pushed_down(data):
    plan = explain_plan(
        parse_messages(data.messages, ITEMS).where(
            "quantity > 0 AND item_id IS NOT NULL"
        )
    )
    assert plan.count("from_json(") == 2
    assert "EqualTo(topic,orderitems)" in plan and "msg_key" not in plan


def test_report_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, typical_data
):
    plan = explain_plan(all_plans()["sales_performance"](spark, typical_data))
    assert (
        "ReadSchema: struct<global_id:string,country:string,total_amount:bigint>"
        in plan
    )
    assert count_shuffles(plan) == 1 and "partial_sum" in plan


@pytest.mark.parametrize(
    ("limit", "shuffles"), [(relational.MAX_BROADCAST_BYTES, 0), (100, 2)]
)
def test_menu_is_broadcast_only_within_size_limit(
    spark, typical_data, monkeypatch, limit, shuffles
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", limit)
    with settings(spark, LARGE_DATA_CONF):
        priced_lines = all_plans()["price_till_lines"](spark, typical_data)
        assert count_shuffles(explain_plan(priced_lines)) == shuffles
        assert_same_rows(
            priced_lines, run_sql(typical_data, load_plan_sql("price_till_lines"))
        )


def test_sampling_limits_rows_per_store_before_shuffle(spark, typical_data):
    assert "row_number(), 20, Partial" in explain_plan(
        all_plans()["audit_order_sample"](spark, typical_data)
    )


def test_generating_a_trillion_orders_needs_no_shuffle(data):
    generator = SyntheticOrders(data.menu, 10**12, datetime(2024, 5, 6))
    assert (
        count_shuffles(explain_plan(generator.orders()))
        == count_shuffles(explain_plan(generator.items()))
        == 0
    )


def test_with_sequence_preserves_row_order_without_shuffle(spark):
    numbered_df, row_count = with_sequence(
        spark.range(0, 900, 3, numPartitions=7).where("id < 100 OR id > 400"), "n"
    )
    assert [n for _, n in sorted_rows(numbered_df)] == list(range(row_count))
    assert count_shuffles(explain_plan(numbered_df)) == 0


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_distributes_hot_key_across_tasks(spark, how):
    bucket = F.col("id") % 3
    facts = spark.range(9000).withColumn(
        "key", F.when(bucket == 0, 0).when(bucket == 1, F.col("id"))
    )
    lookup = spark.range(0, 9000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    with settings(spark, LARGE_DATA_CONF):
        skew_join = HotKeys.of(facts, "key", 20).join(facts, lookup, how)
        plain_join = facts.join(lookup, "key", how)
        assert_same_rows(skew_join, plain_join)
        assert (
            largest_task_share(skew_join) < 0.2
            and largest_task_share(plain_join) > 1 / 3
        )
