import math
from collections import Counter
from itertools import groupby

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, sorted_rows, run_sql
from tests.failures import delete_last_commit
from tests.made_up import append_messages, message, table
from tests.measuring import count_input_rows
from tillstream.operators.layers import filter_by_topics
from tillstream.plans.ingestion import bounded_batch_drain
from tillstream.schemas import OFFSETS_SCHEMA, POSITION_COLUMNS
from tillstream.sources.batch_tables import BatchTable, HistoryTable
from tillstream.sources.dataset import TABLE_SCHEMAS, Dataset
from tillstream.sources.log import FileLog, Subscription
from tillstream.streaming.consumers import (
    BoundedReader,
    ConsumerGroup,
    drain_groups,
    plan_batches,
    resume_groups,
)
from tillstream.streaming.runner import await_all


def assert_valid_batches(delivered_df, limit: int, first_no: int = 1) -> None:
    for _, messages in groupby(
        sorted_rows(delivered_df.select(*POSITION_COLUMNS, "batch_no")),
        key=lambda row: row[0],
    ):
        messages = list(messages)
        batch_sizes = Counter(batch_no for *_, batch_no in messages)
        assert sorted(batch_sizes) == list(range(first_no, first_no + len(batch_sizes)))
        assert max(batch_sizes.values()) <= limit
        for _, partition_rows in groupby(messages, key=lambda row: row[1]):
            batch_nos = [batch_no for *_, batch_no in partition_rows]
            assert batch_nos == sorted(batch_nos)


def failing_append(failing_batch_id: int):
    original_append = BatchTable.append

    def fail_or_append(batch_table, df, batch_id):
        if batch_id == failing_batch_id:
            raise OSError("storage unreachable")
        return original_append(batch_table, df, batch_id)

    return fail_or_append


def test_consumer_groups_track_offsets_independently_across_runs(spark, log, lake):
    def read_values(group_id):
        return [
            value
            for (value,) in sorted_rows(
                ConsumerGroup(lake, group_id).inbox.read().select("value")
            )
        ]

    offsets_df = table(
        spark,
        TABLE_SCHEMAS["consumer_offsets"],
        [("slow", "orders", 0, 0), ("ahead", "orders", 0, 9)],
    )
    append_messages(
        log.path,
        [
            message("orders", 5, "a"),
            message("orders", 0, "before the start", partition=1),
        ],
    )
    await_all(resume_groups(log, lake, offsets_df).values())
    assert (read_values("slow"), read_values("ahead")) == (["a"], [])

    delete_last_commit(lake.checkpoint("group_slow"))
    append_messages(
        log.path, [message("orders", 6, "b"), message("orders", 1, "c", partition=1)]
    )
    for _ in range(2):
        await_all(resume_groups(log, lake, offsets_df).values())
        assert (read_values("slow"), read_values("ahead")) == (["a", "b", "c"], ["c"])
    assert sorted_rows(ConsumerGroup(lake, "slow").offsets.read()) == [
        ("orders", 0, 7),
        ("orders", 1, 2),
    ]
    assert sorted_rows(ConsumerGroup(lake, "ahead").offsets.read()) == [
        ("orders", 0, 9),
        ("orders", 1, 2),
    ]


def test_offsets_are_not_committed_when_write_fails(spark, log, lake, monkeypatch):
    group = ConsumerGroup(lake, "g")
    subscription = Subscription(
        ["orders"], start=table(spark, OFFSETS_SCHEMA, [("orders", 0, 0)])
    )
    append_messages(log.path, [message("orders", 0, "a")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(HistoryTable, "append", failing_append(0))
        await_all([group.start(log, subscription)])
    assert sorted_rows(group.offsets.read()) == [("orders", 0, 0)]
    await_all([group.start(log, subscription)])
    assert sorted_rows(group.offsets.read()) == [("orders", 0, 1)]
    assert group.inbox.read().count() == 1


def test_backlog_is_fully_drained_in_bounded_batches(spark, any_data):
    expected = run_sql(
        any_data,
        "SELECT topic, partition_no, msg_offset, octet_length(msg_value) AS value_bytes FROM broker_log "
        "WHERE topic IN ('orders', 'orderitems')",
    )
    delivered_df = bounded_batch_drain(spark, any_data)
    assert_same_rows(delivered_df.drop("batch_no"), expected)
    assert_valid_batches(delivered_df, math.ceil(expected.num_rows / 8))


@pytest.mark.parametrize("limit", [1, 2, 31, 32, 100, 10_000])
def test_planned_batches_respect_size_limit(spark, awkward_data, limit):
    messages_df = filter_by_topics(Dataset(spark, awkward_data).messages, "orderitems")
    batches_df = messages_df.join(
        plan_batches(messages_df, limit), "partition_no"
    ).filter("msg_offset BETWEEN first AND last")
    assert batches_df.count() == messages_df.count()
    assert_valid_batches(batches_df, limit, first_no=0)


def test_bounded_reader_resumes_after_failure_between_batches(log, lake, monkeypatch):
    reader = BoundedReader(lake, "orders", limit=2)
    append_messages(log.path, [message("orders", offset, "x") for offset in range(5)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchTable, "append", failing_append(2))
        await_all([reader.start(log)])
    assert reader.read().count() == 2
    append_messages(log.path, [message("orders", 5, "x")])
    await_all([reader.start(log)])
    assert sorted_rows(reader.read().select("msg_offset", "batch_no")) == list(
        enumerate([1, 1, 2, 2, 3, 4])
    )


def test_batch_is_written_before_next_batch_payloads_are_read(spark, log, lake):
    def inject_payload_error(df):
        value = F.when(F.col("msg_offset") < 4, F.col("msg_value")).otherwise(
            F.raise_error("payload was read")
        )
        return df.withColumn("msg_value", value)

    class FailingPayloadLog(FileLog):
        def read(self):
            return inject_payload_error(super().read())

        def stream(self, subscription, checkpoint):
            return inject_payload_error(super().stream(subscription, checkpoint))

    append_messages(log.path, [message("orders", offset, "x") for offset in range(6)])
    reader = BoundedReader(lake, "orders", limit=2)
    with pytest.raises(StreamingQueryException, match="payload was read"):
        await_all([reader.start(FailingPayloadLog(spark, log.path))])
    assert sorted_rows(reader.read().select("msg_offset", "batch_no")) == list(
        enumerate([1, 1, 2, 2])
    )


def test_batch_scans_only_its_offset_range(spark, log, lake):
    reader = BoundedReader(lake, "orders", limit=5000)
    append_messages(
        log.path, [message("orders", offset, "x") for offset in range(5000)]
    )
    await_all([reader.start(log)])
    append_messages(log.path, [message("orders", 5000, "x")])
    assert 0 < count_input_rows(spark, lambda: await_all([reader.start(log)])) < 100


def test_drain_groups_limits_concurrent_queries(spark, log, lake, monkeypatch):
    original_start = ConsumerGroup.start
    active_query_counts = []

    def start_spy(*args):
        query = original_start(*args)
        active_query_counts.append(len(spark.streams.active))
        return query

    monkeypatch.setattr(ConsumerGroup, "start", start_spy)
    append_messages(log.path, [message("orders", offset, "x") for offset in range(3)])
    offsets_df = table(
        spark,
        TABLE_SCHEMAS["consumer_offsets"],
        [(str(offset), "orders", 0, offset) for offset in range(3)],
    )
    group_ids = sorted(drain_groups(log, lake, offsets_df, at_once=2))
    assert [
        ConsumerGroup(lake, group_id).inbox.read().count() for group_id in group_ids
    ] == [3, 2, 1]
    assert max(active_query_counts) <= 2
