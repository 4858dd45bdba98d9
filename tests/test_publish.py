import json
from collections import defaultdict
from functools import partial

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, sorted_rows
from tests.failures import with_task_retry
from tests.made_up import START, append_messages, item, message, table
from tests.measuring import count_input_rows
from tillstream.jobs.publish import (
    REJECTED_LINES,
    publish_records,
    publish_till_lines,
    published_records,
)
from tillstream.plans import tills
from tillstream.schemas import (
    ITEMS,
    MESSAGE_SCHEMA,
    OFFSETS_SCHEMA,
    STORED_ITEMS_SCHEMA,
)
from tillstream.session import run_concurrently
from tillstream.sources.dataset import Dataset
from tillstream.sources.kafka import (
    KafkaLog,
    from_kafka_records,
    kafka_start,
    topic_options,
)
from tillstream.sources.log import FileLog, Subscription


def offsets_by_partition(messages) -> dict[int, list[int]]:
    offsets = defaultdict(list)
    for partition, offset in sorted_rows(messages.select("partition_no", "msg_offset")):
        offsets[partition].append(offset)
    return offsets


def make_items(spark, count: int):
    return table(
        spark, STORED_ITEMS_SCHEMA, [item(f"i{number}") for number in range(count)]
    )


def test_republished_items_round_trip_with_contiguous_offsets(spark, any_data):
    replayed = tills.republish_order_items(spark, any_data)
    assert_same_rows(replayed.select(*ITEMS.columns), Dataset(spark, any_data).items)
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition(replayed).values()
    )
    for value, *fields in sorted_rows(replayed.select("value", *ITEMS.columns)):
        assert list(json.loads(json.loads(value)).items()) == list(
            zip(ITEMS.keys, fields)
        )


def test_publish_continues_from_end_offsets_of_target_topic(spark, log):
    append_messages(
        log.path,
        [
            message("orderitems", 70, "{}", partition=1),
            message("orders", 500, "{}", partition=2),
        ],
    )
    publish_records(make_items(spark, 6), ITEMS, log)
    publish_records(make_items(spark, 3), ITEMS, log)
    items = log.read().filter("topic = 'orderitems'")
    assert offsets_by_partition(items) == {
        0: [0, 1, 2],
        1: [70, 71, 72, 73],
        2: [0, 1],
        3: [0],
    }
    assert items.filter(F.col("msg_key").isNotNull()).isEmpty()


def test_concurrent_publishers_get_unique_offsets(spark, log):
    run_concurrently(
        spark, *[partial(publish_records, make_items(spark, 100), ITEMS, log)] * 3
    )
    assert offsets_by_partition(log.read()) == {
        partition: list(range(75)) for partition in range(4)
    }


def test_publish_scans_existing_messages_only_after_external_writes(spark, log):
    publish_records(make_items(spark, 4000), ITEMS, log)
    assert (
        count_input_rows(
            spark, partial(publish_records, make_items(spark, 1), ITEMS, log)
        )
        < 10
    )
    append_messages(log.path, [message("orderitems", 5000, "{}")])
    publish_records(make_items(spark, 1), ITEMS, log)
    assert offsets_by_partition(log.read())[0][-4:] == [999, 1000, 5000, 5001]


def test_task_retries_do_not_drop_or_duplicate_messages(spark, log):
    items = make_items(spark, 100)
    publish_records(with_task_retry(items.repartition(3)), ITEMS, log)
    assert_same_rows(published_records(log, ITEMS).select(*ITEMS.columns), items)
    assert offsets_by_partition(log.read()) == {
        partition: list(range(25)) for partition in range(4)
    }


def test_every_till_line_is_published_or_rejected_with_reason(
    spark, awkward_data, log, lake
):
    data = Dataset(spark, awkward_data)
    publish_till_lines(data.till_lines, data.menu, log, lake)
    rejected = lake.read(REJECTED_LINES)
    assert (
        rejected.count() + published_records(log, ITEMS).count()
        == data.till_lines.count()
    )
    assert sorted_rows(rejected.select("reason").distinct()) == [
        ("no_order_id",),
        ("no_quantity",),
        ("not_on_menu",),
    ]


def test_streaming_from_missing_log_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        FileLog(spark, str(tmp_path / "typo")).stream(
            Subscription(), str(tmp_path / "checkpoint")
        )


def test_subscription_rejects_invalid_start_position():
    with pytest.raises(ValueError, match="start must be"):
        Subscription(start="newest")


def test_kafka_options_include_only_subscribed_topics():
    assert topic_options(Subscription(pattern="order.*")) == {
        "subscribePattern": "order.*"
    }
    assert topic_options(Subscription(["orders", "preorders"], "order.*")) == {
        "subscribe": "orders"
    }
    with pytest.raises(ValueError, match="none of the topics"):
        topic_options(Subscription(["orders"], "order*"))


def test_kafka_starts_from_saved_offsets_and_defaults_to_latest(spark):
    kafka = KafkaLog(
        spark,
        "broker:9092",
        partitions={"orders": 2},
        options={"maxOffsetsPerTrigger": "500"},
    )
    saved_offsets = table(
        spark, OFFSETS_SCHEMA, [("orders", 1, 2**40), ("payments", 0, 5)]
    )
    options = kafka.stream_options(Subscription(["orders"], start=saved_offsets))
    assert json.loads(options.pop("startingOffsets")) == {
        "orders": {"0": -1, "1": 2**40}
    }
    assert options == {
        "kafka.bootstrap.servers": "broker:9092",
        "maxOffsetsPerTrigger": "500",
        "subscribe": "orders",
    }


def test_kafka_preserves_saved_offsets_and_validates_partition_counts(spark):
    def get_starting_offsets(**partitions):
        return json.loads(
            KafkaLog(spark, "broker:9092", partitions).stream_options(subscription)[
                "startingOffsets"
            ]
        )

    subscription = Subscription(
        ["orders", "payments"], start=table(spark, OFFSETS_SCHEMA, [("orders", 40, 7)])
    )
    offsets = get_starting_offsets(orders=48, payments=1)
    assert (offsets["orders"]["40"], len(offsets["orders"]), offsets["payments"]) == (
        7,
        48,
        {"0": -1},
    )
    with pytest.raises(ValueError, match="partition 40"):
        get_starting_offsets(orders=32, payments=1)
    with pytest.raises(ValueError, match="number of partitions"):
        get_starting_offsets(orders=48)


def test_kafka_batch_limit_sets_max_offsets_per_trigger(spark):
    assert (
        KafkaLog(spark, "broker:9092")
        .limited_to(50)
        .stream_options(Subscription())["maxOffsetsPerTrigger"]
        == "50"
    )


def test_kafka_starting_offsets_are_read_from_checkpoint(spark, tmp_path):
    # Write a synthetic checkpoint in the Kafka connector's format.
    (tmp_path / "sources/0").mkdir(parents=True)
    (tmp_path / "sources/0/0").write_text('\0v1\n{"orders":{"0":5,"40":7}}')
    assert sorted_rows(kafka_start(spark, str(tmp_path))) == [
        ("orders", 0, 5),
        ("orders", 40, 7),
    ]


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records = table(
        spark, f"{schema}, timestampType int", [(None, b"{}", "orders", 3, 9, START, 0)]
    )
    expected = table(spark, MESSAGE_SCHEMA, [message("orders", 9, "{}", partition=3)])
    assert from_kafka_records(records).dtypes == expected.dtypes
    assert_same_rows(from_kafka_records(records), expected)
