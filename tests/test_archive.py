import json
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import sorted_rows
from tests.failures import delete_last_commit
from tests.made_up import START, append_messages, at, item, item_message, message, table
from tillstream.jobs.archive import backfill_orders, compact_archive
from tillstream.operators.archive import replay_archive
from tillstream.schemas import ITEMS, TOPICS
from tillstream.sources.archive import (
    read_archive_files,
    read_archive_lines,
    read_compacted,
)
from tillstream.sources.dataset import TABLE_SCHEMAS, Dataset
from tillstream.sources.log import EARLIEST, LATEST
from tillstream.storage import Storage
from tillstream.streaming.archive import start_archive
from tillstream.streaming.runner import DRAIN_TRIGGER, await_all

START_EPOCH_SECONDS = int(START.timestamp())


@pytest.fixture
def root(tmp_path) -> Path:
    return tmp_path / "archive"


@pytest.fixture
def run_archive(log, root, tmp_path):
    def run(checkpoint_name="checkpoints", start=EARLIEST, **options):
        checkpoint_dir = str(tmp_path / checkpoint_name)
        await_all(
            start_archive(
                log,
                TOPICS,
                str(root),
                checkpoint_dir,
                start=start,
                trigger=DRAIN_TRIGGER,
                **options,
            ).values()
        )

    return run


def archived_lines(root: Path) -> list[str]:
    return sorted(
        line
        for file in root.glob("*/[0-9]*/part-*")
        for line in file.read_text().splitlines()
    )


def test_files_are_partitioned_by_topic_and_second_non_empty_and_within_batch_size(
    log, root, run_archive
):
    append_messages(
        log.path,
        [
            message("orders", offset, '"x"', at(seconds=offset // 5))
            for offset in range(6)
        ],
    )
    append_messages(
        log.path,
        [
            message("orderitems", offset, text)
            for offset, text in enumerate([None, "", '""'])
        ],
    )
    run_archive(batch_size=2, folder_seconds=1)
    files = [file for file in root.rglob("part-*")]
    assert all(
        re.fullmatch(r"part-\d+-[0-9a-f-]{36}\.c\d+\.txt", file.name) for file in files
    )
    assert sorted(
        (str(file.parent.relative_to(root)), file.read_text()) for file in files
    ) == [
        (f"orders/{START_EPOCH_SECONDS}", "x\n"),
        (f"orders/{START_EPOCH_SECONDS}", "x\nx\n"),
        (f"orders/{START_EPOCH_SECONDS}", "x\nx\n"),
        (f"orders/{START_EPOCH_SECONDS + 1}", "x\n"),
    ]


def test_batch_replay_is_idempotent(log, root, run_archive, tmp_path):
    append_messages(log.path, [message("orders", 0, "a")])
    run_archive()
    delete_last_commit(str(tmp_path / "checkpoints" / "archive_orders"))
    append_messages(log.path, [message("orders", 1, "b")])
    run_archive()
    assert archived_lines(root) == ["a", "b"]


def test_partially_committed_batch_completes_on_restart(
    log, root, run_archive, monkeypatch
):
    original_move = Storage.move

    def fail_in_second_hour(storage, source, target):
        if f"/{START_EPOCH_SECONDS + 3600}" in target:
            raise OSError("storage unreachable")
        original_move(storage, source, target)

    append_messages(
        log.path, [message("orders", 0, "a"), message("orders", 1, "b", at(hours=1))]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Storage, "move", fail_in_second_hour)
        run_archive()
    assert archived_lines(root) == ["a"]
    run_archive()
    assert archived_lines(root) == ["a", "b"]


def test_new_directory_is_renamed_once_and_only_late_files_are_moved_individually(
    log, root, run_archive, monkeypatch
):
    original_move, move_targets = Storage.move, []

    def spy_move(storage, source, target):
        original_move(storage, source, target)
        move_targets.append(target)

    monkeypatch.setattr(Storage, "move", spy_move)
    append_messages(log.path, [message("orders", offset, "a") for offset in range(5)])
    append_messages(log.path, [message("orders", 5, "late")])
    run_archive(batch_size=1)
    partition_dir, late_file = (
        Path(target) for target in move_targets if f"/{START_EPOCH_SECONDS}" in target
    )
    assert (
        partition_dir == late_file.parent == root / "orders" / str(START_EPOCH_SECONDS)
    )
    assert archived_lines(root) == [*"aaaaa", "late"]


def test_restart_with_new_checkpoint_appends_to_existing_archive(
    spark, log, root, run_archive
):
    append_messages(log.path, [message("orders", 0, "a")])
    run_archive()
    run_archive("new checkpoints", LATEST)
    append_messages(log.path, [message("orders", 1, "b")])
    run_archive("new checkpoints", LATEST)
    assert sorted_rows(read_archive_lines(spark, str(root)).select("line")) == [
        ("a",),
        ("b",),
    ]


def test_records_round_trip_through_archive_and_replay(spark, log, root, run_archive):
    append_messages(log.path, [item_message(0, item(item_name='é "\\\n'))])
    run_archive()
    replayed_df = replay_archive(read_archive_files(spark, str(root)), ITEMS)
    assert sorted_rows(replayed_df.select(*ITEMS.columns)) == [
        item(item_id="1", item_name='é "\\\n')
    ]
    assert list(json.loads(archived_lines(root)[0])) == ITEMS.keys


def test_backfill_is_idempotent(spark, awkward_data, lake):
    data = Dataset(spark, awkward_data)
    backfilled_count = backfill_orders(data.archive_files, data.orders, lake).count()
    assert backfilled_count > 0
    assert backfill_orders(data.archive_files, data.orders, lake).isEmpty()
    assert lake.read("orders").count() == data.orders.count() + backfilled_count


def test_recompaction_overwrites_only_affected_day_partition(spark, root):
    def compact(*files):
        compact_archive(table(spark, TABLE_SCHEMAS["archive_files"], files), str(root))

    compact(
        ("/orders/0/a.json", "1\n2"),
        ("/orders/5/b.json", "3"),
        ("/orders/86400/c.json", "4"),
    )
    compact(("/orders/86400/c.json", "4\n5"), ("/orders/172800/idle.json", ""))
    assert sorted_rows(read_compacted(spark, str(root)).select("line")) == [
        (line,) for line in "12345"
    ]
    assert sorted(file.parent.name for file in root.rglob("part-*")) == [
        "archive_day=1970-01-01",
        "archive_day=1970-01-02",
    ]


def test_recompaction_clears_day_partition_when_its_only_file_is_empty(spark, root):
    for text in ("1\n2", ""):
        report = compact_archive(
            table(spark, TABLE_SCHEMAS["archive_files"], [("/orders/0/a.json", text)]),
            str(root),
        )
    assert sorted_rows(report.drop("topic", "archive_day")) == [(1, 1, 0, 0, 0)]
    assert not [file for file in root.glob("topic=*/*/*") if file.is_file()]
