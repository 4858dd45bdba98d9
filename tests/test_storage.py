from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.comparing import sorted_rows
from tests.made_up import table
from tillstream.scratch import get_shared_root, temporary_folder
from tillstream.sources.batch_tables import (
    BatchTable,
    HistoryTable,
    KeyedTable,
    key_bucket,
)
from tillstream.storage import ManagedFolders

SCHEMA = "key string, value int"


def mock_session(master: str, checkpoint_dir: str | None):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_root_uses_configured_checkpoint_dir():
    assert (
        get_shared_root(mock_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared/tillstream-app"
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(mock_session("yarn", None))


def test_temporary_folder_is_deleted_on_exit(spark):
    with temporary_folder(spark, "test") as folder:
        local_path = Path(urlparse(folder).path)
        (local_path / "file").touch()
    assert not local_path.exists()


def test_unmanaged_folder_is_never_deleted_or_overwritten(spark, tmp_path):
    storage = ManagedFolders(spark, str(tmp_path))
    assert not storage.write_once(str(tmp_path), pytest.fail)
    storage.discard(str(tmp_path))
    assert tmp_path.exists()


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), SCHEMA)
    df = table(spark, SCHEMA, [("a", 1), ("b", 2)]).repartition(2)
    with pytest.raises(Exception, match="bad row"):
        batch_table.append(
            df.filter(F.assert_true(F.col("value") == 1, "bad row").isNull()), 0
        )
    assert list(tmp_path.iterdir()) == []
    assert batch_table.append(df, 0)
    assert not batch_table.append(df.limit(1), 0)
    assert sorted_rows(batch_table.read()) == [("a", 1, 0), ("b", 2, 0)]


def test_upsert_replaces_all_rows_for_matching_keys_only(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    keyed_table.create(
        table(spark, SCHEMA, [("a", 0), ("a", 0), ("b", 0), ("b", 0), (None, 0)])
    )
    initial_snapshot = keyed_table.read()
    keyed_table.upsert(table(spark, SCHEMA, [("a", 9), (None, 9)]), 0)
    keyed_table.upsert(table(spark, SCHEMA, [("a", 1), ("c", 1)]), 1)
    assert not keyed_table.upsert(table(spark, SCHEMA, [("a", 9)]), 0)
    keyed_table.create(table(spark, SCHEMA, [("z", 0)]))
    assert sorted_rows(keyed_table.read()) == [
        (None, 9),
        ("a", 1),
        ("b", 0),
        ("b", 0),
        ("c", 1),
    ]
    assert {value for _, value in sorted_rows(initial_snapshot)} == {0}


def test_compaction_preserves_data_and_deletes_only_batches_from_current_run(
    spark, tmp_path
):
    def get_batch_ids(subdir):
        return BatchTable(spark, str(tmp_path / subdir), SCHEMA).batch_ids()

    KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).upsert(
        table(spark, SCHEMA, [("earlier run", 0)]), 0
    )
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], fold_every=2)
    for batch_id in range(1, 7):
        keyed_table.upsert(
            table(spark, SCHEMA, [(f"k{batch_id % 3}", batch_id)]), batch_id
        )
    assert sorted_rows(keyed_table.read()) == [
        ("earlier run", 0),
        ("k0", 6),
        ("k1", 4),
        ("k2", 5),
    ]
    assert (get_batch_ids("snapshots"), get_batch_ids("changes")) == (
        [3, 5],
        [0, 4, 5, 6],
    )


def test_old_batches_are_compacted_and_stay_readable_by_batch_and_by_key(
    spark, tmp_path
):
    history = HistoryTable(
        spark, str(tmp_path), SCHEMA, key_bucket("key"), merge_every=2
    )
    for batch_id in range(9):
        assert history.append(
            table(spark, SCHEMA, [(f"k{batch_id % 3}", batch_id)]), batch_id
        )
    assert not history.append(table(spark, SCHEMA, [("replayed", 0)]), 3)
    assert sorted_rows(history.read().select("value", "batch_id")) == [
        (n, n) for n in range(9)
    ]
    assert sorted_rows(history.read_batch(4)) == [("k1", 4)]
    assert sorted_rows(
        history.read_like(table(spark, SCHEMA, [("k1", 0)]), before=7)
    ) == [("k1", 1), ("k1", 4)]
    batch_ranges = {
        folder.name.removeprefix("batches-") for folder in tmp_path.iterdir()
    }
    assert batch_ranges - {"0-3", "4-5", "6-6", "7-7"} == {"0-7", "8-8"}
    assert {Path(file).parent.name for file in history.read().inputFiles()} == {
        "batches-0-7",
        "batches-8-8",
    }
