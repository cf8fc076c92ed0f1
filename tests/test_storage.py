"""Tests for storage folders, versioned stores and streaming sink tables."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from paysieve.sources.batch_tables import BatchTable, UpsertTable
from paysieve.storage import (
    SHARED_FOLDER_SETTING,
    VersionedStore,
    resolve_job_folder,
    materialize,
    get_shared_folder,
)
from tests.support import create_df, collect_sorted_tuples

SCHEMA = "key string, n int"


def test_materialize_checkpoints_to_configured_shared_folder(spark):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    assert materialize(spark.range(5)).count() == 5
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    assert Path(resolve_job_folder(spark, "some_job").path).parent == shared_dir


def test_get_shared_folder_raises_when_unconfigured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_existing_data_is_never_overwritten(spark, output):
    (output / "table").write_table(spark.range(2))
    output.write_json("note", "first")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        (output / "table").write_table(spark.range(9))
    with pytest.raises(FileExistsError):
        output.write_json("note", "second")
    assert output.once("note", lambda: "third") == "first"
    assert output.names() == ["note.json", "table"]


def test_failed_version_is_not_committed(output):
    store = VersionedStore(output)
    with pytest.raises(FileNotFoundError):
        store.latest()
    with store.next() as staging_folder:
        staging_folder.write_json("note", "good")
    with pytest.raises(OSError, match="disk full"), store.next() as staging_folder:
        staging_folder.write_json("note", "half done")
        raise OSError("disk full")
    assert store.numbers() == [1]
    assert store.latest().read_json("note") == "good"


@pytest.mark.parametrize("divide_by", [None, "key"])
def test_batch_append_is_idempotent(spark, output, divide_by):
    table = BatchTable(output, SCHEMA, divide_by)
    assert collect_sorted_tuples(table.read()) == []
    for batch_id, rows in [
        (0, [("a", 1), (None, 2)]),
        (1, []),
        (2, [("a", 3)]),
        (2, [("a", 3)]),
    ]:
        table.append(create_df(spark, SCHEMA, rows), batch_id)
    assert collect_sorted_tuples(table.read()) == [(None, 2), ("a", 1), ("a", 3)]


def test_retry_completes_partially_committed_batch(spark, output):
    table = BatchTable(output, SCHEMA, divide_by="key")
    table.append(create_df(spark, SCHEMA, [("a", 1)]), 0)
    table.append(create_df(spark, SCHEMA, [("a", 1), ("b", 2)]), 0)
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_upsert_keeps_latest_row_per_key_before_and_after_snapshot(spark, output):
    table = UpsertTable(output, SCHEMA, keys=["key"], snapshot_every=2)
    expected = {}
    for batch_id, changes in enumerate(
        [{"a": 1, None: 1}, {"a": 2, "b": 2}, {"b": 3}, {None: 4}]
    ):
        table.upsert(create_df(spark, SCHEMA, changes.items()), batch_id)
        expected |= changes
        assert dict(collect_sorted_tuples(table.read())) == expected
    assert table.read().count() == len(expected)
