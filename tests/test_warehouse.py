"""Tests for warehouse writes, commit visibility and scratch table cleanup."""

from pathlib import Path

import pytest

from closebook.sources.scratch import materialize, scratch_scope, get_shared_folder
from closebook.sources.warehouse import ConcurrentWriteError, Warehouse


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key string, value int")


def read_table_as_dict(warehouse: Warehouse, table_name: str = "table") -> dict:
    rows = warehouse.read(table_name).collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_commit_publishes_tables_atomically(spark, target, frame):
    writer = Warehouse(spark, target)
    writer.append("first", frame(("a", 1)))
    writer.append("second", frame(("b", 2)))
    writer.marks["batch"] = 7
    assert "first" not in Warehouse(spark, target)

    writer.commit()
    reader = Warehouse(spark, target)
    assert (
        read_table_as_dict(reader, "first"),
        read_table_as_dict(reader, "second"),
    ) == ({"a": 1}, {"b": 2})
    assert reader.marks == {"batch": 7}


def test_reader_keeps_snapshot_when_table_is_replaced(spark, target, frame):
    writer = Warehouse(spark, target)
    snapshot_df = writer.replace("table", frame(("a", 1)))
    writer.commit()
    writer.replace("table", frame(("b", 2)))
    writer.commit()
    assert (snapshot_df.collect(), read_table_as_dict(Warehouse(spark, target))) == (
        [("a", 1)],
        {"b": 2},
    )


def test_replace_partitions_overwrites_only_partitions_in_input(spark, target, frame):
    warehouse = Warehouse(spark, target)
    warehouse.replace(
        "table", frame(("a", 1), ("b/c d", 1), (None, 1)), partition_by="key"
    )
    warehouse.replace_partitions(
        "table", frame(("b/c d", 2), (None, 2), ("e", 2)), "key"
    )
    assert read_table_as_dict(warehouse) == {"a": 1, "b/c d": 2, None: 2, "e": 2}


def test_upsert_rewrites_only_folders_with_matching_keys(spark, target, frame):
    warehouse = Warehouse(spark, target)
    warehouse.upsert("table", frame(("a", 1)), "key")
    (untouched_folder,) = warehouse.folders("table")
    warehouse.upsert("table", frame(("b", 1), ("c", 1)), "key")
    warehouse.upsert("table", frame(("c", 2), ("d", 2)), "key")
    assert read_table_as_dict(warehouse) == {"a": 1, "b": 1, "c": 2, "d": 2}
    assert untouched_folder in warehouse.folders("table")


def test_second_concurrent_commit_is_rejected(spark, target):
    first_writer = Warehouse(spark, target)
    second_writer = Warehouse(spark, target)
    first_writer.commit()
    with pytest.raises(ConcurrentWriteError):
        second_writer.commit()


def test_warehouse_opens_at_latest_commit(spark, target):
    for commit_count in range(20):
        warehouse = Warehouse(spark, target)
        assert warehouse.marks.get("commits", 0) == commit_count
        warehouse.marks["commits"] = commit_count + 1
        warehouse.commit()


def test_scratch_tables_are_written_to_shared_folder(spark, frame, checkpoint_folder):
    assert get_shared_folder(spark) == checkpoint_folder
    assert all(
        checkpoint_folder in file for file in materialize(frame(("a", 1))).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(frame):
    outer_df = materialize(frame(("a", 1)))
    with scratch_scope():
        files = [Path.from_uri(file) for file in materialize(outer_df).inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.collect() == [("a", 1)]


def test_single_key_upsert_rewrites_only_affected_file(spark, target, frame):
    warehouse = Warehouse(spark, target)
    expected = {f"key {i}": 0 for i in range(60)}
    original_files = set(
        warehouse.append("table", frame(*expected.items()).repartition(6)).inputFiles()
    )
    for upsert_count, key in enumerate(["key 3", "key 41"], start=1):
        warehouse.upsert("table", frame((key, 1)), "key")
        expected[key] = 1
        assert read_table_as_dict(warehouse) == expected
        assert (
            len(original_files - set(warehouse.read("table").inputFiles()))
            <= upsert_count
        )


def test_nested_scratch_scope_promotes_result_to_outer_scope(frame):
    with scratch_scope():
        with scratch_scope() as retain:
            result_df = retain(materialize(frame(("a", 1))))
        assert result_df.collect() == [("a", 1)]
    assert not any(Path.from_uri(file).exists() for file in result_df.inputFiles())
