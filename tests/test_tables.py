"""Tests for versioned output tables and scratch storage."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from ledgerscore.sources import tables
from ledgerscore.sources.scratch import materialize, short_lived_scratch
from ledgerscore.sources.tables import KeyedTable, Table
from tests.conftest import settings


def make_key_value_df(spark, **values: int):
    return spark.createDataFrame(list(values.items()), "key string, value int")


def test_every_version_stays_readable(spark, tmp_path):
    table = Table(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    for version in range(6):
        assert table.next_number() == version
        table.append(spark.range(1))
    table.replace(spark.range(2))
    assert [table.read(version).count() for version in (0, 5, 6, None)] == [1, 6, 2, 2]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).filter(assert_true(col("id") < 99).isNull()))
    assert (table.next_number(), table.read().count()) == (1, 3)


def test_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "FOLDERS_PER_MERGE", 2)
    table = Table(spark, tmp_path, partition_by=["key"])
    for write_count in range(1, 6):
        table.append(make_key_value_df(spark, a=write_count, b=0))
        assert len(table.current_paths()) == write_count.bit_count()
    assert (
        sorted(table.read().collect())
        == [("a", value) for value in range(1, 6)] + [("b", 0)] * 5
    )


@pytest.mark.parametrize(("rewrite_share", "merged"), [(0, 1), (100, 2)])
def test_upserts_apply_deletes_first_and_are_compacted(
    spark, tmp_path, monkeypatch, rewrite_share, merged
):
    monkeypatch.setattr(tables, "FOLDERS_PER_MERGE", 3)
    monkeypatch.setattr(tables, "REWRITE_SHARE", rewrite_share)
    table = KeyedTable(spark, tmp_path, ["key"])
    steps = [
        ({"a": 1, "b": 1, "c": 1}, "", {"a": 1, "b": 1, "c": 1}, 1),
        ({"a": 2, "d": 2}, "ab", {"a": 2, "c": 1, "d": 2}, 2),
        ({"b": 3}, "dz", {"a": 2, "b": 3, "c": 1}, 3),
        ({"c": None}, "", {"a": 2, "b": 3, "c": None}, merged),
        ({}, "a", {"b": 3, "c": None}, merged + 1),
    ]
    for rows, delete_keys, expected, expected_path_count in steps:
        table.upsert(
            make_key_value_df(spark, **rows),
            remove=make_key_value_df(spark, **dict.fromkeys(delete_keys, 0)),
        )
        assert sorted(Table(spark, tmp_path).read().collect()) == sorted(
            expected.items()
        )
        assert len(table.current_paths()) == expected_path_count


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark, tmp_path):
    (tmp_path / "someone else's").write_text("kept")
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            retained_df = materialize(spark.range(3))
            with short_lived_scratch(spark):
                temp_file = Path(
                    materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
                )
                assert temp_file.exists() and temp_file.is_relative_to(tmp_path)
    assert not temp_file.exists()
    assert retained_df.count() == 3 and (tmp_path / "someone else's").exists()


def test_paths_expire_when_no_retained_version_references_them(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(1))
    initial_paths = table.current_paths()
    table.replace(spark.range(1))
    table.append(spark.range(1))
    assert table.expired_paths() == []
    assert (
        table.expired_paths(keep_versions=2)
        == table.expired_paths(keep_versions=1)
        == initial_paths
    )
