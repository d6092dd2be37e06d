"""Tests for table storage: versioning, upserts, compaction and crash recovery."""

import pytest
from pyspark.sql.functions import col, count

from gridlens.sources import table as table_module
from gridlens.sources.table import Table
from tests.support import crash_before_commit, make_dataframe, collect_sorted_rows


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_dataframe(spark, pairs, "key int, value string")


def test_versioned_writes_are_idempotent(spark, tmp_path, rows):
    for _ in range(2):
        table = (
            Table(spark, str(tmp_path))
            .append(rows((1, "a")), 0)
            .append(rows((2, "b")), 5, n=count("*"))
        )
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]
    assert collect_sorted_rows(table.read(before=5)) == [(1, "a")]
    assert table.latest().notes == {"n": 1}
    with pytest.raises(ValueError, match="past version"):
        table.append(rows(), 3)


@pytest.mark.parametrize("max_upserts", [1, 32])
def test_upsert_replaces_or_deletes_all_rows_for_a_key(
    spark, tmp_path, rows, monkeypatch, max_upserts
):
    monkeypatch.setattr(table_module, "MAX_UPSERTS", max_upserts)
    table = Table(spark, str(tmp_path), key=["key"]).replace(
        rows((1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e"))
    )
    table.upsert(
        rows((1, "f"), (2, None), (4, None), (5, "g")), remove=col("value").isNull()
    )
    table.upsert(rows((2, "h"), (5, None)), remove=col("value").isNull())
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [
        (1, "f"),
        (2, "h"),
        (3, "d"),
    ]


def test_compacted_appends_remain_readable_by_version(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "COMPACTION_FAN_IN", 2)
    for key in range(7):
        Table(spark, str(tmp_path), partition_by=["value"]).append(
            rows((key, "a")), version=3 * key
        )
    table = Table(spark, str(tmp_path))
    assert collect_sorted_rows(table.read()) == [(key, "a") for key in range(7)]
    assert len(table.read().inputFiles()) == 3 and table.superseded_folders() != []
    assert collect_sorted_rows(table.read(before=7)) == [(key, "a") for key in range(3)]
    assert collect_sorted_rows(table.read_appended([6, 12])) == [(2, "a"), (4, "a")]


def test_crash_before_commit_leaves_table_unchanged(spark, tmp_path, rows):
    path = str(tmp_path / "with space" / "things")
    Table(spark, path).replace(rows((1, "old")))
    with crash_before_commit("things", 1):
        Table(spark, path).replace(rows((1, "lost")))
    assert collect_sorted_rows(Table(spark, path).read()) == [(1, "old")]

    table = Table(spark, path).replace(rows((1, "new")))
    assert collect_sorted_rows(table.read()) == [(1, "new")]
    assert len(table.superseded_folders()) == 2


def test_rejects_concurrent_writer(spark, tmp_path, rows):
    first_writer = Table(spark, str(tmp_path))
    second_writer = Table(spark, str(tmp_path))
    first_writer.append(rows((1, "a")))
    with pytest.raises(FileExistsError):
        second_writer.append(rows((2, "b")))


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()
