"""Tests comparing the split-based reader with the whole-file reader. All input files are synthetic."""

from contextlib import contextmanager
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import substring_index

from gridlens.plans.frequency import frequency_bulk_load
from gridlens.sources.delimited import read_delimited
from gridlens.sources.frequency_files import INDEXED_CSV, RAW
from gridlens.sources.landing import load_landed_files
from gridlens.sources.price_files import PRICE_CSV
from gridlens.sources.splits import read_in_splits
from tests.odd_tables import make_raw_frequency_file
from tests.support import (
    assert_rows,
    make_dataframe,
    collect_sorted_rows,
    read_output_table,
)


@contextmanager
def splits_of(spark, size):
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def assert_readers_agree(files_df, layout, input_dir, size):
    for file in files_df.collect():
        (input_dir / str(file.file_id)).write_bytes(file.file_bytes or b"")
    whole_file_df = read_delimited(
        files_df.select("file_id", "file_bytes"), layout
    ).filter("line_no IS NOT NULL")
    with splits_of(files_df.sparkSession, size):
        split_df = read_in_splits(files_df.sparkSession, str(input_dir), layout)
    assert split_df.columns[1:] == whole_file_df.columns[1:]
    assert (
        collect_sorted_rows(
            split_df.withColumn("path", substring_index("path", "/", -1).cast("long"))
        )
        == collect_sorted_rows(whole_file_df)
        != []
    )


@pytest.mark.parametrize(
    ("kind", "layout", "size"),
    [
        ("frequency_raw", RAW, 97),
        ("frequency_raw", RAW, 2**27),
        ("frequency_csv", INDEXED_CSV, 16),
        ("price_csv", PRICE_CSV, 7),
    ],
)
def test_readers_agree_on_edge_case_files_at_any_split_size(
    spark, odd_dir, tmp_path, kind, layout, size
):
    assert_readers_agree(
        load_landed_files(spark, odd_dir, kind), layout, tmp_path, size
    )


def test_detects_header_and_footer_among_empty_lines_with_one_byte_splits(
    spark, tmp_path
):
    content = (
        b"\n\r\n\xe9\r\n\nb\n01/02/2024 00:00:00;50\r\n\r\r\n\xff\rx\n\nend\r\n\r\n\n"
    )
    assert_readers_agree(
        make_dataframe(spark, [(1, content)], "file_id long, file_bytes binary"),
        RAW,
        tmp_path,
        size=1,
    )


def test_large_file_is_loaded_by_multiple_tasks(spark, tmp_path):
    timestamps = [
        datetime(2020, 1, 30) + timedelta(seconds=10 * n) for n in range(40_000)
    ]
    lines = [
        f"{ts:%d/%m/%Y %H:%M:%S};60,{n % 100:03d};" for n, ts in enumerate(timestamps)
    ]
    partition_dir = tmp_path / "in" / "area_id=7" / "nominal_hz=60"
    partition_dir.mkdir(parents=True)
    (partition_dir / "dump.txt").write_bytes(
        make_raw_frequency_file(*lines, "30/01/2020 00:00:00;61;", "cut")
    )

    with splits_of(spark, 100_000):
        assert len(read_in_splits(spark, str(partition_dir), RAW).inputFiles()) > 10
        loaded_df = frequency_bulk_load(spark, str(tmp_path / "in"), str(tmp_path))
    assert_rows(
        loaded_df,
        [(7, "dump.txt", n, ts, float(n % 100)) for n, ts in enumerate(timestamps)],
    )
    assert collect_sorted_rows(
        read_output_table(spark, tmp_path, "rejected_bulk_lines").select(
            "line_no", "line"
        )
    ) == [(40_001, "cut")]
