"""Bulk load of raw frequency files too large for the landing table, such as a publisher's multi-year dump."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring_index

from gridlens.functions.frequency import DEFAULT_NOMINAL_HZ, to_deviation_mhz
from gridlens.functions.numbers import finite_or_null, round_to_tenth
from gridlens.operators.cleaning import keep_first
from gridlens.runtime import output_folder
from gridlens.sources.delimited import filter_accepted, filter_rejected
from gridlens.sources.frequency_files import RAW
from gridlens.sources.landing import partition_value
from gridlens.sources.splits import read_in_splits
from gridlens.sources.table import store_all


def frequency_bulk_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = "*.txt",
    nominal_hz: float = DEFAULT_NOMINAL_HZ,
) -> DataFrame:
    """Load and clean raw files of any size directly from the input directory, splitting each across tasks.

    Like ``frequency_clean_months``, keeps the first line per file and timestamp and converts it to deviation in mHz.
    The area comes from ``area_id=<number>`` partition directories, and ``nominal_hz=<number>`` directories
    override the ``nominal_hz`` argument. Writes the tables ``bulk_readings`` and ``rejected_bulk_lines``.
    """
    lines = read_in_splits(spark, data_dir, RAW, pattern)
    nominal = coalesce(
        finite_or_null(partition_value("nominal_hz").try_cast("double")),
        lit(nominal_hz),
    )
    readings = keep_first(
        filter_accepted(lines), ["path", "wall_time"], ["line_no"]
    ).select(
        partition_value("area_id").try_cast("long").alias("area_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("line_no").alias("seq"),
        "wall_time",
        round_to_tenth(to_deviation_mhz(nominal=nominal)).alias("deviation_mhz"),
    )
    tables = {
        "bulk_readings": readings,
        "rejected_bulk_lines": filter_rejected(lines, file="path"),
    }
    return store_all(output_folder(spark, output_dir), **tables)["bulk_readings"]
