"""Layouts and helpers for the monthly frequency file formats: raw, zipped in mHz, and indexed CSV in Hz."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, concat, lag, lit, make_date, md5, when

from gridlens.functions.frequency import DEFAULT_NOMINAL_HZ
from gridlens.functions.numbers import ColumnOrName, as_column, finite_or_null
from gridlens.functions.parsing import parse_index, parse_number, parse_wall_time
from gridlens.sources.delimited import Field, Layout, is_valid_line, read_delimited

_RAW_TIME = partial(parse_wall_time, pattern="dd/MM/yyyy HH:mm:ss")
_INDEXED_TIME = partial(parse_wall_time, pattern="yyyy-MM-dd HH:mm:ss")

# Example line: 01/02/2024 00:00:10;49,987;remark
RAW = Layout(
    fields=[
        Field("wall_time", _RAW_TIME, required=True),
        Field("frequency_hz", partial(parse_number, decimal=",")),
    ],
    separator=";",
    header_lines=2,
    footer_lines=1,
    encoding="ISO-8859-1",
)
# Example line: 1,2024-02-01 00:00:10,-13.0
ARCHIVE_MEMBER = Layout(
    fields=[
        Field("seq", parse_index, required=True),
        Field("wall_time", _INDEXED_TIME, required=True),
        Field("deviation_mhz", parse_number),
    ],
    separator=",",
)
# Example line: 1,2024-02-01 00:00:10,49.987
INDEXED_CSV = Layout(
    fields=[
        Field("seq", parse_index),
        Field("wall_time", _INDEXED_TIME),
        Field("frequency_hz", parse_number, required=True),
    ],
    separator=",",
)
INDEXED_HEADER = ",Time,Frequency"


def nominal_hz() -> Column:
    """Return the file's nominal frequency, or the default if it is null or non-finite."""
    return coalesce(finite_or_null("nominal_hz"), lit(DEFAULT_NOMINAL_HZ)).alias(
        "nominal_hz"
    )


def month_from_file_name(file_name: ColumnOrName = "file_name") -> Column:
    """Parse a ``YYYY_MM.txt`` file name into the first day of that month, or null if it does not match."""
    name_col = as_column(file_name)
    first_day = make_date(
        name_col.substr(1, 4).cast("int"), name_col.substr(6, 2).cast("int"), lit(1)
    )
    return when(name_col.rlike(r"\A(?!0000)\d{4}_(0[1-9]|1[0-2])\.txt\z"), first_day)


def read_raw_lines(files_df: DataFrame) -> DataFrame:
    """Parse the data lines of raw files. ``is_repeat`` flags timestamps seen earlier in the same file.

    Each file is a single input row, so its window group is bounded and already in one partition.
    """
    file_window = Window.partitionBy("file_id").orderBy("wall_time", "line_no")
    is_duplicate = coalesce(
        lag("wall_time").over(file_window) == col("wall_time"), lit(False)
    )
    return read_delimited(files_df, RAW).withColumn("is_repeat", is_duplicate)


def is_first_valid_line() -> Column:
    """Return whether a raw line is the first occurrence of a valid timestamp in its file. Its value may be null."""
    return is_valid_line() & ~col("is_repeat")


def month_path(month: Column, suffix: str) -> Column:
    """Build the output path for an area and month: ``area_id=<id>/year=YYYY/month=MM/YYYY_MM<suffix>``."""
    yyyy = month.cast("string").substr(1, 4)
    mm = month.cast("string").substr(6, 2)
    parts = [
        "area_id=",
        col("area_id"),
        "/year=",
        yyyy,
        "/month=",
        mm,
        "/",
        yyyy,
        "_",
        mm,
        suffix,
    ]
    return concat(*map(lit, parts))


def undated_path(suffix: str) -> Column:
    """Build the output path for a file with no month in its name. Source names are hashed, never used as paths."""
    return concat(
        lit("area_id="), "area_id", lit("/undated/"), md5("file_name"), lit(suffix)
    )


def indexed_line(index: ColumnOrName, wall_time: ColumnOrName, value: Column) -> Column:
    """Format an indexed CSV line. Timestamps are truncated to seconds, and a null value becomes an empty field."""
    time_str = as_column(wall_time).cast("string").substr(1, 19)
    return concat(
        as_column(index).cast("string"),
        lit(","),
        time_str,
        lit(","),
        coalesce(value, lit("")),
    )
