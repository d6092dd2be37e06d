"""Read source files directly from a directory or file path, for ad hoc analysis outside the jobs.

Each reader returns the valid lines without deduplication, along with the ``file_id``, ``file_name``
and ``area_id`` assigned by :func:`gridlens.sources.landing.land_folder`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridlens.sources.archives import unzip
from gridlens.sources.delimited import filter_accepted, parse_lines, read_delimited
from gridlens.sources.frequency_files import ARCHIVE_MEMBER, INDEXED_CSV, RAW
from gridlens.sources.landing import land_folder
from gridlens.sources.price_files import PRICE_CSV
from gridlens.sources.station_dumps import read_responses


def read_raw_frequency(spark: SparkSession, path: str) -> DataFrame:
    """Read ``wall_time`` and ``frequency_hz`` from raw monthly ``.txt`` files."""
    return filter_accepted(
        read_delimited(_read_files(spark, path, "frequency_raw", "*.txt"), RAW)
    )


def read_frequency_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read ``seq``, ``wall_time`` and ``deviation_mhz`` from ``.csv.zip`` archives."""
    members_df = unzip(_read_files(spark, path, "frequency_zip", "*.zip")).drop(
        "problem"
    )
    return filter_accepted(parse_lines(members_df, ARCHIVE_MEMBER))


def read_frequency_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read ``seq``, ``wall_time`` and ``frequency_hz`` from indexed ``.csv`` files."""
    return filter_accepted(
        read_delimited(_read_files(spark, path, "frequency_csv", "*.csv"), INDEXED_CSV)
    )


def read_price_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``ts`` and ``price_eur_mwh`` from spot-price ``.csv`` files."""
    return filter_accepted(
        read_delimited(_read_files(spark, path, "price_csv", "*.csv"), PRICE_CSV)
    )


def read_station_dumps(spark: SparkSession, path: str) -> DataFrame:
    """Flatten saved ``.json`` responses to one row per station. Source files are identified by ``file_id`` only."""
    responses_df = read_responses(land_folder(spark, path, "station_json", "*.json"))
    return responses_df.filter(col("verdict") == "ok").drop("verdict")


def _read_files(spark: SparkSession, path: str, kind: str, pattern: str) -> DataFrame:
    return land_folder(spark, path, kind, pattern).select(
        "file_id", "file_name", "area_id", "file_bytes"
    )
