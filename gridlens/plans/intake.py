"""Ingestion of delivered files into the landing table, which the file-based jobs read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridlens.sources.catalog import load, table_path
from gridlens.sources.landing import land_folder
from gridlens.sources.storage import Folder


def land_files(
    spark: SparkSession,
    data_dir: str,
    source: str,
    kind: str,
    pattern: str = "*",
    area_id: int | None = None,
    nominal_hz: float | None = None,
    time_zone: str | None = None,
) -> DataFrame:
    """Append the files under ``source`` to ``landing_files`` as the latest deliveries, and return their metadata.

    ``kind`` is ``frequency_raw``, ``frequency_zip``, ``frequency_csv``, ``price_csv`` or ``station_json``.
    If ``area_id`` is omitted, each file's area is inferred from a folder named ``area_id=<number>``.
    """
    path = table_path(data_dir, "landing_files")
    max_file_id = 0
    if Folder(spark, path).names():
        max_file_id = (
            load(spark, data_dir, "landing_files").agg(F.max("file_id")).first()[0] or 0
        )
    optional_metadata = {
        "area_id": area_id,
        "nominal_hz": nominal_hz,
        "time_zone": time_zone,
    }
    metadata = {
        name: value for name, value in optional_metadata.items() if value is not None
    }
    land_folder(spark, source, kind, pattern, max_file_id + 1, **metadata).write.mode(
        "append"
    ).parquet(path)
    return (
        load(spark, data_dir, "landing_files")
        .filter(col("file_id") > max_file_id)
        .drop("file_bytes")
    )
