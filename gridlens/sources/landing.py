"""The landing table: one row per ingested file, containing its raw bytes.

All file readers accept this schema, whether the rows come from the stored table or from :func:`land_folder`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, substring_index
from pyspark.sql.types import StructType

from gridlens.operators.ordered import SeriesOrder
from gridlens.sources.catalog import SCHEMAS, load

FILE_KINDS = (
    "frequency_raw",
    "frequency_zip",
    "frequency_csv",
    "price_csv",
    "station_json",
)


def load_landed_files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Load the files of the given kind from the landing table."""
    return load(spark, data_dir, "landing_files").filter(col("file_kind") == kind)


def land_folder(
    spark: SparkSession,
    path: str,
    kind: str,
    pattern: str = "*",
    first_id: int = 1,
    **metadata: Column | float | str,
) -> DataFrame:
    """Read the files under ``path`` whose names match ``pattern`` as landing table rows.

    Files are numbered from ``first_id`` by modification time, then path. ``metadata`` sets
    ``area_id``, ``nominal_hz``, ``time_zone`` or ``http_status``, each as a literal or as an expression
    over the file's ``path``. By default, the area comes from an ``area_id=<number>`` partition directory.
    """
    if kind not in FILE_KINDS:
        raise ValueError(
            f"Unknown file kind {kind!r}; expected one of {', '.join(FILE_KINDS)}."
        )
    files_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(path)
    )
    listing_df = files_df.select(
        lit(kind).alias("file_kind"), "modificationTime", "path"
    )
    numbered_df = SeriesOrder.measure(
        listing_df, ["file_kind"], ["modificationTime", "path"]
    ).with_position(listing_df)
    values = {
        "file_id": col("position") + first_id,
        "file_kind": kind,
        "file_name": substring_index("path", "/", -1),
        "area_id": partition_value("area_id").try_cast("long"),
        "http_status": 200 if kind == "station_json" else None,
        "file_bytes": col("content"),
    } | metadata
    fields = StructType.fromDDL(SCHEMAS["landing_files"]).fields
    columns = [
        lit(values.get(field.name)).cast(field.dataType).alias(field.name)
        for field in fields
    ]
    return files_df.join(numbered_df, "path").select(*columns)


def partition_value(name: str) -> Column:
    """Extract the ``<name>=<value>`` partition value from ``path``, or an empty string if it is absent."""
    return regexp_extract("path", f"/{name}=([^/]*)/", 1)


def latest_deliveries(df: DataFrame) -> DataFrame:
    """Return the latest file for each area and file name. Files with a null ``area_id`` are dropped."""
    latest_df = (
        df.filter("area_id IS NOT NULL")
        .groupBy("area_id", "file_name")
        .agg(F.max("file_id").alias("file_id"))
    )
    return df.join(latest_df, "file_id", "left_semi")
