"""Jobs that read, audit and upsert saved station service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from gridlens.functions.geo import has_position
from gridlens.operators.cleaning import keep_last
from gridlens.operators.markers import flatten_stations
from gridlens.runtime import materialize, output_folder
from gridlens.sources.catalog import load
from gridlens.sources.landing import load_landed_files
from gridlens.sources.overlay import Overlay
from gridlens.sources.station_dumps import STATION_COLUMNS, read_responses
from gridlens.sources.table import Table, store


def station_dump_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten valid responses to one row per station entry. Writes the ``quarantined_responses`` table."""
    return read_listed_stations(
        load_landed_files(spark, data_dir, "station_json"),
        output_folder(spark, output_dir),
    )


def station_dump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's validation status, entry count and number of entries with valid coordinates."""
    entries = read_responses(load_landed_files(spark, data_dir, "station_json"))
    return entries.groupBy("file_id", "verdict").agg(
        count("position").alias("n_entries"),
        count_if(has_position()).alias("n_mappable"),
    )


def station_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the input stations, then each station's latest response entry, into ``station_register``.

    ``outcome`` records whether the responses inserted, replaced or kept each row. Also writes
    ``quarantined_responses``, and ``quarantined_entries`` for entries without an ID.
    """
    folder = output_folder(spark, output_dir)
    outcome = (
        when(col("base").isNull(), "inserted")
        .when(col("is_delivered"), "replaced")
        .otherwise("kept")
    )
    register = Overlay(
        Table(spark, f"{folder}/station_register", key=["station_id"]), outcome
    )
    register.merge_base(flatten_stations(load(spark, data_dir, "stations")))
    entries = read_listed_stations(
        load_landed_files(spark, data_dir, "station_json"), folder
    )
    store(
        entries.filter("station_id IS NULL").withColumn("reason", lit("no_id")),
        f"{folder}/quarantined_entries",
    )
    latest_entries = keep_last(
        entries.filter("station_id IS NOT NULL"),
        ["station_id"],
        ["file_id", "position"],
    )
    register.merge_delivered(latest_entries.select(*STATION_COLUMNS))
    return register.read()


def read_listed_stations(response_files: DataFrame, folder: str) -> DataFrame:
    """Return entries from valid responses, and write failed or corrupt responses to ``quarantined_responses``."""
    entries = materialize(read_responses(response_files))
    invalid = entries.filter(col("verdict").isin("failed", "corrupt"))
    store(
        invalid.select("file_id", col("verdict").alias("reason")),
        f"{folder}/quarantined_responses",
    )
    return entries.filter(col("verdict") == "ok").drop("verdict")
