"""Incremental loading of raw monthly files into a table of cleaned frequency readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from gridlens.runtime import output_folder
from gridlens.sources.frequency_files import is_first_valid_line, read_raw_lines
from gridlens.sources.landing import load_landed_files, latest_deliveries
from gridlens.sources.table import Table
from gridlens.streaming.replay import arrival_cuts

MONTH_KEY = ["area_id", "file_name"]


class MonthStore:
    """Manages the ``readings`` and ``loaded_files`` tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.readings = Table(spark, f"{folder}/readings", key=MONTH_KEY)
        self.loaded = Table(spark, f"{folder}/loaded_files")

    def load(self, raw_files: DataFrame) -> None:
        """Load unprocessed files. A newer delivery overwrites its month; an older one is only marked as loaded.

        Files are marked as loaded after their readings are written, so a run that fails in between can be retried.
        """
        files = raw_files.filter(col("area_id").isNotNull())
        incoming_files = files.select(*MONTH_KEY, "file_id")
        loaded_files = (
            self.loaded.read() if self.loaded.latest() else incoming_files.limit(0)
        )
        new_files = incoming_files.join(loaded_files, "file_id", "left_anti")
        min_new_file_id = new_files.agg(F.min("file_id")).first()[0]
        if min_new_file_id is None and self.loaded.latest():
            return

        files_to_load = latest_deliveries(loaded_files.unionByName(new_files)).join(
            loaded_files, "file_id", "left_anti"
        )
        # The lower bound is pushed down to Parquet to skip the contents of older, already loaded files.
        contents = files.filter(col("file_id") >= lit(min_new_file_id)).select(
            *MONTH_KEY, "file_id", "file_bytes"
        )
        lines = read_raw_lines(contents.join(files_to_load, "file_id", "left_semi"))
        seq = when(is_first_valid_line(), col("line_no")).alias("seq")
        # Dropped lines still delete their month's existing rows, which matters if a delivery has no valid lines.
        updates = lines.select(*MONTH_KEY, "file_id", seq, "wall_time", "frequency_hz")
        self.readings.upsert(updates, remove=col("seq").isNull())
        self.loaded.append(new_files)

    def summary(self) -> DataFrame:
        """Return one row per area and month with its latest delivery and statistics on its stored readings."""
        files = self.loaded.read()
        readings = self.readings.read()
        deliveries = files.groupBy(*MONTH_KEY).agg(
            F.max("file_id").alias("file_id"), count("*").alias("n_deliveries")
        )
        reading_stats = readings.groupBy(*MONTH_KEY).agg(
            count("*").alias("n_rows"),
            count_if(col("frequency_hz").isNull()).alias("n_null"),
            F.min("wall_time").alias("first_time"),
            F.max("wall_time").alias("last_time"),
            avg("frequency_hz").alias("mean_hz"),
        )
        return deliveries.join(reading_stats, MONTH_KEY, "left").fillna(
            0, ["n_rows", "n_null"]
        )


def frequency_incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Load the raw monthly files not yet in ``output_dir``, and summarise the stored table.

    The backlog is processed in ``runs`` batches, oldest deliveries first, and each batch is committed separately.
    """
    month_store = MonthStore(spark, output_folder(spark, output_dir))
    files = load_landed_files(spark, data_dir, "frequency_raw")
    for max_file_id in arrival_cuts(files.select("file_id"), runs):
        month_store.load(files.filter(col("file_id") <= max_file_id))
    return month_store.summary()
