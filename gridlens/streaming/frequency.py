"""Streaming jobs for the frequency meter feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when, window

from gridlens.functions.clock import MINUTE, QUARTER_HOUR, floor_time, micros_between
from gridlens.functions.frequency import band_side, to_deviation_mhz
from gridlens.functions.numbers import finite_or_null, round_to_tenth
from gridlens.operators.profiling import find_gaps
from gridlens.sources.catalog import AREA, first_readings
from gridlens.sources.months import MONTH_PARTITION_COLUMNS, with_month
from gridlens.streaming.job import AggregatingJob
from gridlens.streaming.restating import GroupRecomputeJob
from gridlens.streaming.settling import WatermarkJob
from gridlens.streaming.timeliness import is_late


class CleanReadings(WatermarkJob):
    """Appends the first on-time reading per area and timestamp, in mHz, to month-partitioned ``clean_readings``."""

    feeds = ("frequency_readings",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.output = self.table("clean_readings", partition_by=MONTH_PARTITION_COLUMNS)

    def prepare(self, readings_df: DataFrame) -> DataFrame:
        return self.with_verdict(readings_df, "frequency_readings")

    def compute(self, finalized_df: DataFrame, version: int) -> DataFrame:
        deviation = round_to_tenth(to_deviation_mhz()).alias("deviation_mhz")
        return with_month(
            first_readings(finalized_df).select(
                "area_id", "ts", "reading_id", deviation
            )
        )

    def result(self) -> DataFrame:
        return super().result().drop(*MONTH_PARTITION_COLUMNS)


class OutageAlerts(WatermarkJob):
    """Appends a row to ``outages`` for each gap of more than a minute between an area's valid, on-time readings."""

    feeds = ("frequency_readings",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.output = self.table("outages")
        self.last_alive = self.table("last_alive", key=AREA)

    def prepare(self, readings_df: DataFrame) -> DataFrame:
        return self.with_verdict(
            readings_df,
            "frequency_readings",
            when(finite_or_null("frequency_hz").isNull(), "no_value"),
        )

    def compute(self, finalized_df: DataFrame, version: int) -> DataFrame:
        timestamps_df = finalized_df.select("area_id", "ts")
        if self.last_alive.latest(before=version):
            timestamps_df = timestamps_df.unionByName(
                self.last_alive.read(before=version)
            )
        gaps_df = find_gaps(timestamps_df, AREA, MINUTE).drop("missing_slots")
        return gaps_df.withColumn(
            "gap_seconds", micros_between("gap_start", "gap_end") / 1e6
        )

    def remember(self, finalized_df: DataFrame, version: int) -> None:
        self.last_alive.upsert(
            finalized_df.groupBy("area_id").agg(F.max("ts").alias("ts")), version
        )


class QuarterHourStatistics(GroupRecomputeJob):
    """Maintains 15-minute statistics per area in ``quarter_hours``, including arbitrarily late readings."""

    feeds = ("frequency_readings",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.output = self.table("quarter_hours", key=["area_id", "window_start"])

    def prepare(self, readings_df: DataFrame) -> DataFrame:
        return readings_df.drop("received_at").withColumn(
            "window_start", floor_time("ts", QUARTER_HOUR)
        )

    def compute(self, df: DataFrame) -> DataFrame:
        return (
            first_readings(df)
            .groupBy("area_id", "window_start")
            .agg(
                count("*").alias("n_readings"),
                count_if(col("frequency_hz").isNull()).alias("n_missing"),
                avg("frequency_hz").alias("mean_hz"),
                F.min("frequency_hz").alias("min_hz"),
                F.max("frequency_hz").alias("max_hz"),
                count(band_side()).alias("n_out_of_band"),
            )
        )


class FeedHealth(AggregatingJob):
    """Counts received, late and missing-value readings per area and 15-minute window in ``feed_health``.

    This measures feed traffic, so duplicate readings are counted each time. Windows use arrival
    time, which is monotonic, so a short watermark bounds the state without dropping any rows.
    """

    feeds = ("frequency_readings",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.output = self.table("feed_health", key=["area_id", "window_start"])

    def prepare(self, readings_df: DataFrame) -> DataFrame:
        metrics = {
            "n_received": count("*"),
            "n_late": count_if(is_late()),
            "n_missing": count_if(finite_or_null("frequency_hz").isNull()),
            "max_delay_s": F.max(micros_between("ts", "received_at")) / 1e6,
        }
        return (
            readings_df.withWatermark("received_at", "1 minute")
            .groupBy("area_id", window("received_at", "15 minutes"))
            .agg(*[metric.alias(name) for name, metric in metrics.items()])
            .select("area_id", col("window.start").alias("window_start"), *metrics)
        )
