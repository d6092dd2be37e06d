"""Streaming jobs for the meter feed, replayed from recorded data.

The last hours of cleaned readings and alerts are held back as provisional until more rows arrive or ``close`` is set.
"""

from pyspark.sql import DataFrame, SparkSession

from gridlens.runtime import output_folder
from gridlens.streaming.frequency import (
    CleanReadings,
    FeedHealth,
    OutageAlerts,
    QuarterHourStatistics,
)
from gridlens.streaming.replay import BATCHES, replay


def frequency_clean_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    close: bool = False,
) -> DataFrame:
    """Deduplicate the feed to the first reading per area and timestamp, convert to mHz, and quarantine late data."""
    return replay(
        CleanReadings(spark, output_folder(spark, output_dir)), data_dir, batches, close
    )


def frequency_gap_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    close: bool = False,
) -> DataFrame:
    """Emit one alert per meter outage longer than a minute, once no on-time reading can still fill the gap."""
    return replay(
        OutageAlerts(spark, output_folder(spark, output_dir)), data_dir, batches, close
    )


def frequency_window_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain 15-minute window statistics per area, updating them when late readings arrive."""
    return replay(
        QuarterHourStatistics(spark, output_folder(spark, output_dir)),
        data_dir,
        batches,
    )


def frequency_feed_health_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Monitor feed health by counting total, late and empty deliveries per area and 15-minute arrival window."""
    return replay(
        FeedHealth(spark, output_folder(spark, output_dir)), data_dir, batches
    )
