"""Streaming feature job, replayed from the recorded market reports."""

from pyspark.sql import DataFrame, SparkSession

from gridlens.runtime import output_folder
from gridlens.streaming.market import NextHourFeatures
from gridlens.streaming.replay import BATCHES, replay


def market_features_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Update each area's 13 model features for the next hour as reports and revisions arrive."""
    return replay(
        NextHourFeatures(spark, output_folder(spark, output_dir)), data_dir, batches
    )
