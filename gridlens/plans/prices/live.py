"""Streaming forecast-error job, replayed from the recorded feeds."""

from pyspark.sql import DataFrame, SparkSession

from gridlens.runtime import output_folder
from gridlens.streaming.market import DailyForecastErrors
from gridlens.streaming.replay import BATCHES, replay


def forecast_accuracy_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Update daily forecast errors as forecasts, prices and their corrections arrive."""
    return replay(
        DailyForecastErrors(spark, output_folder(spark, output_dir)), data_dir, batches
    )
