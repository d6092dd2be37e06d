"""Streaming station search job that replays recorded requests."""

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators.markers import COUNTRY, markers
from gridlens.runtime import output_folder
from gridlens.sources.catalog import load
from gridlens.streaming.replay import BATCHES, replay
from gridlens.streaming.search import SearchAnswers


def station_search_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    country: str = COUNTRY,
) -> DataFrame:
    """Process each streamed request exactly once, returning the ten stations nearest to its place."""
    places = load(spark, data_dir, "places")
    stations = markers(load(spark, data_dir, "stations"), country)
    return replay(
        SearchAnswers(spark, output_folder(spark, output_dir), places, stations),
        data_dir,
        batches,
    )
