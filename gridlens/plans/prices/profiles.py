"""Profiling of each area's price series: statistics, regularity, autocorrelation, seasonality and cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from gridlens.functions.clock import DAY, slot_index
from gridlens.functions.numbers import bounded_mean
from gridlens.operators.cycles import find_cycles
from gridlens.operators.decomposition import decompose
from gridlens.operators.grid import regular_grid
from gridlens.operators.profiling import describe, series_extent
from gridlens.operators.seasonality import autocorrelation, detect_seasonality
from gridlens.plans.prices.series import (
    PRICE,
    PRICE_STEP,
    filter_on_grid,
    load_current_prices,
)
from gridlens.runtime import output_folder
from gridlens.sources.catalog import AREA, latest_quotes, load
from gridlens.sources.table import store

PRICE_CYCLES = {"daily": DAY, "weekly": 7 * DAY}


def price_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each area's prices."""
    return describe(
        latest_quotes(load(spark, data_dir, "spot_prices")),
        AREA,
        PRICE,
        row_id="ts",
        suffix="price",
    )


def price_series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end, length and step of each price series, and whether it is regular enough to model."""
    return series_extent(load(spark, data_dir, "spot_prices"), AREA)


def price_regular_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex each area's prices to a regular 15-minute grid, filling gaps with the area's mean."""
    grid = regular_grid(
        filter_on_grid(load_current_prices(spark, data_dir)),
        AREA,
        PRICE_STEP,
        bounded_mean(PRICE).alias("mean"),
    )
    return grid.select(
        "area_id",
        "ts",
        coalesce(PRICE, "mean").alias(PRICE),
        col(PRICE).isNull().alias("was_filled"),
    )


def price_autocorrelation(
    spark: SparkSession, data_dir: str, max_lag: int = 500
) -> DataFrame:
    """Compute each area's correlogram data: autocorrelation by lag with its 95 percent confidence band."""
    prices = filter_on_grid(load_current_prices(spark, data_dir))
    acf = autocorrelation(
        prices, AREA, slot_index("ts", PRICE_STEP), col(PRICE), max_lag
    )
    return acf.select(
        "area_id", col("lag").alias("lag_steps"), "autocorrelation", "band"
    )


def price_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each area's prices are seasonal, and report the period in steps and in seconds."""
    prices = filter_on_grid(load_current_prices(spark, data_dir))
    seasonality = detect_seasonality(
        prices, AREA, slot_index("ts", PRICE_STEP), col(PRICE)
    )
    return seasonality.withColumn(
        "period_seconds", col("period_steps") * PRICE_STEP.seconds
    )


def price_cycles(
    spark: SparkSession, data_dir: str, longest_days: int = 7
) -> DataFrame:
    """Detect each area's price cycles among periods that divide ``longest_days``, with the variance each explains."""
    return find_cycles(
        load_current_prices(spark, data_dir),
        AREA,
        PRICE,
        PRICE_STEP,
        longest_days * DAY,
    )


def price_decomposition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decompose prices into a centred one-week trend, daily and weekly seasonal components, and a residual.

    Writes the table ``cycle_strengths`` with the share of each area's detrended variance that each cycle explains.
    """
    components, strengths = decompose(
        load_current_prices(spark, data_dir), AREA, PRICE, PRICE_STEP, PRICE_CYCLES
    )
    store(strengths, f"{output_folder(spark, output_dir)}/cycle_strengths")
    return components
