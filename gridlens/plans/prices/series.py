"""Shared helpers for the price jobs: current prices, the training cutoff and scaled series."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, struct

from gridlens.functions.clock import QUARTER_HOUR, slot_offset_micros, shift_time
from gridlens.operators.features import training_windows, is_training_row
from gridlens.operators.joins import join_salted
from gridlens.operators.scaling import fit_scaler, scale
from gridlens.sources.catalog import AREA, load, usable_prices

PRICE = "price_eur_mwh"
PRICE_STEP = QUARTER_HOUR

# Inclusive training cutoff, followed by the forecast horizons and training sample length in steps.
CUTOFF = datetime(2022, 8, 31, tzinfo=UTC)
SHORT_HORIZON = 291
LONG_HORIZON = 2910
SAMPLE_LENGTH = 20
STEPS_PER_DAY = 96


def load_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price for each area and timestamp, with all corrections and withdrawals applied."""
    return usable_prices(load(spark, data_dir, "spot_prices"))


def filter_on_grid(prices: DataFrame) -> DataFrame:
    """Keep prices whose timestamps are aligned to a 15-minute UTC boundary."""
    return prices.filter(slot_offset_micros("ts", PRICE_STEP) == 0)


def training_bounds(prices: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit scaler bounds for each area that has prices at or before the cutoff."""
    return fit_scaler(prices, AREA, PRICE, is_training_row(cutoff))


def with_scaled_price(prices: DataFrame, bounds: DataFrame) -> DataFrame:
    """Join prices to ``bounds`` and add the ``scaled`` price, dropping areas without bounds."""
    return join_salted(prices, bounds, AREA).withColumn("scaled", scale(PRICE))


def scaled_samples(
    prices: DataFrame, bounds: DataFrame, length: int = SAMPLE_LENGTH
) -> DataFrame:
    """Build samples with each scaled price as ``target`` and the preceding gap-free window as ``history``."""
    samples = training_windows(
        with_scaled_price(prices, bounds), AREA, "scaled", length, PRICE_STEP
    )
    return samples.withColumn("target", col("scaled")).drop("scaled")


def seasonal_samples(
    prices: DataFrame, bounds: DataFrame, length: int = SAMPLE_LENGTH
) -> DataFrame:
    """Build :func:`scaled_samples` with seasonal lags, dropping samples where any lag is missing.

    ``seasonal`` holds the scaled price one ``season`` before each predicted step.
    """
    scaled = with_scaled_price(prices, bounds)
    lagged = scaled.select(
        "area_id", shift_time("ts", col("season"), PRICE_STEP), "scaled"
    ).toDF("area_id", "ts", "ago")
    paired = scaled.join(lagged, ["area_id", "ts"]).withColumn(
        "pair", struct("scaled", "ago")
    )
    columns = {
        "history": col("history.scaled"),
        "seasonal": array_append(F.slice("history.ago", 2, length), col("ago")),
        "target": col("scaled"),
    }
    return (
        training_windows(paired, AREA, "pair", length, PRICE_STEP)
        .withColumns(columns)
        .drop("scaled", "ago", "pair")
    )
