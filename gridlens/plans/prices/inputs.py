"""Feature preparation for price models: train/validation split, scaling, calendar features and sliding windows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from gridlens.functions.clock import iso_week, utc_month
from gridlens.operators.features import attach_calendar, split_label, is_training_row
from gridlens.operators.joins import join_salted
from gridlens.operators.scaling import BOUNDS, scale, scaler_columns, unscale
from gridlens.plans.prices.series import (
    CUTOFF,
    PRICE,
    PRICE_STEP,
    SAMPLE_LENGTH,
    SHORT_HORIZON,
    filter_on_grid,
    scaled_samples,
    load_current_prices,
    training_bounds,
)
from gridlens.runtime import output_folder
from gridlens.sources.catalog import AREA
from gridlens.sources.table import store


def price_scaler_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Fit a min-max scaler on each area's training prices, and count the validation prices outside its bounds.

    Writes the table ``scaler``.
    """
    prices = load_current_prices(spark, data_dir)
    with_bounds = join_salted(
        prices, training_bounds(prices, cutoff).select("area_id", *BOUNDS), AREA, "left"
    )
    report = with_bounds.groupBy("area_id").agg(
        *scaler_columns(PRICE, is_training_row(cutoff)),
        count_if(~is_training_row(cutoff)).alias("n_validation"),
        count_if(~col(PRICE).between(*map(col, BOUNDS))).alias("n_outside"),
    )
    scaler = report.select("area_id", "n_train", "n_validation", *BOUNDS, "n_outside")
    return store(scaler, f"{output_folder(spark, output_dir)}/scaler")


def price_split_scale(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Label each price with its train/validation split, scale it by the training bounds, and invert the scaling."""
    prices = load_current_prices(spark, data_dir)
    return join_salted(prices, training_bounds(prices, cutoff), AREA, "left").select(
        "area_id",
        "ts",
        split_label(cutoff).alias("split"),
        scale(PRICE).alias("scaled"),
        unscale(scale(PRICE)).alias("restored_eur_mwh"),
    )


def price_calendar_covariates(
    spark: SparkSession,
    data_dir: str,
    horizon: int = SHORT_HORIZON,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Return prices with the scaled month and one-hot week for every 15-minute slot of each series and its horizon."""
    prices = filter_on_grid(load_current_prices(spark, data_dir))
    return attach_calendar(prices, AREA, PRICE_STEP, horizon).withColumn(
        "split", split_label(cutoff)
    )


def price_training_windows(
    spark: SparkSession,
    data_dir: str,
    length: int = SAMPLE_LENGTH,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Build sliding-window training samples for a sequence model: scaled history, target and calendar features."""
    prices = load_current_prices(spark, data_dir)
    return scaled_samples(prices, training_bounds(prices, cutoff), length).select(
        "area_id",
        "ts",
        "history",
        "target",
        ((utc_month("ts") - 1) / 11).alias("month_scaled"),
        iso_week("ts").alias("iso_week"),
        split_label(cutoff).alias("split"),
    )
