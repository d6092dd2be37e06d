"""End-to-end price pipeline, from file ingestion to forecast evaluation."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
)

from gridlens.functions.clock import (
    floor_div,
    to_micros,
    micros_between,
    shift_time,
    slot_index,
)
from gridlens.models.autoregression import Autoregression, future_timestamps
from gridlens.models.covariates import CALENDAR
from gridlens.operators.accuracy import (
    ACTUAL_COL,
    PREDICTED_COL,
    accuracy_report,
    join_actuals,
)
from gridlens.operators.features import is_training_row
from gridlens.operators.ordered import SeriesOrder
from gridlens.operators.profiling import describe
from gridlens.operators.scaling import BOUNDS, scale, scaler_columns, unscale
from gridlens.operators.seasonality import detect_seasonality
from gridlens.plans.prices.ingest import price_ingest_files
from gridlens.plans.prices.series import (
    CUTOFF,
    PRICE,
    PRICE_STEP,
    SHORT_HORIZON,
    STEPS_PER_DAY,
    with_scaled_price,
)
from gridlens.runtime import materialize, output_folder
from gridlens.sources.catalog import AREA
from gridlens.sources.table import store

# In addition to a one-day lookback, the model uses a seasonal lag: the price a whole number of periods earlier.
SEASONAL_FORECASTER = Autoregression(
    STEPS_PER_DAY, penalty=0.1, covariates=CALENDAR, known_ahead=["seasons_ago"]
)


def price_forecast_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = SHORT_HORIZON,
    cutoff: datetime = CUTOFF,
    min_training_prices: int = 500,
) -> DataFrame:
    """Ingest the price files, detect each area's seasonality, train, forecast from the cutoff, and evaluate.

    Writes the tables ``prices``, ``rejected_price_lines``, ``profiles`` (statistics, scaler and period),
    ``forecasters`` (weights, scaler and the one-step ``validation_rmse`` of scaled prices),
    ``forecasts`` and ``scores``.
    """
    folder = output_folder(spark, output_dir)
    prices = (
        price_ingest_files(spark, data_dir, folder)
        .filter(col(PRICE).isNotNull())
        .drop("file_id")
    )
    profiles = store(_price_profiles(prices, cutoff), f"{folder}/profiles")
    area_params = _area_parameters(profiles, horizon).filter(
        col("n_train") >= min_training_prices
    )

    forecasters = store(
        _fit(prices, area_params, horizon, cutoff), f"{folder}/forecasters"
    )
    predictions = SEASONAL_FORECASTER.forecast(
        forecasters, ["area_id", *BOUNDS]
    ).withColumn(PREDICTED_COL, unscale("predicted"))
    with_actuals = join_actuals(predictions, prices, "left").select(
        "area_id", "step", "ts", ACTUAL_COL, PREDICTED_COL
    )
    forecasts = store(with_actuals, f"{folder}/forecasts")
    store(accuracy_report(forecasts, AREA), f"{folder}/scores")
    return forecasts


def _price_profiles(prices: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute statistics over all prices, but fit the scaler and period on training prices only to avoid leakage."""
    training = prices.filter(is_training_row(cutoff))
    slots = training.groupBy("area_id", slot_index("ts", PRICE_STEP).alias("slot")).agg(
        avg(PRICE).alias(PRICE)
    )
    seasonality = detect_seasonality(slots, AREA, col("slot"), col(PRICE)).drop("n")
    training_mean = avg(when(is_training_row(cutoff), col(PRICE))).alias("train_mean")
    scaler = struct(
        *scaler_columns(PRICE, is_training_row(cutoff)), training_mean
    ).alias("scaler")
    return describe(prices, AREA, PRICE, "ts", "price", scaler).join(
        seasonality, "area_id", "left"
    )


def _area_parameters(profiles: DataFrame, horizon: int) -> DataFrame:
    """Return each area's scaler, scaled training mean and seasonal lag in steps.

    The lag is the smallest multiple of the period that covers the horizon, so it always refers to an observed price.
    """
    period = when(col("is_seasonal"), col("period_steps")).otherwise(STEPS_PER_DAY)
    scalers = profiles.select(
        "area_id", "scaler.*", (ceil(horizon / period) * period).alias("season_steps")
    )
    return scalers.withColumn("scaled_mean", scale("train_mean"))


def _fit(
    prices: DataFrame, area_params: DataFrame, horizon: int, cutoff: datetime
) -> DataFrame:
    """Fit a model per area and attach the inputs for forecasting from the cutoff. Missing inputs are mean-imputed."""
    scaled = materialize(
        with_scaled_price(prices, area_params).select(
            "area_id", "ts", "scaled", "season_steps", "scaled_mean"
        )
    )
    shifted_ts = shift_time("ts", col("season_steps"), PRICE_STEP)
    seasonal_lags = scaled.select(
        "area_id", shifted_ts.alias("ts"), col("scaled").alias("seasons_ago")
    )
    series = scaled.join(seasonal_lags, ["area_id", "ts"], "left")
    series = series.withColumn("seasons_ago", coalesce("seasons_ago", "scaled_mean"))
    order = SeriesOrder.measure(prices, AREA, ["ts"])
    models = SEASONAL_FORECASTER.fit(
        series, order, "scaled", held_out=~is_training_row(cutoff)
    ).join(area_params, "area_id")

    # Step 0 is the first step after the cutoff.
    step = floor_div(micros_between(lit(cutoff), "ts") - 1, to_micros(PRICE_STEP))
    # Taking the latest price for each time of day keeps the cycle in phase even if prices end before the cutoff.
    history = scaled.filter(is_training_row(cutoff)).withColumnRenamed(
        "scaled", "history"
    )
    models = _with_array(
        models, history, "history", pmod(step, STEPS_PER_DAY), STEPS_PER_DAY
    )
    models = _with_array(
        models,
        seasonal_lags.filter(step.between(0, horizon - 1)),
        "seasons_ago",
        step,
        horizon,
    )
    return models.withColumn(
        "future_ts", future_timestamps(lit(cutoff), horizon, PRICE_STEP)
    )


def _with_array(
    models: DataFrame, series: DataFrame, name: str, index: Column, length: int
) -> DataFrame:
    """Add an array column ``name`` holding the area's latest ``series[name]`` at each index, or the mean if missing."""
    latest = series.groupBy("area_id", index.cast("int").alias("index")).agg(
        max_by(name, "ts").alias("value")
    )
    lookup = latest.groupBy("area_id").agg(
        map_from_entries(collect_list(struct("index", "value"))).alias("known")
    )
    indexes = sequence(lit(0), lit(length - 1))
    values = transform(indexes, lambda i: coalesce(col("known")[i], "scaled_mean"))
    return models.join(lookup, "area_id", "left").withColumn(name, values).drop("known")
