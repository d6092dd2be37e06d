"""Per-area price forecasting with ridge regression on one day of lags and calendar features."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, map_from_arrays, pmod, split

from gridlens.models.autoregression import Autoregression, future_timestamps
from gridlens.models.covariates import CALENDAR
from gridlens.operators.accuracy import PREDICTED_COL
from gridlens.operators.features import is_training_row
from gridlens.operators.joins import join_salted
from gridlens.operators.ordered import SeriesOrder
from gridlens.operators.scaling import BOUNDS, training_range, unscale
from gridlens.plans.prices.series import (
    CUTOFF,
    LONG_HORIZON,
    PRICE_STEP,
    SHORT_HORIZON,
    STEPS_PER_DAY,
    load_current_prices,
    training_bounds,
    with_scaled_price,
)
from gridlens.runtime import materialize, output_folder
from gridlens.sources.catalog import AREA
from gridlens.sources.table import store

FORECASTER = Autoregression(lookback=STEPS_PER_DAY, penalty=0.1, covariates=CALENDAR)
MIN_TRAINING_PRICES = 200


def price_autoregression_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Fit and save a forecaster for each area, and return the saved weights by term.

    Writes the ``forecasters`` table, which contains everything :func:`forecast_prices` needs.
    """
    saved_models = store(
        fit_forecasters(load_current_prices(spark, data_dir), cutoff),
        f"{output_folder(spark, output_dir)}/forecasters",
    )
    weights_by_term = map_from_arrays(
        split(lit(",".join(FORECASTER.terms)), ","), "weights"
    )
    return saved_models.select(
        "area_id", explode(weights_by_term).alias("term", "weight"), "n_samples"
    )


def price_recursive_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: int = LONG_HORIZON,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Forecast each area recursively from its last training price, using each prediction as the next input."""
    return forecast_prices(
        fit_forecasters(load_current_prices(spark, data_dir), cutoff), horizon
    )


def price_backtest(
    spark: SparkSession,
    data_dir: str,
    horizon: int = SHORT_HORIZON,
    stride: int = 10,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Run a rolling-origin backtest and return the RMSE per area and forecast step.

    Forecasts start from the last training price and from every ``stride``-th price after it, without refitting.
    """
    prices = materialize(load_current_prices(spark, data_dir))
    order = SeriesOrder.measure(prices, AREA, ["ts"])
    models = materialize(fit_forecasters(prices, cutoff, order))
    bounds = models.select("area_id", *BOUNDS)

    scaled = with_scaled_price(prices, bounds).select("area_id", "ts", "scaled")
    indexed = order.with_sum_before(
        scaled, (~is_training_row(cutoff)).cast("int"), "validated"
    )
    is_origin = ~is_training_row(cutoff) & (pmod(col("validated") + 1, stride) == 0)
    rolling_origins = FORECASTER.histories(indexed, order, "scaled", is_origin)
    rolling_origins = join_salted(
        rolling_origins, models.select("area_id", "weights"), AREA
    )
    origins = rolling_origins.unionByName(
        models.select("area_id", col("last_ts").alias("ts"), "history", "weights")
    )

    errors = FORECASTER.backtest(
        origins,
        scaled.filter(~is_training_row(cutoff)),
        AREA,
        "scaled",
        horizon,
        PRICE_STEP,
    )
    return errors.join(bounds, "area_id").select(
        "area_id", "step", "n", (col("rmse") * training_range()).alias("rmse")
    )


def fit_forecasters(
    prices: DataFrame, cutoff: datetime, order: SeriesOrder | None = None
) -> DataFrame:
    """Return one row of fitted weights, latest history and scaler bounds per area with enough training prices."""
    training = prices.filter(is_training_row(cutoff))
    bounds = training_bounds(training, cutoff).filter(
        col("n_train") >= MIN_TRAINING_PRICES
    )
    order = order or SeriesOrder.measure(training, AREA, ["ts"])
    return FORECASTER.fit(with_scaled_price(training, bounds), order, "scaled").join(
        bounds, "area_id"
    )


def forecast_prices(forecasters: DataFrame, horizon: int) -> DataFrame:
    """Forecast ``horizon`` 15-minute steps past the last training price, using fitted or loaded forecasters."""
    origins = forecasters.withColumn(
        "future_ts", future_timestamps("last_ts", horizon, PRICE_STEP)
    )
    forecasts = FORECASTER.forecast(origins, ["area_id", *BOUNDS])
    return forecasts.select(
        "area_id", "step", "ts", unscale("predicted").alias(PREDICTED_COL)
    )
