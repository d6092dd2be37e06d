"""Day-ahead price forecasting with no data leakage from the forecast day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    sequence,
    stddev,
    try_divide,
)

from gridlens.functions.clock import HOUR, floor_div, shift_time, slot_index, utc_hour
from gridlens.functions.numbers import one_hot
from gridlens.models.market_inputs import MEASUREMENTS, TARGET
from gridlens.models.ridge import fit_ridge, linear_prediction
from gridlens.operators.accuracy import ACTUAL_COL, PREDICTED_COL, join_actuals
from gridlens.operators.features import add_clock_lags, lag_columns
from gridlens.operators.joins import join_salted
from gridlens.plans.market.features import standing_hours
from gridlens.runtime import materialize, task_rows
from gridlens.sources.catalog import AREA

HORIZON = 24
# No lag is shorter than the horizon, so all features are known at the forecast origin and no recursion is needed.
DAY_AHEAD_LAGS = (24, 25, 26, 48)
PENALTY = 1.0


def market_day_ahead_forecast(
    spark: SparkSession, data_dir: str, min_prices: int = 144
) -> DataFrame:
    """Forecast each area's last 24 hours using only earlier data.

    Fits one ridge model per area on the hour of day and the standardised prices, loads and
    temperatures of the preceding days. Missing measurements are imputed with the area's mean.
    """
    hourly = materialize(standing_hours(spark, data_dir))
    origins = hourly.groupBy("area_id").agg(
        shift_time(F.max("ts"), -HORIZON, HOUR).alias("origin")
    )
    history = join_salted(hourly, origins, AREA).filter(col("ts") <= col("origin"))
    area_stats = materialize(_statistics(history).filter(col("n_prices") >= min_prices))

    steps = area_stats.select(
        "area_id", "origin", explode(sequence(lit(1), lit(HORIZON))).alias("step")
    )
    future = steps.withColumn("ts", shift_time("origin", col("step"), HOUR))
    timeline = history.unionByName(future, allowMissingColumns=True)
    lagged = join_salted(
        add_clock_lags(timeline, AREA, MEASUREMENTS, DAY_AHEAD_LAGS, HOUR),
        area_stats,
        AREA,
    )
    features = materialize(
        lagged.select(
            "area_id", "step", "ts", TARGET, _feature_vector().alias("inputs")
        )
    )

    time_bucket = floor_div(slot_index("ts", HOUR), task_rows(spark))
    models = fit_ridge(
        features.filter(col(TARGET).isNotNull()),
        AREA,
        time_bucket,
        "inputs",
        TARGET,
        PENALTY,
    )
    forecast_inputs = features.filter(col("step").isNotNull()).join(models, "area_id")
    # Round for reproducibility: further decimals depend on summation order, which varies between runs.
    forecasts = forecast_inputs.select(
        "area_id",
        "step",
        "ts",
        F.round(linear_prediction("inputs"), 6).alias(PREDICTED_COL),
    )
    return join_actuals(forecasts, hourly, "left").select(
        "area_id", "step", "ts", ACTUAL_COL, PREDICTED_COL
    )


def _statistics(history: DataFrame) -> DataFrame:
    return history.groupBy("area_id", "origin").agg(
        count(TARGET).alias("n_prices"),
        *[avg(name).alias(f"mean_{name}") for name in MEASUREMENTS.values()],
        *[stddev(name).alias(f"std_{name}") for name in MEASUREMENTS.values()],
    )


def _feature_vector() -> Column:
    standardised = [
        coalesce(try_divide(col(lag) - col(f"mean_{name}"), f"std_{name}"), lit(0.0))
        for lag, (name, _) in lag_columns(MEASUREMENTS, DAY_AHEAD_LAGS).items()
    ]
    return concat(array(*standardised), one_hot(utc_hour("ts"), 24))
