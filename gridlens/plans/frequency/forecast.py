"""Short-term forecasts of grid frequency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, pmod, sort_array, when

from gridlens.functions.clock import floor_div
from gridlens.functions.frequency import BAND_HZ
from gridlens.models.autoregression import Autoregression
from gridlens.models.covariates import TRADING_CYCLES
from gridlens.operators.ordered import SeriesOrder
from gridlens.runtime import materialize
from gridlens.sources.catalog import AREA, load, usable_readings

# Models the deviation in units of BAND_HZ. Neither inputs nor forecasts are clipped.
FORECASTER = Autoregression(lookback=64, penalty=0.1, covariates=TRADING_CYCLES)


def frequency_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: int = 36,
    blocks: int = 10,
    min_readings: int = 1000,
) -> DataFrame:
    """Forecast each area's last readings in blocks of ``horizon`` steps, and return predictions with actuals.

    The model is trained on the readings before the first holdout block, and each block is forecast
    from the readings that precede it. Dropouts such as 0 Hz are not real grid measurements, so
    they are forward-filled in the model input.
    """
    offset = col("frequency_hz") - col("nominal_hz")
    deviation = when(F.abs(offset) < col("nominal_hz"), offset / BAND_HZ)
    readings = usable_readings(load(spark, data_dir, "frequency_readings")).select(
        "area_id", "ts", "frequency_hz", "nominal_hz", deviation.alias("deviation")
    )
    order = SeriesOrder.measure(readings, AREA, ["ts"])
    filled = order.fill_forward(readings, "deviation").fillna({"deviation": 0.0})
    indexed = order.with_position(filled, total="n").filter(col("n") >= min_readings)
    series = materialize(
        indexed.withColumn(
            "position", col("position") - col("n") + blocks * horizon
        ).drop("n")
    )

    # Positions are now relative to the first holdout reading.
    position = col("position")
    models = FORECASTER.fit(series.filter(position < 0), order, "deviation").select(
        "area_id", "weights"
    )
    holdout = series.filter(position >= 0).withColumn(
        "block_no", (floor_div(position, horizon) + 1).cast("int")
    )
    block_timestamps = holdout.groupBy("area_id", "block_no").agg(
        sort_array(collect_list("ts")).alias("future_ts")
    )

    recent = series.filter(position >= -FORECASTER.lookback)
    recent = recent.withColumn(
        "block_no", (floor_div(position + 1, horizon) + 1).cast("int")
    )
    is_origin = pmod(position + 1, horizon) == 0
    origins = FORECASTER.histories(
        recent,
        SeriesOrder(AREA, ["ts"]),
        "deviation",
        is_origin,
        ["block_no", "nominal_hz"],
    )

    forecast_inputs = origins.join(block_timestamps, ["area_id", "block_no"]).join(
        models, "area_id"
    )
    forecasts = FORECASTER.forecast(
        forecast_inputs, ["area_id", "block_no", "nominal_hz"]
    )
    return forecasts.join(
        holdout.select("area_id", "ts", "frequency_hz"), ["area_id", "ts"]
    ).select(
        "area_id",
        "ts",
        "block_no",
        "step",
        col("frequency_hz").alias("actual_hz"),
        (col("nominal_hz") + col("predicted") * BAND_HZ).alias("predicted_hz"),
    )
