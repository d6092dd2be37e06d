"""Streaming jobs for prices, forecasts and market reports, all of which can be revised retroactively."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    get,
    inline,
    sort_array,
    struct,
)

from gridlens.functions.clock import HOUR, shift_time, utc_date, utc_hour
from gridlens.functions.metrics import rmse
from gridlens.models.market_inputs import LAG_COLUMNS, LAGS, MEASUREMENTS
from gridlens.operators.accuracy import ACTUAL_COL, PREDICTED_COL, join_actuals
from gridlens.operators.ordered import top_n_per_key
from gridlens.sources.catalog import (
    AREA,
    latest_reports,
    usable_forecasts,
    usable_prices,
)
from gridlens.streaming.job import StreamJob
from gridlens.streaming.restating import GroupRecomputeJob


class DailyForecastErrors(GroupRecomputeJob):
    """Maintains each model's bias and RMSE per area and day in ``daily_errors``."""

    feeds = ("price_forecasts", "spot_prices")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.output = self.table("daily_errors", key=["area_id", "forecast_date"])

    def prepare(self, forecasts: DataFrame, quotes: DataFrame) -> DataFrame:
        return forecasts.unionByName(quotes, allowMissingColumns=True).withColumn(
            "forecast_date", utc_date("ts")
        )

    def compute(self, df: DataFrame) -> DataFrame:
        forecasts = df.filter("forecast_id IS NOT NULL")
        quotes = df.filter("quote_id IS NOT NULL")
        joined = join_actuals(usable_forecasts(forecasts), usable_prices(quotes))
        return joined.groupBy(
            "model_name", "area_id", utc_date("ts").alias("forecast_date")
        ).agg(
            count("*").alias("n"),
            avg(col(PREDICTED_COL) - col(ACTUAL_COL)).alias("bias"),
            rmse(ACTUAL_COL, PREDICTED_COL).alias("rmse"),
        )


class NextHourFeatures(StreamJob):
    """Maintains each area's model features for the next hour in ``next_hour_features``.

    Each row also stores the area's ``recent`` reports, up to the maximum lag. Older reports can
    never be used as lag features again, so no other state is needed.
    """

    feeds = ("market_hours",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.output = self.table("next_hour_features", key=AREA)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        reports = batch
        if self.output.latest(before=batch_id):
            existing = self.output.read(before=batch_id).join(
                batch.select("area_id").distinct(), "area_id", "left_semi"
            )
            reports = batch.unionByName(existing.select("area_id", inline("recent")))
        recent_reports = top_n_per_key(
            latest_reports(reports), AREA, [desc("ts")], max(LAGS), "age"
        )
        recent_array = sort_array(
            collect_list(struct("ts", "report_id", *MEASUREMENTS.values())), asc=False
        )

        next_ts = shift_time(get("recent", 0)["ts"], 1, HOUR)
        features = (
            recent_reports.groupBy("area_id")
            .agg(recent_array.alias("recent"))
            .select(
                "area_id",
                next_ts.alias("next_ts"),
                utc_hour(next_ts).alias("hour_of_day"),
                *[
                    get("recent", lag - 1)[column].alias(name)
                    for name, (column, lag) in LAG_COLUMNS.items()
                ],
                "recent",
            )
        )
        self.output.upsert(features, batch_id)

    def result(self) -> DataFrame:
        return super().result().drop("recent")
