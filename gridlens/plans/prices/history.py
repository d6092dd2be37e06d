"""Bucketed price and forecast history, shuffled once at load time so that repeated evaluation needs no reshuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridlens.operators.accuracy import PREDICTED_COL, accuracy_report, join_actuals
from gridlens.plans.prices.series import PRICE
from gridlens.runtime import output_folder, shuffle_partitions, map_concurrently
from gridlens.sources.bucketed import BucketedTable
from gridlens.sources.catalog import (
    AREA_AND_TIME,
    latest_forecasts,
    latest_quotes,
    load,
)
from gridlens.sources.months import ALL_MONTHS, MonthRange


class ForecastHistory:
    """Manages the ``bucketed_prices`` and ``bucketed_forecasts`` tables, bucketed identically by area and time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def make_table(name: str, value_schema: str) -> BucketedTable:
            return BucketedTable(
                spark,
                f"{folder}/{name}",
                f"area_id long, ts timestamp, {value_schema}",
                AREA_AND_TIME,
            )

        self.prices = make_table("bucketed_prices", f"{PRICE} double")
        self.forecasts = make_table(
            "bucketed_forecasts", f"model_name string, {PREDICTED_COL} double"
        )

    def load(self, quotes: DataFrame, forecasts: DataFrame, n_buckets: int) -> None:
        """Insert or overwrite the months present in the two feeds, which must contain complete months.

        Withdrawn values are stored as nulls, so a month is overwritten even if it has no other values.
        """
        table_loads = [
            (self.prices, latest_quotes(quotes)),
            (self.forecasts, latest_forecasts(forecasts)),
        ]
        map_concurrently(
            lambda table_load: table_load[0].load(table_load[1], n_buckets), table_loads
        )

    def pairs(self, months: MonthRange) -> DataFrame:
        """Join the forecasts in ``months`` to their actual prices. Prices for months without forecasts are not read."""
        forecast_months = self.forecasts.months().filter(months.holds_date("month"))
        prices = self.prices.read_during(forecast_months).filter(col(PRICE).isNotNull())
        forecasts = self.forecasts.read().filter(
            months.holds_date("month") & col(PREDICTED_COL).isNotNull()
        )
        # A bucketed sort-merge join needs no shuffle, so prefer it even when one side is small enough to broadcast.
        return join_actuals(forecasts.hint("merge"), prices)


def forecast_monthly_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: MonthRange = ALL_MONTHS,
    buckets: int | None = None,
) -> DataFrame:
    """Load prices and forecasts into bucketed tables for a shuffle-free join, and evaluate each model, area and month.

    Only ``months`` are overwritten in ``bucketed_prices`` and ``bucketed_forecasts``; all stored months are evaluated.
    The first load fixes the number of ``buckets``, which defaults to the session's shuffle partition count.
    """
    folder = output_folder(spark, output_dir)
    feeds = [load(spark, data_dir, feed) for feed in ("spot_prices", "price_forecasts")]
    filtered_feeds = [feed.filter(months.holds_instant("ts")) for feed in feeds]
    ForecastHistory(spark, folder).load(
        *filtered_feeds, buckets or shuffle_partitions(spark)
    )
    return forecast_rescore(spark, folder)


def forecast_rescore(
    spark: SparkSession,
    data_dir: str,
    months: MonthRange = ALL_MONTHS,
    models: Sequence[str] = (),
) -> DataFrame:
    """Evaluate ``models`` (default: all) per area and month using only the stored history, without reshuffling it.

    ``data_dir`` is the output folder of ``forecast_monthly_accuracy``.
    """
    pairs = ForecastHistory(spark, data_dir).pairs(months)
    selected_pairs = pairs.filter(col("model_name").isin(*models)) if models else pairs
    return accuracy_report(selected_pairs, ["model_name", "area_id", "month"])
