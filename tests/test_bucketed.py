"""Test the bucketed history, whose join avoids a shuffle, prunes months and matches the unbucketed join."""

import re
from datetime import date

from pyarrow import parquet

from gridlens.plans.prices import forecast_monthly_accuracy, forecast_rescore
from gridlens.sources.months import ALL_MONTHS, MonthRange
from tests.support import at, crash_before_commit, collect_sorted_rows, write_tables

SEPTEMBER = date(2022, 9, 1)
OCTOBER = date(2022, 10, 1)


def test_load_overwrites_only_selected_months_and_preserves_bucketing(spark, tmp_path):
    output_dir = str(tmp_path / "it's 100% new")

    def load_and_score(name, prices_by_day, **options):
        quotes = [
            (n, 1, at(days=day), price)
            for n, (day, price) in enumerate(prices_by_day.items())
        ]
        forecasts = [
            (day, model, 1, at(days=day), 10.0)
            for day in (0, 30)
            for model in ("desk", "other")
        ]
        data_dir = write_tables(
            tmp_path / name, spot_prices=quotes, price_forecasts=forecasts
        )
        forecast_monthly_accuracy(spark, data_dir, output_dir, **options)
        return get_monthly_rmse()

    def get_monthly_rmse(months=ALL_MONTHS):
        return collect_sorted_rows(
            forecast_rescore(spark, output_dir, months, ["desk"]).select(
                "month", "rmse"
            )
        )

    october = MonthRange("2022-10", "2022-10")
    assert load_and_score("first", {0: 11.0, 30: 12.0}, buckets=3) == [
        (SEPTEMBER, 1.0),
        (OCTOBER, 2.0),
    ]
    with crash_before_commit("bucketed_prices/months", 1):
        load_and_score("stopped", {30: 99.0}, months=october)
    assert get_monthly_rmse(october) == [(OCTOBER, 2.0)]
    assert load_and_score("second", {0: 99.0, 30: 15.0}, months=october, buckets=7) == [
        (SEPTEMBER, 1.0),
        (OCTOBER, 5.0),
    ]
    assert load_and_score("withdrawn", {30: None}) == [(SEPTEMBER, 1.0)]
