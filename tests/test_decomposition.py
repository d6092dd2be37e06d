"""Test decomposition into trend, seasonality and remainder on series with known components."""

import random
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest

from gridlens.functions.clock import DAY, HOUR
from gridlens.operators.decomposition import decompose, moving_mean
from gridlens.plans.definitions import sql_definitions
from gridlens.plans.prices import price_decomposition
from tests.support import (
    to_sorted_pandas,
    assert_matches_sql,
    assert_rows,
    at,
    make_dataframe,
    rms,
    collect_sorted_rows,
    read_output_table,
    write_tables,
)

SCHEMA = "key long, ts timestamp, x double"


def test_recovers_daily_and_weekly_seasonality_and_components_sum_to_input(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    slots = np.flatnonzero(rng.random(20 * 672) > 0.05)
    trend = 80 + slots / 500
    daily = 30 * np.sin(2 * np.pi * slots / 96)
    weekly = np.where(slots // 96 % 7 < 2, -25.0, 10.0)
    prices = trend + daily + weekly + rng.normal(0, 2, len(slots))
    quotes = [
        (n, 1, at(minutes=15 * int(slot)), prices[n]) for n, slot in enumerate(slots)
    ]
    quotes += [(-n, 2, at(hours=n), 0.1) for n in range(1, 400)]
    data_dir = write_tables(tmp_path / "in", spot_prices=quotes)

    result_df = price_decomposition(spark, data_dir, str(tmp_path))
    assert_matches_sql(result_df, sql_definitions()["price_decomposition"], data_dir)
    components_pdf = to_sorted_pandas(result_df.where("area_id = 1"), "ts")
    assert (
        max(
            rms(components_pdf.trend - trend),
            rms(components_pdf.daily - daily),
            rms(components_pdf.weekly - weekly),
        )
        < 1.5
    )
    assert list(
        components_pdf.trend
        + components_pdf.daily
        + components_pdf.weekly
        + components_pdf.remainder
    ) == pytest.approx(list(prices))

    detrended_rms = rms(prices - components_pdf.trend)
    variance_shares = [
        (rms(components_pdf[name]) / detrended_rms) ** 2
        for name in ("daily", "weekly", "remainder")
    ]
    assert variance_shares == pytest.approx([450 / 704, 250 / 704, 4 / 704], abs=0.02)
    constant_series_row = (2, 399, 0.0, None, None, None)
    assert_rows(
        read_output_table(spark, tmp_path, "cycle_strengths"),
        [(1, len(slots), detrended_rms, *variance_shares), constant_series_row],
    )


def test_seasonal_component_requires_two_full_periods(spark):
    just_under_two_days = 2 * DAY - timedelta(microseconds=1)
    rows = [
        (key, at() + offset, x)
        for key, span in ((1, 2 * DAY), (2, just_under_two_days))
        for offset, x in ((0 * HOUR, 1.0), (HOUR, 5.0), (span, 9.0))
    ]
    components_df, _ = decompose(
        make_dataframe(spark, rows, SCHEMA), ["key"], "x", HOUR, {"daily": DAY}
    )
    assert [row[3:] for row in collect_sorted_rows(components_df)] == [
        *[(3.0, -1.0, -1.0), (3.0, 2.0, 0.0), (9.0, -1.0, 1.0)],
        *[(3.0, 0.0, -2.0), (3.0, 0.0, 2.0), (9.0, 0.0, 0.0)],
    ]


def test_moving_mean_matches_reference_and_outlier_affects_only_its_windows(spark):
    rng = random.Random(3)
    values = {
        hour: rng.uniform(-5, 5) for hour in sorted(rng.sample(range(-150, 150), 170))
    } | {-200: 1e18}
    rows = [(1, at(hours=hour), values[hour]) for hour in sorted(values)]
    expected_means = [
        fmean(x for other_hour, x in values.items() if -6 <= other_hour - hour < 6)
        for hour in sorted(values)
    ]
    result_df = moving_mean(
        make_dataframe(spark, rows, SCHEMA), ["key"], "x", 12 * HOUR, "mean"
    )
    assert_rows(
        result_df,
        [(*row, mean) for row, mean in zip(rows, expected_means, strict=True)],
    )


def test_rejects_period_not_multiple_of_shorter_period(spark):
    with pytest.raises(ValueError, match="multiple"):
        decompose(
            make_dataframe(spark, [], SCHEMA),
            ["key"],
            "x",
            HOUR,
            {"daily": DAY, "other": 30 * HOUR},
        )
