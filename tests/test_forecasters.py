"""Test the ridge forecasters against a reference least-squares solution and naive baselines."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from gridlens.plans import frequency, market, prices
from gridlens.plans.prices.ridge import forecast_prices
from gridlens.plans.prices.series import CUTOFF
from tests.support import (
    copy_with_replaced_columns,
    to_sorted_pandas,
    run_sql_definition,
    rms,
    get_sample_dir,
    read_output_table,
    write_tables,
)

STEP = pd.Timedelta(minutes=15)
SAMPLE_NAMES = ["sf0.001", "sf0.01"]


class ReferenceRidge:
    """Reference ridge model for one area that fits the full design matrix and predicts one step at a time."""

    def __init__(self, series):
        training = series[series.is_training]
        values = training.scaled.to_numpy()
        design = np.array(
            [
                self.inputs(values[:t], training.ts.iloc[t])
                for t in range(96, len(values))
            ]
        )
        penalty = np.sqrt(0.1) * np.eye(151)[1:]
        self.weights = np.linalg.lstsq(
            np.vstack([design, penalty]), np.r_[values[96:], np.zeros(150)]
        )[0]
        self.series, self.n_train = series, len(values)

    @staticmethod
    def inputs(history, ts):
        return np.r_[
            1,
            history[:-97:-1],
            (ts.month - 1) / 11,
            np.arange(1, 54) == ts.isocalendar().week,
        ]

    def forecast(self, origin, horizon):
        values = list(self.series.scaled.iloc[: origin + 1])
        origin_row = self.series.iloc[origin]
        times = [origin_row.ts + step * STEP for step in range(1, horizon + 1)]
        for ts in times:
            values.append(self.inputs(values, ts) @ self.weights)
        return pd.Series(values[-horizon:], times) * origin_row.width + origin_row.low


@pytest.fixture(scope="module")
def price_dir(tmp_path_factory):
    """Write price series covering gaps, off-grid timestamps, constant values, an early end and too little history."""
    rng = np.random.default_rng(2)
    spans = {
        1: (-700, 130, 0),
        2: (-260, 40, 7),
        3: (-900, -600, 0),
        4: (-198, 50, 0),
        5: (-250, 20, 0),
    }
    rows = [
        (
            area,
            CUTOFF + timedelta(minutes=15 * k + offset),
            9.0 if area == 5 else 50 + 20 * np.sin(k / 15.3) + rng.normal(),
        )
        for area, (start, stop, offset) in spans.items()
        for k in range(start, stop)
        if rng.random() > 0.03
    ]
    rows += [
        (1, CUTOFF - timedelta(hours=1), np.nan),
        (1, CUTOFF + timedelta(minutes=20), 55.0),
    ]
    return write_tables(
        tmp_path_factory.mktemp("prices"),
        spot_prices=[(n, *row) for n, row in enumerate(rows)] * 2,
    )


@pytest.fixture(scope="module")
def direct(price_dir):
    areas = (
        run_sql_definition("scaled_prices", price_dir)
        .sort_values("ts")
        .groupby("area_id")
    )
    return {
        area: ReferenceRidge(series)
        for area, series in areas
        if series.is_training.sum() >= 200
    }


@pytest.mark.parametrize("task_rows", [32, 10_000], ids=["cut", "whole"])
def test_fitted_weights_and_saved_model_forecasts_match_reference(
    spark, price_dir, direct, tmp_path, limit_tasks, task_rows
):
    limit_tasks(task_rows)
    fitted = to_sorted_pandas(
        prices.price_autoregression_fit(spark, price_dir, str(tmp_path)), "area_id"
    )
    forecasts = to_sorted_pandas(
        forecast_prices(read_output_table(spark, tmp_path, "forecasters"), 50), "step"
    )
    terms = [
        "intercept",
        *[f"lag_{k}" for k in range(1, 97)],
        "month",
        *[f"week_{k}" for k in range(1, 54)],
    ]
    assert len(fitted) == 151 * len(direct) and set(direct) == {1, 2, 3, 5}
    for area, model in direct.items():
        rows = fitted[fitted.area_id == area].set_index("term").loc[terms]
        assert rows.weight.to_numpy() == pytest.approx(model.weights, abs=1e-8)
        assert set(rows.n_samples) == {model.n_train - 96}
        expected = model.forecast(model.n_train - 1, 50).to_numpy()
        assert forecasts[
            forecasts.area_id == area
        ].predicted_eur_mwh.to_numpy() == pytest.approx(expected)


def test_recursive_forecast_feeds_predictions_back(spark, price_dir, direct):
    forecasts = to_sorted_pandas(
        prices.price_recursive_forecast(spark, price_dir), "area_id", "step"
    )
    expected = pd.concat(
        [model.forecast(model.n_train - 1, 2910) for model in direct.values()]
    )
    assert list(forecasts.ts) == list(expected.index)
    assert forecasts.predicted_eur_mwh.to_numpy() == pytest.approx(
        expected.to_numpy(), abs=1e-5
    )


@pytest.mark.parametrize("task_rows", [32, 10_000], ids=["cut", "whole"])
def test_backtest_matches_rolling_origin_reference(
    spark, price_dir, direct, limit_tasks, task_rows
):
    limit_tasks(task_rows)
    expected = []
    for area, model in direct.items():
        actual = model.series.set_index("ts").price
        forecasts = [
            model.forecast(origin, 291)
            for origin in range(model.n_train - 1, len(actual), 10)
        ]
        errors = np.array(
            [forecast - actual.reindex(forecast.index) for forecast in forecasts]
        ).T
        for step, step_errors in enumerate(
            (row[~np.isnan(row)] for row in errors), start=1
        ):
            expected += (
                [(area, step, len(step_errors), rms(step_errors))]
                if len(step_errors)
                else []
            )
    result = to_sorted_pandas(
        prices.price_backtest(spark, price_dir), "area_id", "step"
    )
    assert result.to_numpy() == pytest.approx(np.array(expected), abs=1e-6)


@pytest.mark.parametrize("sample", SAMPLE_NAMES)
def test_forecast_from_files_beats_last_price_and_mean(spark, tmp_path, sample):
    forecasts = to_sorted_pandas(
        prices.price_forecast_from_files(spark, get_sample_dir(sample), str(tmp_path)),
        "area_id",
        "step",
    )
    ingested = (
        run_sql_definition("price_ingest_files", get_sample_dir(sample))
        .dropna()
        .sort_values("ts")
    )
    baselines = (
        ingested[ingested.ts <= CUTOFF]
        .groupby("area_id")
        .price_eur_mwh.agg(["count", "last", "mean"])
    )
    areas = list(baselines.index[baselines["count"] >= 500])
    assert list(zip(forecasts.area_id, forecasts.ts, strict=True)) == [
        (a, CUTOFF + k * STEP) for a in areas for k in range(1, 292)
    ]
    assert np.isfinite(forecasts.predicted_eur_mwh).all()

    scored = forecasts.dropna().join(baselines, "area_id")
    errors = {
        name: rms(scored[name] - scored.actual_eur_mwh)
        for name in ("predicted_eur_mwh", "last", "mean")
    }
    assert errors["predicted_eur_mwh"] < min(errors["last"], errors["mean"])
    models = (
        read_output_table(spark, tmp_path, "forecasters")
        .join(read_output_table(spark, tmp_path, "profiles"), "area_id")
        .collect()
    )
    assert all(model.season_steps >= model.period_steps for model in models)
    assert (
        read_output_table(spark, tmp_path, "scores").count() == scored.area_id.nunique()
    )


def test_forecast_from_files_ignores_prices_after_cutoff_and_handles_edge_cases(
    spark, tmp_path
):
    def generate_price_files(post_cutoff_shift):
        series_specs = {
            1: (range(-700, 200), 20),
            2: (range(-1500, -830), 20),
            3: (range(-600, 9), 0),
            4: (range(-2400, 90, 4), 20),
        }
        for area, (steps, amplitude) in series_specs.items():
            values = {
                k: 50 + amplitude * np.sin(k * np.pi / 48) + post_cutoff_shift * (k > 0)
                for k in steps
            }
            lines = [
                f"{(CUTOFF + k * STEP).isoformat()};{value:.2f}".replace(".", ",")
                for k, value in values.items()
            ]
            yield (
                area,
                "price_csv",
                "spot.csv",
                area,
                None,
                None,
                None,
                "\n".join(["header", *lines]).encode(),
            )

    original, shifted = (
        to_sorted_pandas(
            prices.price_forecast_from_files(
                spark,
                write_tables(
                    tmp_path / str(shift), landing_files=generate_price_files(shift)
                ),
            ),
            "area_id",
            "step",
        )
        for shift in (0, 300)
    )
    assert original.predicted_eur_mwh.to_numpy() == pytest.approx(
        shifted.predicted_eur_mwh.to_numpy(), abs=1e-9
    )
    predictions = original.predicted_eur_mwh.to_numpy().reshape(4, 291)
    cycle = 50 + 20 * np.sin(np.arange(1, 292) * np.pi / 48)
    assert (
        rms(predictions[:2] - cycle) < 2
        and predictions[2] == pytest.approx(50)
        and np.isfinite(predictions[3]).all()
    )


@pytest.mark.parametrize("sample", SAMPLE_NAMES)
def test_frequency_forecast_beats_nominal_and_last_value(spark, sample):
    forecasts = to_sorted_pandas(
        frequency.frequency_forecast(spark, get_sample_dir(sample)), "area_id", "ts"
    )
    readings = (
        run_sql_definition("kept_readings", get_sample_dir(sample))
        .dropna()
        .sort_values("ts")
    )
    tails = [
        rows.tail(361) for _, rows in readings.groupby("area_id") if len(rows) >= 1000
    ]
    held_out = pd.concat([tail.iloc[1:] for tail in tails], ignore_index=True)
    assert forecasts.ts.equals(held_out.ts) and forecasts.actual_hz.equals(
        held_out.frequency_hz
    )
    assert list((forecasts.block_no - 1) * 36 + forecasts.step) == list(
        range(1, 361)
    ) * len(tails)

    last_values = np.concatenate(
        [np.repeat(tail.frequency_hz.to_numpy()[:-1:36], 36) for tail in tails]
    )
    model_mae, nominal_mae, last_value_mae = (
        np.abs(predicted - forecasts.actual_hz).mean()
        for predicted in (forecasts.predicted_hz, held_out.nominal_hz, last_values)
    )
    assert model_mae < min(nominal_mae, last_value_mae)


@pytest.mark.parametrize(
    ("centre", "swing", "dropouts"),
    [(50, 0.6, 0), (50.3, 0.05, 0), (50, 0.05, 0.01)],
    ids=["wide", "offset", "dropouts"],
)
def test_frequency_forecast_tracks_periodic_signal(
    spark, tmp_path, centre, swing, dropouts
):
    rng = np.random.default_rng(3)
    steps = np.arange(3000)
    values = (centre + swing * np.sin(steps / 40) + rng.normal(0, 0.002, 3000)) * (
        rng.random(3000) >= dropouts
    )
    rows = [
        (n, 1, CUTOFF + timedelta(seconds=10 * n), value, 50.0, CUTOFF)
        for n, value in enumerate(values)
    ]
    forecasts = to_sorted_pandas(
        frequency.frequency_forecast(
            spark, write_tables(tmp_path, frequency_readings=rows)
        ),
        "ts",
    )
    model_errors, nominal_errors, last_value_errors = (
        np.abs(predicted - forecasts.actual_hz)
        for predicted in (forecasts.predicted_hz, 50, np.repeat(values[-361:-1:36], 36))
    )
    assert model_errors.mean() < min(nominal_errors.mean(), last_value_errors.mean())
    assert model_errors[forecasts.actual_hz > 0].max() < 0.02


def test_price_forecast_extrapolates_trend_and_reports_validation_rmse(spark, tmp_path):
    steps = np.arange(-700, 292)
    values = np.round(100 * 1.004**steps, 2)
    lines = [
        f"{(CUTOFF + k * STEP).isoformat()};{value:.2f}".replace(".", ",")
        for k, value in enumerate(values, -700)
    ]
    files = [
        (
            1,
            "price_csv",
            "spot.csv",
            1,
            None,
            None,
            None,
            "\n".join(["header", *lines]).encode(),
        )
    ]
    result = prices.price_forecast_from_files(
        spark, write_tables(tmp_path / "in", landing_files=files), str(tmp_path)
    )
    predictions = to_sorted_pandas(result, "step").predicted_eur_mwh
    assert (np.diff(predictions[::24]) > 0).all() and predictions.iloc[-1] > 250

    model = read_output_table(spark, tmp_path, "forecasters").first()
    scaled = (values - model.train_min) / (model.train_max - model.train_min)
    calendar = {
        t: ReferenceRidge.inputs(scaled, CUTOFF + steps[t] * STEP)[97:]
        for t in np.flatnonzero(steps > 0)
    }
    features = [
        np.r_[1, scaled[t - 96 : t], calendar[t], scaled[t - model.season_steps]]
        for t in calendar
    ]
    assert model.validation_rmse == pytest.approx(
        rms(np.dot(features, model.weights) - scaled[steps > 0]), rel=1e-4
    )


def test_frequency_forecast_has_no_leakage_from_target_block(spark, tmp_path):
    def run_forecast(name, level_shift):
        values = (
            50
            + 0.02 * np.sin(np.arange(1100) / 9)
            + level_shift * (np.arange(1100) >= 1100 - 72)
        )
        rows = [
            (n, 1, CUTOFF + timedelta(seconds=10 * n), value, 50.0, CUTOFF)
            for n, value in enumerate(values)
        ]
        rows += [
            (
                2000 + n,
                2,
                CUTOFF + timedelta(seconds=10 * n),
                60.0 if n % 50 else None,
                60.0,
                CUTOFF,
            )
            for n in range(1100)
        ]
        return to_sorted_pandas(
            frequency.frequency_forecast(
                spark, write_tables(tmp_path / name, frequency_readings=rows)
            ),
            "area_id",
            "ts",
        )

    original = run_forecast("plain", 0)
    shifted = run_forecast("jumped", 0.1)
    differs = ~np.isclose(
        original.predicted_hz, shifted.predicted_hz, rtol=0, atol=1e-12
    )
    assert set(original.block_no[differs]) == {10}
    assert set(original.predicted_hz[original.area_id == 2]) == {60.0}


@pytest.mark.parametrize("sample", SAMPLE_NAMES)
def test_day_ahead_forecast_beats_last_price_and_mean(spark, sample):
    forecasts = to_sorted_pandas(
        market.market_day_ahead_forecast(spark, get_sample_dir(sample)),
        "area_id",
        "step",
    )
    reports = run_sql_definition("latest_reports", get_sample_dir(sample)).sort_values(
        "ts"
    )
    history = reports[
        reports.ts
        <= reports.groupby("area_id").ts.transform("max") - pd.Timedelta(hours=24)
    ]
    baselines = history.groupby("area_id").price.agg(["count", "last", "mean"])
    assert list(forecasts.area_id) == list(
        np.repeat(baselines.index[baselines["count"] >= 144], 24)
    )
    assert np.isfinite(forecasts.predicted_eur_mwh).all()

    scored = forecasts.dropna().join(baselines, "area_id")
    model_rmse, last_rmse, mean_rmse = (
        rms(scored[name] - scored.actual_eur_mwh)
        for name in ("predicted_eur_mwh", "last", "mean")
    )
    assert model_rmse < min(last_rmse, mean_rmse)


def test_day_ahead_forecast_has_no_leakage_from_target_day(spark, odd_dir, tmp_path):
    in_last_day = "ts > max(ts) OVER (PARTITION BY area_id) - INTERVAL 24 HOUR"
    replacements = ", ".join(
        f"if({in_last_day}, 999, {name}) AS {name}"
        for name in ("price_eur_mwh", "load_mw", "temp_c")
    )
    original, changed = (
        to_sorted_pandas(
            market.market_day_ahead_forecast(spark, data_dir, min_prices=100), "step"
        ).predicted_eur_mwh
        for data_dir in (
            odd_dir,
            copy_with_replaced_columns(
                odd_dir, tmp_path / "changed", "market_hours", replacements
            ),
        )
    )
    assert len(original) == 24 and list(original) == pytest.approx(
        list(changed), abs=1e-9
    )
