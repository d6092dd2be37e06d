"""Test period detection with synthetic cycles, hand-computed variance shares and non-periodic series."""

import numpy as np
import pytest

from gridlens.functions.clock import HOUR, MINUTE
from gridlens.operators.cycles import find_cycles
from gridlens.plans.frequency import frequency_cycles
from gridlens.plans.prices import price_cycles
from tests.support import assert_rows, at, make_dataframe, write_tables

SCHEMA = "key long, ts timestamp, x double"


def test_variance_shares_match_hand_computed_values(spark):
    # Period 2 has variance 1 and period 3 has variance 2. Their sum has period 6, which explains no extra variance.
    rows = [
        (1, at(hours=n), 7.0 + (1, -1)[n % 2] + (2, -1, -1)[n % 3])
        for n in range(-3000, 3000)
    ]
    rows += [(2, at(hours=n), 0.1) for n in range(100)] + [
        (3, at(hours=n), n % 2.0) for n in range(12)
    ]
    cycles_df = find_cycles(
        make_dataframe(spark, rows, SCHEMA), ["key"], "x", HOUR, 6 * HOUR
    )
    unscored_rows = [
        (key, period, None, False) for key in (2, 3) for period in (2, 3, 6)
    ]
    expected = [
        (1, 2, 1 / 3, True),
        (1, 3, 2 / 3, True),
        (1, 6, 0.0, False),
        *unscored_rows,
    ]
    assert_rows(
        cycles_df.select("key", "period_steps", "share", "is_cycle"),
        expected,
        tolerance=0.002,
    )


def test_distinguishes_quarter_hour_and_hourly_trading_cycles(spark, tmp_path):
    minutes = np.arange(6 * 60 * 24) / 6
    deviations_mhz = 10 * np.sin(2 * np.pi * minutes / 15) + 10 * np.sin(
        2 * np.pi * minutes / 60
    )
    frequencies_hz = 50 + np.random.default_rng(2).normal(deviations_mhz, 10) / 1000
    readings = [
        (n, 1, at(seconds=10 * n), value, 50.0, at())
        for n, value in enumerate(frequencies_hz)
    ]
    cycles_df = frequency_cycles(
        spark, write_tables(tmp_path, frequency_readings=readings)
    ).filter("is_cycle")
    assert_rows(
        cycles_df.select("period_seconds", "share"),
        [(900.0, 0.25), (3600.0, 0.25)],
        tolerance=0.03,
    )


def test_rejects_max_period_not_divisible_by_step(spark):
    with pytest.raises(ValueError, match="whole steps"):
        find_cycles(make_dataframe(spark, [], SCHEMA), ["key"], "x", 7 * MINUTE, HOUR)
