"""Test column expressions against known expected values."""

from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gridlens.functions import battery, clock, geo
from gridlens.functions.frequency import to_deviation_mhz, to_hz
from gridlens.functions.numbers import bounded_mean, format_fixed, format_plain
from gridlens.functions.parsing import (
    parse_index,
    parse_instant,
    parse_number,
    parse_wall_time,
)
from gridlens.sources.catalog import SCHEMAS
from tests.support import assert_rows, make_dataframe


def evaluate(spark, expression, values, data_type):
    return (
        make_dataframe(spark, [(value,) for value in values], f"x {data_type}")
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_ratings_for_60_kwh_battery(spark):
    flags = [(True, False), (False, True), (False, False)]
    vehicles = make_dataframe(
        spark,
        [(1, 1, 60.0, 400.0, 0.5, *pair, None) for pair in flags],
        SCHEMAS["vehicles"],
    )
    rated_hours = battery.transfer_hours("capacity_kwh", battery.max_power_w() / 1000)
    assert_rows(
        vehicles.select(
            battery.supply_type(),
            battery.max_current_a(),
            battery.max_power_w(),
            rated_hours,
        ),
        [
            ("ac1", 106.06601717798215, 30000, 2.5),
            ("ac3", 61.237243569579455, 30000, 2.5),
            ("dc", 75, 30000, 2.5),
        ],
    )


def test_transfer_hours_at_ten_watts_and_ten_kilowatts(spark):
    vehicle = make_dataframe(
        spark, [(60.0, 0.85)], "capacity_kwh double, efficiency double"
    )
    hours = [
        battery.transfer_hours("capacity_kwh", power_kw) for power_kw in (0.01, 10)
    ]
    assert_rows(vehicle.select(*hours), [(7058.823529411765, 7.0588235294117645)])


def test_advised_power_depends_on_imbalance_score_sign(spark):
    readings = make_dataframe(
        spark,
        [(1, 0.0, 0.0), (2, 0.0, -0.2), (3, 1e-9, 0.0), (4, 5.0, None)],
        "id int, kwh double, hz double",
    )
    advised_power = readings.withColumns(battery.imbalance_columns("kwh", "hz")).select(
        "id", "advised_kw"
    )
    assert_rows(advised_power, [(1, -15), (2, 10), (3, -15), (4, None)])


def test_frequency_deviation_round_trips(spark):
    readings = [49.987, 50.0, 0.0, 50.2]
    restored = to_hz(to_deviation_mhz("x", lit(50)), lit(50))
    assert evaluate(spark, restored, readings, "double") == pytest.approx(readings)


def test_numeric_parsers_accept_only_plain_numbers(spark):
    invalid_inputs = [
        "",
        "INVA",
        "1.5",
        "1,",
        ",5",
        "+1",
        "1e3",
        "NaN",
        "1,5\r",
        "1\t",
        "١",
        "9" * 400,
        None,
    ]
    values = evaluate(
        spark, parse_number("x", ","), ["-0,25", "007", *invalid_inputs], "string"
    )
    assert values == [-0.25, 7.0] + [None] * len(invalid_inputs)
    assert evaluate(
        spark, parse_index("x"), ["0", "9" * 18, "1" * 19, "-1", ""], "string"
    ) == [
        0,
        10**18 - 1,
        None,
        None,
        None,
    ]


def test_timestamp_parsers_reject_invalid_formats_and_dates(spark):
    invalid_inputs = [
        "29/02/2023 00:00:00",
        "01/13/2024 00:00:00",
        "01/02/0000 00:00:00",
        "01/02/2024 00:00:00.5",
        "01/02/24 00:00:00",
    ]
    times = evaluate(
        spark,
        parse_wall_time("x", "dd/MM/yyyy HH:mm:ss"),
        ["01/02/2024 23:59:59", *invalid_inputs],
        "string",
    )
    assert times == [datetime(2024, 2, 1, 23, 59, 59)] + [None] * len(invalid_inputs)
    instants = evaluate(
        spark,
        parse_instant("x"),
        ["2022-01-01T00:00:00+01:00", "2022-01-01T00:00:00"],
        "string",
    )
    assert instants == [datetime(2021, 12, 31, 23, tzinfo=UTC), None]


def test_format_fixed_matches_printf(spark):
    values = [0.25, 0.35, 0.05, -0.01, 0.0, -13.0, 1234567.75, 1e17]
    assert evaluate(spark, format_fixed("x", 1), values, "double") == [
        f"{value:.1f}" for value in values
    ]


def test_format_plain_round_trips_exactly(spark):
    values = [50.00133333333333, 0.0, -1.25e-9, 3e12]
    assert evaluate(spark, parse_number(format_plain("x")), values, "double") == values


def test_bounded_mean_is_exact_for_identical_values(spark):
    assert evaluate(spark, bounded_mean("x"), [0.1] * 3, "double") == [0.1]


def test_month_bounds_handle_leap_years_and_year_end(spark):
    days = [date(2024, 2, 10), date(2100, 2, 1), date(2022, 12, 31)]
    month_ends = evaluate(spark, clock.month_bounds("x")[1], days, "date")
    assert month_ends == [
        datetime(*day, 23, 59, 59, tzinfo=UTC)
        for day in [(2024, 2, 29), (2100, 2, 28), (2022, 12, 31)]
    ]


def test_distance_wraps_at_longitude_180(spark):
    pairs = make_dataframe(
        spark,
        [(0.0, 0.0, 0.0, 1.0), (0.0, 179.5, 0.0, -179.5)],
        "a double, b double, c double, d double",
    )
    assert_rows(
        pairs.select(geo.distance_km(*"abcd")),
        [(111.19508,), (111.19508,)],
        tolerance=1e-5,
    )
