"""Test operators on small inputs against hand-computed values."""

import math

from pyspark.sql.functions import array_position

from gridlens.functions.clock import DAY, HOUR, MINUTE, SECOND
from gridlens.functions.frequency import clip_to_band
from gridlens.operators.asof import asof_join
from gridlens.operators.features import attach_calendar
from gridlens.operators.grid import regular_grid
from gridlens.operators.markers import tile_clusters
from gridlens.operators.profiling import describe, find_gaps, series_extent
from gridlens.plans.fleet import fleet_reserve_hourly
from tests.support import assert_rows, at, make_dataframe, write_tables

SERIES_SCHEMA = "key int, ts timestamp, x double"


def make_series_from_seconds(spark, seconds_by_key):
    return make_dataframe(
        spark,
        [
            (key, at(seconds=s), 0.0)
            for key, seconds in seconds_by_key.items()
            for s in seconds
        ],
        SERIES_SCHEMA,
    )


def test_describe_interpolates_quartiles_and_ignores_nulls(spark):
    values = [(1, 4.0), (1, 1.0), (1, None), (1, 3.0), (1, 2.0), (2, 7.0), (3, None)]
    df = make_dataframe(
        spark,
        [(key, at(seconds=n), x) for n, (key, x) in enumerate(values)],
        SERIES_SCHEMA,
    )
    expected = [
        (1, 4, 2.5, math.sqrt(5 / 3), 1.0, 1.75, 2.5, 3.25, 4.0),
        (2, 1, 7.0, None, *[7.0] * 5),
    ]
    assert_rows(describe(df, ["key"], "x", "ts", "x"), [*expected, (3, 0, *[None] * 7)])


def test_series_step_is_shortest_modal_interval(spark):
    extents_df = series_extent(
        make_series_from_seconds(
            spark, {1: [0, 20, 40, 50, 60, 60, 65], 2: [0, 10, 20], 3: [5]}
        ),
        ["key"],
    )
    expected = [
        (1, 6, at(), at(seconds=65), 10.0, 3, False),
        (2, 3, at(), at(seconds=20), 10.0, 0, True),
    ]
    assert_rows(
        extents_df, [*expected, (3, 1, at(seconds=5), at(seconds=5), None, 0, True)]
    )


def test_find_gaps_counts_missing_steps_excluding_endpoints(spark):
    gaps_df = find_gaps(
        make_series_from_seconds(spark, {1: [0, 10, 40, 51, 55], 2: [99]}),
        ["key"],
        10 * SECOND,
    )
    assert_rows(
        gaps_df,
        [
            (1, at(seconds=10), at(seconds=40), 2),
            (1, at(seconds=40), at(seconds=51), 1),
        ],
    )


def test_asof_join_matches_latest_measurement_per_key_within_tolerance(spark):
    measurements_df = make_dataframe(
        spark, [(1, at(seconds=50), 1.0), (1, at(seconds=70), 2.0)], SERIES_SCHEMA
    )
    event_offsets = [
        (1, 49),
        (1, 50),
        (1, 69),
        (1, 70),
        (1, 130),
        (1, 131),
        (2, 70),
        (None, 70),
    ]
    events_df = make_dataframe(
        spark,
        [(n, k, at(seconds=s)) for n, (k, s) in enumerate(event_offsets)],
        "n int, key int, ts timestamp",
    )
    joined_df = asof_join(
        events_df, measurements_df, ["key"], "n", MINUTE, "found"
    ).select("n", "found.x")
    assert_rows(
        joined_df, list(enumerate([None, 1.0, 1.0, 2.0, 2.0, None, None, None]))
    )


def test_tiles_are_indexed_from_northwest_and_include_pole(spark):
    positions_df = make_dataframe(
        spark,
        [(10.0, -20.0), (90.0, -40.0), (-40.0, 180.0)],
        "latitude double, longitude double",
    )
    expected = [
        (0, 0, 0, 3, 20.0, 40.0),
        (1, 0, 0, 2, 50.0, -30.0),
        (1, 1, 1, 1, -40.0, 180.0),
    ]
    assert_rows(tile_clusters(positions_df, max_zoom=1), expected)


def test_calendar_features_extend_through_forecast_horizon(spark):
    # The series starts on Friday, 30 September 2022, which is in ISO week 39.
    grid_df = attach_calendar(
        make_dataframe(
            spark, [(1, at(days=29), 5.0), (1, at(days=31), 6.0)], SERIES_SCHEMA
        ),
        ["key"],
        DAY,
        1,
    )
    features_df = grid_df.select(
        "ts", "month_scaled", array_position("week_onehot", 1.0), "x"
    )
    expected = [
        (29, 0.0, 39, 5.0),
        (30, 1.0, 39, None),
        (31, 1.0, 39, 6.0),
        (32, 1.0, 40, None),
    ]
    assert_rows(features_df, [(at(days=day), *values) for day, *values in expected])


def test_regular_grid_fills_slots_only_within_each_series_range(spark):
    rows = [(1, at(), 1.0), (1, at(hours=2), 3.0), (2, at(hours=5), 4.0)]
    assert_rows(
        regular_grid(make_dataframe(spark, rows, SERIES_SCHEMA), ["key"], HOUR),
        [rows[0], (1, at(hours=1), None), *rows[1:]],
    )


def test_clip_to_band_uses_nominal_frequency_and_preserves_nulls(spark):
    readings = [(49.0, 50.0), (50.1, 50.0), (50.1, 60.0), (61.0, 60.0), (None, 50.0)]
    df = make_dataframe(
        spark,
        [(n, *row) for n, row in enumerate(readings)],
        "n int, frequency_hz double, nominal_hz double",
    )
    assert_rows(
        df.select("n", clip_to_band()), list(enumerate([49.8, 50.1, 59.8, 60.2, None]))
    )


def test_fleet_reserve_is_limited_by_rates_ratings_headroom_and_charge(spark, tmp_path):
    vehicles = [
        (n, 1, kwh, 400.0, rate, None, None, None)
        for n, kwh, rate in [(1, 20.0, None), (2, 40.0, 0.1)]
    ]
    power_flows = [(1, 0, 18.0), (2, 0, 30.0), (1, 2, -11.0), (1, 3, 1.0)]
    events = [
        (n, vehicle_id, at(hours=hour), kw, 1.0, at())
        for n, (vehicle_id, hour, kw) in enumerate(power_flows)
    ]
    reserve_df = fleet_reserve_hourly(
        spark, write_tables(tmp_path, vehicles=vehicles, battery_events=events)
    )
    expected = [(10 + 4, 0), (2 + 4, 15 + 4), (2 + 4, 15 + 4), (10 + 4, 7 + 4)]
    assert_rows(
        reserve_df,
        [(1, at(hours=hour), 2, *reserve) for hour, reserve in enumerate(expected)],
    )
