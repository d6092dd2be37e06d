"""Tests for monthly summaries: range statistics against the source readings, and incremental loads."""

from datetime import date
from itertools import combinations_with_replacement

import numpy as np
import pytest

from gridlens.plans.frequency import frequency_range_lookup, frequency_range_summaries
from gridlens.sources.months import MonthRange
from gridlens.sources.table import Table
from tests.support import (
    assert_rows,
    at,
    run_sql_definition,
    collect_sorted_rows,
    get_sample_dir,
    read_output_table,
    write_tables,
)

SEPTEMBER = date(2022, 9, 1)
OCTOBER = date(2022, 10, 1)


def assert_summary_matches(summary, values):
    n, mean, std, min_value, *quartiles, max_value = summary
    values = np.sort(values)
    assert (n, min_value, max_value) == (
        len(values),
        values[0],
        values[-1],
    ) and quartiles == sorted(quartiles)
    assert mean == pytest.approx(values.mean(), abs=1e-9)
    assert std == (pytest.approx(values.std(ddof=1), abs=1e-9) if n > 1 else None)
    for probability, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
        assert (
            np.abs(np.flatnonzero(values == quartile) + 1 - probability * n).min()
            <= 0.005 * n + 1
        )


def load_readings_with_month(data_dir):
    readings_pdf = run_sql_definition("kept_readings", data_dir).dropna()
    return readings_pdf.assign(
        month=readings_pdf.ts.dt.tz_localize(None)
        .dt.to_period("M")
        .dt.start_time.dt.date
    )


@pytest.fixture(scope="module")
def year_dir(tmp_path_factory):
    """Write a year of readings for one area, with a drifting mean and far more rows per month than a sketch retains."""
    minutes = np.arange(0, 365 * 1440, 2)
    hz = 50 + np.random.default_rng(1).standard_t(2, len(minutes)) / 100 + minutes / 4e6
    readings = [
        (n, 1, at(minutes=2 * n), value, 50.0, at())
        for n, value in enumerate(hz.tolist())
    ]
    return write_tables(tmp_path_factory.mktemp("year"), frequency_readings=readings)


def test_every_range_has_exact_moments_and_bounded_rank_error(spark, year_dir, odd_dir):
    for data_dir in (year_dir, odd_dir, get_sample_dir("sf0.01")):
        readings_by_area = dict(
            iter(load_readings_with_month(data_dir).groupby("area_id"))
        )
        result = collect_sorted_rows(frequency_range_summaries(spark, data_dir))
        assert [row[:3] for row in result] == [
            (area_id, *bounds)
            for area_id in readings_by_area
            for bounds in combinations_with_replacement(
                sorted(set(readings_by_area[area_id].month)), 2
            )
        ]
        for area_id, first_month, last_month, *summary in result:
            assert_summary_matches(
                summary,
                readings_by_area[area_id].frequency_hz[
                    readings_by_area[area_id].month.between(first_month, last_month)
                ],
            )


def test_range_lookup_reads_only_compact_monthly_summaries(spark, year_dir, tmp_path):
    frequency_range_summaries(spark, year_dir, str(tmp_path))
    assert (
        max(
            len(row.sketch)
            for row in read_output_table(spark, tmp_path, "month_summaries").collect()
        )
        < 50_000
    )

    result_df = frequency_range_lookup(
        spark, str(tmp_path), MonthRange("2022-10", "2023-03")
    )
    assert all("month_summaries" in path for path in result_df.inputFiles())
    readings_pdf = load_readings_with_month(year_dir)
    assert_summary_matches(
        result_df.first()[1:],
        readings_pdf.frequency_hz[
            readings_pdf.month.between(OCTOBER, date(2023, 3, 1))
        ],
    )
    assert frequency_range_lookup(spark, str(tmp_path), MonthRange("2030-01")).isEmpty()


def test_adding_replacing_or_clearing_a_month_leaves_other_months_unchanged(
    spark, tmp_path
):
    def load_month_and_get_stats(dir_name, hz_by_day, month):
        readings = [
            (day, 1, at(days=day), hz, 50.0, at()) for day, hz in hz_by_day.items()
        ]
        data_dir = write_tables(tmp_path / dir_name, frequency_readings=readings)
        ranges_df = frequency_range_summaries(
            spark, data_dir, str(tmp_path), MonthRange(month, month)
        )
        return ranges_df.filter(f"first_month = '{SEPTEMBER}'").select(
            "last_month", "n", "mean_hz"
        )

    assert_rows(
        load_month_and_get_stats("first", {0: 49.0, 29: 51.0, 30: 1.0}, "2022-09"),
        [(SEPTEMBER, 2, 50.0)],
    )
    assert_rows(
        load_month_and_get_stats("added", {0: 1.0, 30: 53.0}, "2022-10"),
        [(SEPTEMBER, 2, 50.0), (OCTOBER, 3, 51.0)],
    )
    assert_rows(
        load_month_and_get_stats("replaced", {31: 47.0}, "2022-10"),
        [(SEPTEMBER, 2, 50.0), (OCTOBER, 3, 49.0)],
    )
    table = Table(spark, str(tmp_path / "month_summaries"))
    assert collect_sorted_rows(
        table.read_appended([table.latest().version]).select("month")
    ) == [(OCTOBER,)]
    assert_rows(
        load_month_and_get_stats("emptied", {31: None}, "2022-10"),
        [(SEPTEMBER, 2, 50.0)],
    )
