"""Spikes and steps: planted ones, values worked out by hand, and a plain loop."""

import random
from itertools import groupby
from statistics import median

import pytest

from gridlens.operators.anomalies import (
    Sensitivity,
    find_anomaly_episodes,
    rolling_medians,
)
from gridlens.operators.ordered import SeriesOrder
from gridlens.plans.frequency import frequency_excursions, frequency_odd_values
from tests.support import (
    assert_rows,
    at,
    make_dataframe,
    collect_sorted_rows,
    write_tables,
)

SCHEMA = "key long, ts timestamp, x double"


def reference_episodes(values, reach, spreads):
    """Kind, first and last index, and size of each episode."""

    def spread(window):
        return max(median(abs(value - median(window)) for value in window), 1)

    def spike(i):
        window = values[max(i - reach, 0) : i + reach + 1]
        return values[i] - median(window), spread(window)

    def step(i):
        if not reach <= i <= len(values) - reach:
            return 0, 1
        before = values[i - reach : i]
        after = values[i : i + reach]
        return median(after) - median(before), max(spread(before), spread(after))

    for measure in (spike, step):
        sizes = [
            size * (abs(size) > spreads * noise)
            for size, noise in map(measure, range(len(values)))
        ]
        for sign, run in groupby(
            enumerate(sizes), key=lambda item: (item[1] > 0) - (item[1] < 0)
        ):
            places, run_sizes = zip(*run, strict=True)
            if sign:
                yield measure.__name__, places[0], places[-1], max(run_sizes, key=abs)


def generate_noisy_series(chance, n):
    level = 0
    for _ in range(n):
        level += chance.choice([0] * 40 + [-60, 60])
        yield float(level + chance.randint(-3, 3) + chance.choice([0] * 8 + [-50, 50]))


def test_levels_and_spreads_worked_out_by_hand(spark):
    rows = [(1, at(seconds=n), x) for n, x in enumerate([1.0, 9.0, 2.0, 4.0, 20.0])] + [
        (2, at(), 7.0)
    ]
    measured = rolling_medians(
        make_dataframe(spark, rows, SCHEMA), SeriesOrder(["key"], ["ts"]), "x", reach=2
    )
    assert [row[3:] for row in collect_sorted_rows(measured.drop("follows"))] == [
        (2.0, 1.0, None, None, 5.0, 4.0),
        (3.0, 1.5, None, None, 5.5, 3.5),
        (4.0, 3.0, 5.0, 4.0, 3.0, 1.0),
        (6.5, 3.5, 5.5, 3.5, 12.0, 8.0),
        (4.0, 2.0, 3.0, 1.0, None, None),
        (7.0, 0.0, None, None, None, None),
    ]


@pytest.mark.usefixtures("small_pieces")
@pytest.mark.parametrize(
    ("task_rows", "reach", "spreads"), [(16, 30, 7.413), (32, 4, 0.5), (10_000, 9, 3.0)]
)
def test_episodes_equal_a_plain_loop_wherever_chunks_and_batches_end(
    spark, limit_tasks, task_rows, reach, spreads
):
    limit_tasks(task_rows)
    chance = random.Random(reach)
    series = {
        key: list(generate_noisy_series(chance, n))
        for key, n in enumerate([700, 1, 2, 29, 59, 60, 61, 150] + [5] * 20)
    }
    rows = [
        (key, at(seconds=i), x)
        for key, values in series.items()
        for i, x in enumerate(values)
    ]
    expected = [
        (key, kind, at(seconds=first), at(seconds=last), last - first + 1, size)
        for key, values in series.items()
        for kind, first, last, size in reference_episodes(values, reach, spreads)
    ]
    assert {kind for _, kind, _, _, n_rows, _ in expected if n_rows > 1} == {
        "spike",
        "step",
    }
    assert_rows(
        find_anomaly_episodes(
            make_dataframe(spark, rows, SCHEMA),
            ["key"],
            "x",
            Sensitivity(reach, spreads),
        ),
        expected,
    )


def test_a_spike_and_a_step_inside_the_band_are_found_across_a_month_end(
    spark, tmp_path
):
    chance = random.Random(2)
    mhz = [
        chance.randint(-3, 3) + 80 * (i == 100) - 60 * (i >= 300) for i in range(500)
    ]
    times = [at(seconds=10 * (i - 300)) for i in range(500)]
    readings = [
        (i, 1, times[i], 50 + mhz[i] / 1000, 50.0, times[i]) for i in range(500)
    ]
    data_dir = write_tables(tmp_path, frequency_readings=readings)

    spike, step = collect_sorted_rows(frequency_odd_values(spark, data_dir))
    assert spike[1:] == ("spike", times[100], times[100], 1, pytest.approx(80, abs=5))
    assert (
        step[1] == "step"
        and step[2] < times[300] < step[3]
        and step[5] == pytest.approx(-60, abs=5)
    )
    assert frequency_excursions(spark, data_dir).isEmpty()
