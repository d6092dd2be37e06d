"""Tests for spike replacement and level shift detection, using injected anomalies and a brute-force reference."""

import random
from itertools import pairwise
from statistics import fmean, median

import pytest

from gridlens.operators.anomalies import Sensitivity
from gridlens.operators.segments import level_segments
from gridlens.plans.frequency import frequency_despike, frequency_level_segments
from tests.support import (
    assert_rows,
    at,
    make_dataframe,
    collect_sorted_rows,
    write_tables,
)
from tests.test_anomalies import SCHEMA, reference_episodes, generate_noisy_series


def reference_segments(values, reach, spreads):
    def get_levels(i):
        return median(values[i - reach : i]), median(values[i : i + reach])

    def is_at_new_level(value, i):
        before, after = get_levels(i)
        return abs(value - after) < abs(value - before)

    change_points, spike_indices = [], set()
    for kind, first, last, _ in reference_episodes(values, reach, spreads):
        indices = range(first, last + 1)
        if kind == "spike":
            spike_indices.update(indices)
        elif crossings := [
            i
            for i in indices
            if is_at_new_level(values[i], i) and not is_at_new_level(values[i - 1], i)
        ]:
            change_points.append(
                min(
                    (
                        sum(
                            is_at_new_level(values[i], i) != (i >= candidate)
                            for i in indices
                        ),
                        candidate,
                    )
                    for candidate in crossings
                )[1]
            )
    despiked = [
        median(values[max(i - reach, 0) : i + reach + 1]) if i in spike_indices else x
        for i, x in enumerate(values)
    ]
    for segment_no, (start, end) in enumerate(
        pairwise([0, *change_points, len(values)]), start=1
    ):
        level_shift = get_levels(start)[1] - get_levels(start)[0] if start else None
        counts = end - start, len(spike_indices & set(range(start, end)))
        yield segment_no, at(seconds=start), at(seconds=end - 1), *counts, fmean(
            despiked[start:end]
        ), level_shift


@pytest.mark.usefixtures("small_pieces")
@pytest.mark.parametrize(
    ("task_rows", "reach", "spreads"), [(32, 4, 0.5), (10_000, 9, 3.0)]
)
def test_segments_match_reference_across_chunk_and_batch_boundaries(
    spark, limit_tasks, task_rows, reach, spreads
):
    limit_tasks(task_rows)
    rng = random.Random(reach)
    series = {
        key: list(generate_noisy_series(rng, n))
        for key, n in enumerate([700, 1, 2, 17, 18, 150])
    }
    rows = [
        (key, at(seconds=i), x)
        for key, values in series.items()
        for i, x in enumerate(values)
    ]
    expected = [
        (key, *segment)
        for key, values in series.items()
        for segment in reference_segments(values, reach, spreads)
    ]
    assert len(expected) > 20
    df = make_dataframe(
        spark, [*rows, (0, at(seconds=0.5), None), (9, at(), None)], SCHEMA
    )
    assert_rows(level_segments(df, ["key"], "x", Sensitivity(reach, spreads)), expected)


def test_temporary_meter_offset_is_segmented_exactly_despite_nearby_dropout(
    spark, tmp_path
):
    rng = random.Random(2)
    deviations_mhz = [
        rng.randint(-3, 3) + 80 * (i == 100) - 60 * (300 <= i < 420) for i in range(500)
    ]
    deviations_mhz[296] = -50_000
    timestamps = [at(seconds=10 * (i - 300)) for i in range(500)]
    readings = [
        (i, 1, timestamps[i], 50 + deviations_mhz[i] / 1000, 50.0, timestamps[i])
        for i in range(500)
    ]
    data_dir = write_tables(tmp_path, frequency_readings=readings)

    expected = [
        (1, 1, timestamps[0], timestamps[299], 300, 2, 0.0, None),
        (1, 2, timestamps[300], timestamps[419], 120, 0, -60.0, -60.0),
        (1, 3, timestamps[420], timestamps[499], 80, 0, 0.0, 60.0),
    ]
    assert_rows(frequency_level_segments(spark, data_dir), expected, tolerance=3)
    for i, (_, ts, deviation, was_spike) in enumerate(
        collect_sorted_rows(frequency_despike(spark, data_dir))
    ):
        assert (ts, was_spike) == (timestamps[i], i in (100, 296))
        assert deviation == (
            pytest.approx(0, abs=4)
            if was_spike
            else pytest.approx(deviations_mhz[i], abs=1e-6)
        )
