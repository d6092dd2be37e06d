"""Tests for streaming jobs: restarts, varying batch boundaries, late data and output timing."""

import pytest

from gridlens.plans.definitions import sql_definitions
from gridlens.plans.registry import JOBS
from gridlens.sources.catalog import SCHEMAS
from gridlens.streaming.fleet import FleetMonitor
from gridlens.streaming.frequency import CleanReadings, OutageAlerts
from gridlens.streaming.market import DailyForecastErrors
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    crash_before_commit,
    copy_with_filters,
    make_dataframe,
    collect_sorted_rows,
    read_output_table,
    write_tables,
)


def run_micro_batch(job, batch_id, *feed_rows):
    """Run one micro-batch, given a list of rows for each of the job's feeds."""
    feed_dfs = [
        make_dataframe(job.spark, rows, SCHEMAS[name])
        for name, rows in zip(job.feeds, feed_rows, strict=True)
    ]
    job.write_batch(job.prepare(*feed_dfs), batch_id)


def make_reading(reading_id, ts, received_at, area=1, hz=50.0):
    return (reading_id, area, ts, hz, 50.0, received_at)


def test_completed_replay_can_be_rerun_with_different_batches_and_closed(
    spark, odd_dir, tmp_path
):
    expected_sql = sql_definitions()["frequency_clean_stream"]
    for options in ({}, {"batches": 2}, {"close": True}, {"close": True}):
        assert_matches_sql(
            JOBS["frequency_clean_stream"](spark, odd_dir, str(tmp_path), **options),
            expected_sql,
            odd_dir,
        )
        assert read_output_table(spark, tmp_path, "provisional").isEmpty() == (
            "close" in options
        )


@pytest.mark.parametrize(
    ("name", "feeds"),
    [
        ("frequency_feed_health_stream", {"frequency_readings": "reading_id"}),
        ("frequency_window_stream", {"frequency_readings": "reading_id"}),
    ],
)
def test_stream_processes_rows_added_since_last_run(
    spark, odd_dir, tmp_path, name, feeds
):
    median_sql = "(SELECT quantile_disc((received_at, {number}), 0.5) FROM {feed})"
    first_half_filters = {
        feed: f"(received_at, {id_col}) <= "
        + median_sql.format(number=id_col, feed=feed)
        for feed, id_col in feeds.items()
    }
    JOBS[name](
        spark,
        copy_with_filters(odd_dir, tmp_path / "earlier", **first_half_filters),
        str(tmp_path),
        batches=1,
    )
    assert_matches_sql(
        JOBS[name](spark, odd_dir, str(tmp_path), batches=1),
        sql_definitions()[name],
        odd_dir,
    )


def test_includes_reading_with_same_received_at_as_last_processed_reading(
    spark, tmp_path
):
    readings = [make_reading(n, at(seconds=n), at(minutes=1)) for n in range(3)]
    for n in (0, 2, 3):
        data_dir = write_tables(tmp_path / str(n), frequency_readings=readings[:n])
        assert (
            JOBS["frequency_clean_stream"](spark, data_dir, str(tmp_path)).count() == n
        )


def test_emits_reading_once_no_on_time_duplicate_can_replace_it(spark, tmp_path):
    job = CleanReadings(spark, str(tmp_path))
    run_micro_batch(
        job,
        0,
        [make_reading(5, at(), at()), make_reading(6, at(days=9), at(hours=2), area=2)],
    )
    assert collect_sorted_rows(job.result()) == []

    run_micro_batch(
        job,
        1,
        [
            make_reading(4, at(), at(hours=2), hz=50.1),
            make_reading(3, at(), at(hours=2, seconds=1)),
        ],
    )
    assert collect_sorted_rows(job.result()) == [(1, at(), 4, 100.0)]

    run_micro_batch(job, 2, [make_reading(2, at(), at(seconds=5))])
    assert collect_sorted_rows(job.set_aside().select("reading_id", "verdict")) == [
        (2, "out_of_order"),
        (3, "late"),
    ]
    assert job.n_late() == 1

    job.close()
    assert collect_sorted_rows(job.result()) == [
        (1, at(), 4, 100.0),
        (2, at(days=9), 6, 0.0),
    ]
    with pytest.raises(RuntimeError, match="closed"):
        run_micro_batch(job, 3, [make_reading(7, at(days=10), at(days=10))])


def test_on_time_out_of_order_reading_prevents_false_alert(spark, tmp_path):
    job = OutageAlerts(spark, str(tmp_path))
    run_micro_batch(
        job,
        0,
        [
            make_reading(1, at(), at()),
            make_reading(2, at(seconds=100), at(seconds=100)),
        ],
    )
    run_micro_batch(
        job,
        1,
        [
            make_reading(3, at(seconds=50), at(hours=1)),
            make_reading(4, at(hours=3), at(hours=3)),
        ],
    )
    run_micro_batch(job, 2, [make_reading(5, at(hours=6), at(hours=6), area=2)])
    assert collect_sorted_rows(job.result()) == [
        (1, at(seconds=100), at(hours=3), 10_700.0)
    ]


def test_hourly_window_closes_only_after_both_feed_watermarks_pass(spark, tmp_path):
    job = FleetMonitor(spark, str(tmp_path))
    snapshots = [
        (1, 1, 1, at(minutes=5), 20.0, at(minutes=5)),
        (2, 1, 1, at(hours=9), 30.0, at(hours=9)),
    ]
    run_micro_batch(job, 0, snapshots, [make_reading(1, at(), at(), hz=50.1)])
    assert collect_sorted_rows(job.result()) == []

    run_micro_batch(
        job,
        1,
        [],
        [
            make_reading(2, at(minutes=59), at(hours=2), hz=50.3),
            make_reading(3, at(hours=3), at(hours=3)),
        ],
    )
    assert_rows(job.result(), [(1, at(), 1, 20.0, 0.2, 19.8, 10)])


def test_inactive_feed_blocks_watermark_only_until_idle_timeout(spark, tmp_path):
    job = FleetMonitor(spark, str(tmp_path))
    run_micro_batch(
        job,
        0,
        [(hour, 1, 1, at(hours=hour), 20.0, at(hours=hour)) for hour in range(72)],
        [],
    )
    assert [row[1] for row in collect_sorted_rows(job.result())] == [
        at(hours=hour) for hour in range(71 - 12 - 2)
    ]

    run_micro_batch(
        job,
        1,
        [],
        [
            make_reading(1, at(), at()),
            make_reading(2, at(hours=68), at(hours=68), hz=50.5),
        ],
    )
    run_micro_batch(job, 2, [], [make_reading(3, at(hours=71), at(hours=71))])
    assert (
        collect_sorted_rows(job.result())[-1]
        == (1, at(hours=68), 1, 20.0, 0.5, 19.5, 10)
        and job.result().count() == 69
    )
    assert collect_sorted_rows(job.set_aside().select("reading_id", "verdict")) == [
        (1, "out_of_order")
    ]


def test_arrivals_stores_only_pending_or_rejected_rows_after_batch_retry(
    spark, tmp_path
):
    readings = [
        make_reading(hour, at(hours=hour), at(hours=hour)) for hour in range(10)
    ] + [make_reading(99, at(), at(hours=9))]
    with crash_before_commit("clean_readings", 0):
        run_micro_batch(CleanReadings(spark, str(tmp_path)), 0, readings)
    job = CleanReadings(spark, str(tmp_path))
    run_micro_batch(job, 0, readings)
    assert collect_sorted_rows(job.result().select("reading_id")) == [
        (hour,) for hour in range(7)
    ]
    assert collect_sorted_rows(job.arrivals.read().select("reading_id")) == [
        (7,),
        (8,),
        (9,),
        (99,),
    ]


def test_retracted_price_removes_daily_forecast_error(spark, tmp_path):
    job = DailyForecastErrors(spark, str(tmp_path))
    run_micro_batch(job, 0, [(1, "desk", 1, at(), 12.0)], [(2, 1, at(), 10.0)])
    assert collect_sorted_rows(job.result()) == [("desk", 1, at().date(), 1, 2.0, 2.0)]
    run_micro_batch(job, 1, [], [(3, 1, at(), None)])
    run_micro_batch(job, 2, [], [(1, 1, at(), 11.0)])
    assert collect_sorted_rows(job.result()) == []
