"""Tests for stateful streaming jobs (timers and joins), restarted from their checkpoints for each input batch."""

import math

import pytest
from pyarrow import parquet
from gridlens.sources.catalog import SCHEMAS, load_stream
from gridlens.streaming.silence import SilenceAlerts
from tests.support import make_arrow_table, at, collect_sorted_rows

VEHICLE_ROWS = [
    (vehicle_id, area_id, None, None, None, None, None, None)
    for vehicle_id, area_id in [(1, 1), (2, 1), (3, 2)]
]


def append_and_run_job(job, input_dir, *feed_rows):
    """Append a Parquet file to each feed, process all available data, and return the number of state store rows."""
    for name, rows in zip(job.feeds, feed_rows, strict=True):
        (input_dir / name).mkdir(exist_ok=True)
        file_index = len(list((input_dir / name).iterdir()))
        parquet.write_table(
            make_arrow_table(rows, SCHEMAS[name]),
            input_dir / name / f"{file_index}.parquet",
        )
    query = job.start(
        *[load_stream(job.spark, str(input_dir / name), name) for name in job.feeds],
        availableNow=True,
    )
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def make_snapshot(snapshot_id, vehicle_id, ts, received_at=None, gauge=5.0):
    return (snapshot_id, vehicle_id, 10 * snapshot_id, ts, gauge, received_at or ts)


def make_reading(reading_id, ts, hz, received_at=None, area=1):
    return (reading_id, area, ts, hz, 50.0, received_at or ts)


def make_event(event_id, vehicle_id, ts, power, received_at=None):
    return (event_id, vehicle_id, ts, power, 0.5, received_at or ts)


def test_silent_vehicle_alerts_once_on_timeout_across_restarts(spark, tmp_path):
    def restart_and_process(*snapshots):
        job = SilenceAlerts(spark, str(tmp_path / "job"))
        n_state_rows = append_and_run_job(job, tmp_path, snapshots)
        return collect_sorted_rows(job.result()), n_state_rows

    initial_snapshots = [
        make_snapshot(2, 1, at(), gauge=math.nan),
        make_snapshot(1, 1, at()),
        make_snapshot(3, 2, at()),
    ]
    late_snapshot = make_snapshot(4, 1, at(hours=1), received_at=at(days=1))
    assert restart_and_process(
        *initial_snapshots,
        late_snapshot,
        make_snapshot(5, 3, at(days=9), received_at=at(hours=5)),
    ) == ([], 3)

    boundary_snapshot = make_snapshot(6, 2, at(hours=3), received_at=at(hours=5))
    alert = (1, at(), at(hours=3), 20, None)
    assert restart_and_process(
        boundary_snapshot, make_snapshot(7, 3, at(hours=5, microseconds=1))
    ) == ([alert], 2)

    alerts = [alert, (2, at(hours=3), at(hours=6), 60, 5.0)]
    assert restart_and_process(
        *initial_snapshots, make_snapshot(8, 1, at(hours=9))
    ) == (alerts, 2)


def test_stateful_operator_input_has_minimal_columns_and_no_timestamp(spark, tmp_path):
    snapshots_df = load_stream(spark, str(tmp_path), "battery_snapshots")
    analyzed_plan = (
        SilenceAlerts(spark, str(tmp_path / "job"))
        .prepare(snapshots_df)
        ._jdf.queryExecution()
        .analyzed()
    )
    input_fields = analyzed_plan.child().schema().fields()
    assert [field.dataType().typeName() for field in input_fields] == [
        "long",
        "long",
        "struct",
    ]


def test_drops_snapshot_with_received_at_behind_watermark(spark, tmp_path):
    job = SilenceAlerts(spark, str(tmp_path / "job"))
    assert append_and_run_job(job, tmp_path, [make_snapshot(1, 1, at(hours=2))]) == 1
    assert (
        append_and_run_job(
            job,
            tmp_path,
            [make_snapshot(2, 2, at()), make_snapshot(3, 3, at(milliseconds=1))],
        )
        == 2
    )
