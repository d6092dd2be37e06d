"""Test driver and per-task memory usage on large tables."""

import pytest

from gridlens import runtime
from gridlens.operators import joins
from gridlens.plans.definitions import sql_definitions
from gridlens.plans.fleet.batteries import load_events_and_vehicles, quarantine_events
from gridlens.plans.registry import JOBS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    logged_events,
    get_max_groups_per_task,
    get_peak_task_memory,
    collect_sorted_rows,
    shuffle_reads,
    read_output_table,
    write_tables,
)

NUM_VEHICLES = 500
NUM_ROWS = 12_000


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory):
    """Write single-file input tables with duplicate rows and skew: one vehicle has a third of the events."""
    times = [at(seconds=10 * n) for n in range(NUM_ROWS)]
    events = [
        (n, n % (NUM_VEHICLES + 9) if n % 3 else 1, ts, n % 7 - 3.0, 1.0, ts)
        for n, ts in enumerate(times)
    ]
    readings = [(n, 1, ts, 50 + n % 9 / 100, 50.0, ts) for n, ts in enumerate(times)]
    return write_tables(
        tmp_path_factory.mktemp("fleet"),
        vehicles=[
            (n, 1, 60.0, 400.0, 0.5, False, False, None) for n in range(NUM_VEHICLES)
        ],
        battery_events=events + events[::50],
        frequency_readings=readings + readings[::50],
    )


@pytest.mark.parametrize(
    "name",
    [
        "battery_event_frequency",
        "fleet_reserve_hourly",
        "battery_event_validation",
        "battery_daily_balance",
        "battery_ledger",
        "battery_sessions",
        "battery_time_to_full",
        "fleet_energy_cost",
        "fleet_energy_hourly",
        "fleet_imbalance",
        "frequency_dedup_first",
    ],
)
def test_deduplication_does_not_aggregate_whole_file_in_one_task(
    spark, fleet_dir, tmp_path, limit_tasks, request, name
):
    if name == "battery_sessions":
        # There are nearly as many sessions as events, and a shuffle this small would be coalesced into one task.
        request.getfixturevalue("small_pieces")
    limit_tasks(256)
    with logged_events(spark, tmp_path) as events:
        assert assert_matches_sql(
            JOBS[name](spark, fleet_dir), sql_definitions()[name], fleet_dir
        )
    assert 0 < get_max_groups_per_task(events) < 0.3 * NUM_ROWS


@pytest.fixture
def outgrown_session(spark, limit_tasks, monkeypatch):
    """Configure too few shuffle partitions for the events and a broadcast limit below the vehicles table size."""
    original_partitions = runtime.shuffle_partitions(spark)
    limit_tasks(256)
    monkeypatch.setattr(runtime, "GROUPING_FACTOR", 2)
    monkeypatch.setattr(joins, "_BROADCAST_TASKS", 1)
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.mark.usefixtures("outgrown_session")
@pytest.mark.parametrize(
    "name",
    [
        "fleet_reserve_hourly",
        "battery_daily_balance",
        "battery_ledger",
        "battery_sessions",
        "battery_time_to_full",
        "fleet_energy_cost",
        "fleet_energy_hourly",
        "frequency_dedup_first",
    ],
)
def test_sort_parallelism_depends_on_row_count_not_session_config(
    spark, fleet_dir, tmp_path, name
):
    with shuffle_reads(spark, tmp_path, "Total Records Read") as stages:
        assert assert_matches_sql(
            JOBS[name](spark, fleet_dir), sql_definitions()[name], fleet_dir
        )
    large_stages = {
        stage: counts
        for stage, counts in stages.items()
        if sum(counts) >= 0.3 * NUM_ROWS
    }
    assert (
        large_stages
        and {
            stage: counts
            for stage, counts in large_stages.items()
            if max(counts) >= 0.2 * NUM_ROWS
        }
        == {}
    )


LEDGER_JOBS = [
    "battery_ledger",
    "battery_time_to_full",
    "fleet_energy_cost",
    "fleet_energy_hourly",
]


@pytest.fixture
def bulky_register(spark, outgrown_session, monkeypatch):
    """Simulate a vehicles table with few rows whose file size exceeds Spark's auto-broadcast threshold."""
    monkeypatch.setattr(joins, "_BROADCAST_TASKS", NUM_VEHICLES)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.usefixtures("bulky_register")
@pytest.mark.parametrize("name", LEDGER_JOBS)
def test_join_with_small_vehicles_table_avoids_oversized_shuffle_partitions(
    spark, fleet_dir, tmp_path, name
):
    with shuffle_reads(spark, tmp_path, "Total Records Read") as stages:
        assert assert_matches_sql(
            JOBS[name](spark, fleet_dir), sql_definitions()[name], fleet_dir
        )
    assert 0 < max(map(max, stages.values())) < 0.2 * NUM_ROWS


@pytest.mark.parametrize("name", LEDGER_JOBS)
def test_peak_task_memory_does_not_grow_with_vehicle_history(
    spark, tmp_path, limit_tasks, name
):
    limit_tasks(64)
    peaks = []
    for n_events in (500, 5000):
        run_dir = tmp_path / str(n_events)
        data_dir = write_tables(
            run_dir,
            vehicles=[(1, 1, 60.0, 400.0, 0.5, False, False, None)],
            battery_events=[
                (n, 1, at(seconds=n), n % 7 - 3.0, 1.0, at()) for n in range(n_events)
            ],
            spot_prices=[(n, 1, at(minutes=15 * n), 10.0 * n) for n in range(4)],
        )
        with logged_events(spark, run_dir) as events:
            assert assert_matches_sql(
                JOBS[name](spark, data_dir), sql_definitions()[name], data_dir
            )
        peaks.append(get_peak_task_memory(events))
    assert 0 < peaks[1] < 1.1 * peaks[0]


@pytest.fixture(scope="module")
def lone_vehicles_dir(tmp_path_factory):
    """Write input tables with one vehicle per fleet and two events per vehicle, in different hours."""
    n_vehicles = NUM_ROWS // 2
    return write_tables(
        tmp_path_factory.mktemp("lone_vehicles"),
        vehicles=[
            (n, n, 60.0, 400.0, 0.5, False, False, None) for n in range(n_vehicles)
        ],
        battery_events=[
            (n, n % n_vehicles, at(seconds=n), n % 7 - 2.0, 1.0, at())
            for n in range(NUM_ROWS)
        ],
        spot_prices=[(n, n, at(), float(n)) for n in range(100)],
    )


@pytest.mark.usefixtures("outgrown_session")
@pytest.mark.parametrize(
    "name", ["battery_time_to_full", "fleet_energy_cost", "fleet_energy_hourly"]
)
def test_aggregation_parallelism_scales_with_vehicle_and_fleet_count(
    spark, lone_vehicles_dir, tmp_path, name
):
    with shuffle_reads(spark, tmp_path, "Total Records Read") as stages:
        assert assert_matches_sql(
            JOBS[name](spark, lone_vehicles_dir),
            sql_definitions()[name],
            lone_vehicles_dir,
        )
    assert 0 < max(map(max, stages.values())) < 0.2 * NUM_ROWS


@pytest.mark.usefixtures("outgrown_session")
def test_imbalance_quarantines_all_invalid_events_with_scaled_partitions(
    spark, odd_dir, tmp_path, limit_tasks
):
    limit_tasks(32)
    events, vehicles = load_events_and_vehicles(spark, odd_dir)
    assert runtime.partition_multiplier(events) > 1
    imbalance = JOBS["fleet_imbalance"](spark, odd_dir, str(tmp_path))
    assert assert_matches_sql(imbalance, sql_definitions()["fleet_imbalance"], odd_dir)
    expected = collect_sorted_rows(
        quarantine_events(events, vehicles, str(tmp_path / "expected"))
    )
    assert expected
    assert_rows(read_output_table(spark, tmp_path, "quarantined_events"), expected)
