"""Test that incremental loads and merges produce the same tables regardless of batching, reruns or crashes."""

import pytest

from gridlens.plans import fleet, prices, stations
from gridlens.plans.definitions import sql_definitions
from gridlens.plans.fleet.balances import BalanceStore
from gridlens.plans.frequency.incremental import MonthStore
from gridlens.sources.catalog import load
from gridlens.sources.landing import load_landed_files
from gridlens.sources.table import Table
from tests.support import (
    assert_matches_sql,
    at,
    crash_before_commit,
    copy_with_filters,
    collect_sorted_rows,
    read_output_table,
    write_tables,
)

SQL_DEFINITIONS = sql_definitions()


def test_month_load_handles_out_of_order_files_crashes_and_reruns(
    spark, odd_dir, tmp_path
):
    files = load_landed_files(spark, odd_dir, "frequency_raw")
    MonthStore(spark, str(tmp_path)).load(files.filter("file_id >= 5"))
    with crash_before_commit("loaded_files", 1):
        MonthStore(spark, str(tmp_path)).load(files)
    store = MonthStore(spark, str(tmp_path))
    store.load(files)
    versions = store.readings.latest().version, store.loaded.latest().version

    store.load(files)
    assert (store.readings.latest().version, store.loaded.latest().version) == versions
    assert_matches_sql(
        store.summary(), SQL_DEFINITIONS["frequency_incremental_load"], odd_dir
    )


@pytest.mark.parametrize("table", ["journal", "daily_balances"])
def test_daily_balances_recover_after_crash(spark, odd_dir, tmp_path, table):
    with crash_before_commit(table, 1):
        fleet.battery_daily_balance(spark, odd_dir, str(tmp_path), runs=5)
    balances = fleet.battery_daily_balance(spark, odd_dir, str(tmp_path), runs=3)
    assert_matches_sql(balances, SQL_DEFINITIONS["battery_daily_balance"], odd_dir)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (prices.price_upsert, "price_history"),
        (stations.station_upsert, "station_register"),
    ],
)
def test_upsert_recovers_after_crash_and_is_idempotent(
    spark, odd_dir, tmp_path, job, table
):
    with crash_before_commit(table, 1):
        job(spark, odd_dir, str(tmp_path))
    merged = job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(merged, SQL_DEFINITIONS[job.__name__], odd_dir)

    assert_matches_sql(
        job(spark, odd_dir, str(tmp_path)), SQL_DEFINITIONS[job.__name__], odd_dir
    )
    target_table = Table(spark, str(tmp_path / table))
    assert target_table.read_appended(
        [commit.version for commit in target_table.commits()[-2:]]
    ).isEmpty()


@pytest.mark.parametrize(
    ("job", "earlier"),
    [
        (fleet.battery_daily_balance, {"battery_events": "event_id % 3 > 0"}),
        (
            prices.price_upsert,
            {"spot_prices": "quote_id % 2 = 0", "landing_files": "file_id % 2 = 0"},
        ),
        (
            stations.station_upsert,
            {"stations": "station_id % 2 = 0", "landing_files": "file_id % 2 = 0"},
        ),
    ],
)
def test_incremental_load_matches_full_load(spark, odd_dir, tmp_path, job, earlier):
    job(
        spark,
        copy_with_filters(odd_dir, tmp_path / "earlier", **earlier),
        str(tmp_path),
    )
    assert_matches_sql(
        job(spark, odd_dir, str(tmp_path)), SQL_DEFINITIONS[job.__name__], odd_dir
    )


def test_loads_new_event_received_exactly_at_watermark(spark, tmp_path):
    events = [(n, 1, at(minutes=n), 10.0, 1.0, at(hours=1)) for n in range(3)]
    for n in (2, 3):
        tables = {
            "battery_events": events[:n],
            "vehicles": [(1, 1, 60.0, 400.0, 0.5, False, False, None)],
        }
        balances = fleet.battery_daily_balance(
            spark, write_tables(tmp_path / str(n), **tables), str(tmp_path)
        )
    assert collect_sorted_rows(balances.select("n_events", "closing_kwh")) == [
        (3, 30.0)
    ]


def test_balances_reflect_vehicle_inserts_updates_and_deletes(spark, tmp_path):
    def compute_closing_balances(name, days, capacities):
        events = [
            (10 * day + n, n, at(days=day), 10.0, 1.0, at(days=day))
            for day in range(days)
            for n in range(5)
        ]
        vehicles = [
            (n, 1, capacity, 400.0, 0.5, False, False, None)
            for n, capacity in capacities.items()
        ]
        data_dir = write_tables(
            tmp_path / name, battery_events=events, vehicles=vehicles
        )
        balances = fleet.battery_daily_balance(spark, data_dir, str(tmp_path), runs=1)
        assert_matches_sql(balances, SQL_DEFINITIONS["battery_daily_balance"], data_dir)
        return collect_sorted_rows(balances.select("vehicle_id", "closing_kwh"))

    assert compute_closing_balances("first", 1, {1: 60.0, 2: 60.0, 3: 60.0}) == [
        (1, 10.0),
        (2, 10.0),
        (3, 10.0),
    ]
    assert compute_closing_balances("second", 2, {0: 60.0, 1: 8.0, 3: None}) == [
        (0, 10.0),
        (0, 20.0),
        (1, 8.0),
        (1, 8.0),
    ]
    assert compute_closing_balances("no new events", 2, {0: 60.0, 3: 15.0}) == [
        (0, 10.0),
        (0, 20.0),
        (3, 10.0),
        (3, 15.0),
    ]
    table = Table(spark, str(tmp_path / "daily_balances"))
    assert {
        row.vehicle_id
        for row in table.read_appended([table.latest().version]).collect()
    } == {1, 3}


def test_incremental_load_does_not_reread_finalized_data(spark, tmp_path, monkeypatch):
    events = [(n, 1, at(days=n), 10.0, 1.0, at(days=n)) for n in range(5)]
    edge_cases = [
        events[2],
        events[4],
        (5, None, at(days=3), 1.0, 1.0, at(days=3)),
        (6, 1, None, 1.0, 1.0, at(days=3)),
    ]
    edge_cases += [
        (7, 1, at(days=1), 1.0, 1.0, None),
        (8, 2, at(days=4), 1.0, 1.0, at(days=4)),
    ]
    vehicles = [(1, 1, 60.0, 400.0, 0.5, False, False, None)]
    data_dir = write_tables(
        tmp_path / "in", battery_events=events + edge_cases, vehicles=vehicles
    )
    looked_up_ids = []
    reread_files = []
    original_unknown = BalanceStore._unknown
    original_upsert = Table.upsert

    def spy_unknown(store, rows):
        looked_up_ids.extend(row.event_id for row in rows.collect())
        return original_unknown(store, rows)

    def spy_upsert(table, rows, *args, **kwargs):
        reread_files.extend(
            path for path in rows.inputFiles() if "/daily_balances/" in path
        )
        return original_upsert(table, rows, *args, **kwargs)

    monkeypatch.setattr(BalanceStore, "_unknown", spy_unknown)
    monkeypatch.setattr(Table, "upsert", spy_upsert)
    balances = fleet.battery_daily_balance(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(balances.select("n_events", "closing_kwh")) == [
        (1, 10.0 * n) for n in range(1, 6)
    ]
    assert (sorted(looked_up_ids), reread_files) == ([3, 4, 4, 5, 8], [])


def test_stations_without_id_are_quarantined(spark, odd_dir, tmp_path):
    stations.station_upsert(spark, odd_dir, str(tmp_path))
    missing_id_sql = f"SELECT *, 'no_id' AS reason FROM ({SQL_DEFINITIONS['station_dump_read']}) WHERE station_id IS NULL"
    assert (
        assert_matches_sql(
            read_output_table(spark, tmp_path, "quarantined_entries"),
            missing_id_sql,
            odd_dir,
        )
        > 0
    )


def test_imbalance_and_validation_jobs_quarantine_same_events(
    spark, odd_dir, tmp_path, limit_tasks
):
    limit_tasks(32)
    jobs = ("fleet_imbalance", "battery_event_validation")
    for name in jobs:
        getattr(fleet, name)(spark, odd_dir, str(tmp_path / name))
    imbalance_rejects, validation_rejects = (
        read_output_table(spark, tmp_path / name, "quarantined_events") for name in jobs
    )
    assert (
        imbalance_rejects.schema == validation_rejects.schema
        and validation_rejects.select("reason").distinct().count() == 5
    )
    assert (
        imbalance_rejects.count() == validation_rejects.count()
        and imbalance_rejects.exceptAll(validation_rejects).isEmpty()
    )


def test_each_event_is_accepted_or_quarantined_exactly_once_after_rerun(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        fleet.battery_event_validation(spark, odd_dir, str(tmp_path))
    accepted, quarantined = (
        read_output_table(spark, tmp_path, name).select("event_id")
        for name in ("accepted_events", "quarantined_events")
    )
    assert collect_sorted_rows(accepted.union(quarantined)) == collect_sorted_rows(
        load(spark, odd_dir, "battery_events").select("event_id").distinct()
    )


def test_rejected_price_lines_include_file_id_and_line_number(spark, odd_dir, tmp_path):
    prices.price_ingest_files(spark, odd_dir, str(tmp_path))
    assert collect_sorted_rows(
        read_output_table(spark, tmp_path, "rejected_price_lines").drop("reason")
    ) == [
        (18, 1, "#####;1"),
        (18, 3, "2022-08-31T00:30:00Z;1"),
        (19, 2, "2022-02-30T02:00:00+01:00;1"),
    ]
