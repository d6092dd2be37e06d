"""Test vehicle charging schedules against hand-calculated results."""

from gridlens.plans import fleet
from gridlens.plans.prices.series import CUTOFF, PRICE_STEP
from tests.support import (
    assert_rows,
    get_max_broadcast_rows,
    logged_events,
    read_output_table,
    write_tables,
)


def test_charge_plan_uses_cheapest_slots_until_battery_full_or_slots_exhausted(
    spark, tmp_path
):
    predicted_prices = {
        0: -99.0,
        1: 40.0,
        2: -10.0,
        2.5: -99.0,
        3: 20.0,
        4: 20.0,
        292: -99.0,
    }
    data_dir = write_tables(
        tmp_path / "in",
        vehicles=[
            (n, 1, kwh, None, None, None, None, efficiency)
            for n, kwh, efficiency in [(1, 3.0, None), (2, 1e300, 1e-30)]
        ],
        price_forecasts=[
            (n, "desk", 1, CUTOFF + k * PRICE_STEP, predicted_prices[k])
            for n, k in enumerate(predicted_prices)
        ],
        spot_prices=[(1, 1, CUTOFF + 2 * PRICE_STEP, 100.0)],
    )
    plans = fleet.vehicle_charge_plan(spark, data_dir, str(tmp_path))
    assert_rows(
        plans,
        [(1, "desk", 3.75, 0.0, 0.275, 0.225), (2, "desk", 10.0, 0.175, 0.45, 0.45)],
    )
    schedule = (
        read_output_table(spark, tmp_path, "charge_schedule")
        .filter("vehicle_id = 1")
        .select("ts", "energy_kwh")
    )
    assert_rows(
        schedule, [(CUTOFF + 2 * PRICE_STEP, 2.5), (CUTOFF + 3 * PRICE_STEP, 1.25)]
    )


def test_charge_plan_does_not_broadcast_vehicles_or_schedules(spark, tmp_path):
    slots = [
        (area, CUTOFF + k * PRICE_STEP, float(k))
        for area in range(40)
        for k in range(1, 292)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        vehicles=[(n, n % 40, 80.0, None, None, None, None, None) for n in range(200)],
        price_forecasts=[(n, "desk", *slot) for n, slot in enumerate(slots)],
    )
    with logged_events(spark, tmp_path) as events:
        plans = fleet.vehicle_charge_plan(spark, data_dir)
        assert_rows(plans, [(n, "desk", 100.0, 2.05, 2.05, 2.05) for n in range(200)])
    assert get_max_broadcast_rows(events) < 200
