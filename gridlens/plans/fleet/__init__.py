"""Vehicle fleet jobs: battery ratings, stored energy and grid impact."""

from gridlens.plans.fleet.balances import battery_daily_balance
from gridlens.plans.fleet.batteries import (
    battery_event_validation,
    battery_ledger,
    battery_sessions,
    battery_time_to_full,
)
from gridlens.plans.fleet.grid import (
    battery_event_frequency,
    fleet_energy_cost,
    fleet_energy_hourly,
    fleet_imbalance,
)
from gridlens.plans.fleet.offers import fleet_reserve_hourly, vehicle_charge_plan
from gridlens.plans.fleet.ratings import (
    fleet_rated_capacity,
    vehicle_charge_times,
    vehicle_ratings,
)

__all__ = [
    "battery_daily_balance",
    "battery_event_frequency",
    "battery_event_validation",
    "battery_ledger",
    "battery_sessions",
    "battery_time_to_full",
    "fleet_energy_cost",
    "fleet_energy_hourly",
    "fleet_imbalance",
    "fleet_rated_capacity",
    "fleet_reserve_hourly",
    "vehicle_charge_plan",
    "vehicle_charge_times",
    "vehicle_ratings",
]
