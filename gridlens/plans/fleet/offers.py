"""Battery flexibility jobs: hourly grid reserve and price-optimized charge scheduling."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from gridlens.functions.battery import (
    CHARGE_KW,
    DISCHARGE_KW,
    max_power_w,
    transfer_hours,
)
from gridlens.functions.clock import HOUR, floor_time, to_micros, micros_between
from gridlens.functions.numbers import positive_or_null
from gridlens.operators.accuracy import ACTUAL_COL, PREDICTED_COL, join_actuals
from gridlens.operators.features import is_training_row
from gridlens.operators.grid import regular_grid
from gridlens.operators.joins import join_skewed
from gridlens.operators.ledger import counted_events, event_order, post_events
from gridlens.operators.ordered import SeriesOrder
from gridlens.plans.fleet.batteries import load_events_and_vehicles
from gridlens.plans.prices.series import (
    CUTOFF,
    PRICE_STEP,
    SHORT_HORIZON,
    load_current_prices,
)
from gridlens.runtime import materialize, output_folder
from gridlens.sources.catalog import AREA, load, usable_forecasts
from gridlens.sources.table import store

SLOT_KWH = CHARGE_KW * (PRICE_STEP / HOUR)


def fleet_reserve_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the energy each fleet could absorb or deliver per hour, given its charge at the start of the hour.

    A battery's reserve is one hour at the lower of the standard rate and its rating, capped by its headroom or charge.
    Uses a cumulative sum of per-event reserve deltas to avoid generating a row per vehicle and hour.
    """
    events, vehicles = load_events_and_vehicles(spark, data_dir)
    fleet_vehicles = vehicles.filter(
        col("area_id").isNotNull() & positive_or_null("capacity_kwh").isNotNull()
    )
    fleet_vehicles = fleet_vehicles.withColumn("rating_kw", max_power_w() / 1000)
    ledger = post_events(
        counted_events(events, fleet_vehicles),
        event_order(events),
        also=["capacity_kwh", "rating_kw"],
    )

    initial_reserve, reserve_before, reserve_after = (
        _reserve_columns(expr(charge))
        for charge in ("0D", "stored_kwh - applied_kwh", "stored_kwh")
    )
    deltas = ledger.groupBy("area_id", floor_time("ts", HOUR).alias("ts")).agg(
        *[
            F.sum(reserve_after[name] - reserve_before[name]).alias(name)
            for name in initial_reserve
        ]
    )
    hourly = regular_grid(materialize(deltas), AREA, HOUR)
    for name in initial_reserve:
        hourly = (
            SeriesOrder(AREA, ["ts"])
            .with_sum_before(hourly, col(name), f"gained_{name}")
            .drop(name)
        )
    fleets = fleet_vehicles.groupBy("area_id").agg(
        count("*").alias("n_vehicles"),
        *[F.sum(reserve).alias(name) for name, reserve in initial_reserve.items()],
    )
    reserves = [
        greatest(col(name) + col(f"gained_{name}"), lit(0.0)).alias(name)
        for name in initial_reserve
    ]
    return hourly.join(fleets, "area_id").select(
        "area_id", col("ts").alias("tick_ts"), "n_vehicles", *reserves
    )


def vehicle_charge_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = SHORT_HORIZON,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Schedule each battery's full charge in each model's cheapest forecast 15-minute slots, and compute the cost.

    The actual cost uses the spot price, falling back to the forecast, and is compared with the cost of
    charging immediately. Writes the table ``charge_schedule``, with the energy for each slot.
    """
    ranked_slots = _ranked_slots(spark, data_dir, horizon, cutoff)
    required_kwh = (
        transfer_hours(positive_or_null("capacity_kwh"), CHARGE_KW) * CHARGE_KW
    )
    batteries = load(spark, data_dir, "vehicles").filter(
        col("area_id").isNotNull() & required_kwh.isNotNull()
    )
    n_slots = greatest(ceil(least(required_kwh / SLOT_KWH, lit(horizon))), lit(1)).cast(
        "int"
    )
    demands = batteries.select(
        "vehicle_id",
        "area_id",
        required_kwh.alias("wanted_kwh"),
        n_slots.alias("n_draws"),
    )
    # Join each model's slots as a single array, bounded by the horizon, so rows are exploded only after the join.
    joined = join_skewed(
        demands, ranked_slots, AREA, salt="vehicle_id", may_broadcast=False
    )
    charge_slots = joined.select(
        *demands.columns, "model_name", inline(F.slice("slots", 1, col("n_draws")))
    )
    energy = least(
        col("wanted_kwh") - (col("turn") - 1) * SLOT_KWH, lit(SLOT_KWH)
    ).alias("energy_kwh")
    planned = charge_slots.select(
        "vehicle_id",
        "area_id",
        "turn",
        energy,
        "model_name",
        "ts",
        PREDICTED_COL,
        ACTUAL_COL,
        "at_once_eur_mwh",
    )
    schedule = store(planned, f"{output_folder(spark, output_dir)}/charge_schedule")

    cost_to_price_col = {
        "planned_cost_eur": PREDICTED_COL,
        "actual_cost_eur": ACTUAL_COL,
        "at_once_cost_eur": "at_once_eur_mwh",
    }
    return schedule.groupBy("vehicle_id", "model_name").agg(
        F.sum("energy_kwh").alias("drawn_kwh"),
        *[
            F.sum(col("energy_kwh") * col(price_col) / 1000).alias(name)
            for name, price_col in cost_to_price_col.items()
        ],
    )


def _reserve_columns(charge: Column) -> dict[str, Column]:
    """Build the reserve expressions for a given charge. A missing rating is ignored, since ``least`` skips nulls."""
    return {
        "absorb_kwh": least(lit(CHARGE_KW), "rating_kw", col("capacity_kwh") - charge),
        "deliver_kwh": least(lit(DISCHARGE_KW), "rating_kw", charge),
    }


def _ranked_slots(
    spark: SparkSession, data_dir: str, horizon: int, cutoff: datetime
) -> DataFrame:
    """Return a ``slots`` array per model and area, sorted by forecast price.

    The entry with ``turn`` n holds the nth cheapest slot, plus the price of the nth slot in time order.
    """
    is_aligned = micros_between(lit(cutoff), "ts") % to_micros(PRICE_STEP) == 0
    is_horizon_slot = (
        ~is_training_row(cutoff)
        & is_training_row(cutoff + horizon * PRICE_STEP)
        & is_aligned
    )
    forecasts = usable_forecasts(load(spark, data_dir, "price_forecasts")).filter(
        is_horizon_slot
    )
    with_actuals = join_actuals(
        forecasts, load_current_prices(spark, data_dir).filter(is_horizon_slot), "left"
    )
    with_actuals = with_actuals.withColumn(
        ACTUAL_COL, coalesce(ACTUAL_COL, PREDICTED_COL)
    )

    slot_arrays = with_actuals.groupBy("model_name", "area_id").agg(
        sort_array(collect_list(struct(PREDICTED_COL, "ts", ACTUAL_COL))).alias(
            "by_price"
        ),
        sort_array(collect_list(struct("ts", ACTUAL_COL)))[ACTUAL_COL].alias(
            "at_once_eur_mwh"
        ),
    )
    ranks = sequence(lit(1), size("by_price")).alias("turn")
    fields_by_price = [
        col("by_price")[name].alias(name) for name in ("ts", PREDICTED_COL, ACTUAL_COL)
    ]
    return slot_arrays.select(
        "model_name",
        "area_id",
        arrays_zip(ranks, *fields_by_price, "at_once_eur_mwh").alias("slots"),
    )
