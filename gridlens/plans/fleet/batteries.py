"""Battery event jobs: validation, state of charge and sessionization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from gridlens.functions.battery import CHARGE_KW, DISCHARGE_KW, transfer_hours
from gridlens.functions.numbers import positive_or_null
from gridlens.operators.cleaning import keep_first
from gridlens.operators.ledger import (
    build_ledger,
    check_events,
    closing_charge,
    counted_events,
    event_order,
)
from gridlens.runtime import (
    partition_multiplier,
    output_folder,
    spread,
    repartition_by_size,
)
from gridlens.sources.catalog import load
from gridlens.sources.table import store


def battery_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each battery's stored energy after every valid event, starting at zero and clamped to [0, capacity]."""
    return build_ledger(*load_events_and_vehicles(spark, data_dir)).drop("area_id")


def battery_time_to_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's final charge and the hours to fully charge or discharge it at the standard rates."""
    events, vehicles = load_events_and_vehicles(spark, data_dir)
    last_candidates = build_ledger(events, vehicles, ends="may_be_last").filter(
        "may_be_last"
    )
    valid_vehicles, multiplier = vehicles.filter(
        positive_or_null("capacity_kwh").isNotNull()
    ), partition_multiplier(vehicles)
    last_candidates, valid_vehicles = (
        spread(df, "vehicle_id", finer=multiplier)
        for df in (last_candidates, valid_vehicles)
    )
    final_charges = last_candidates.groupBy("vehicle_id").agg(
        F.max("ts").alias("last_ts"), closing_charge().alias("stored_kwh")
    )
    batteries = valid_vehicles.join(final_charges, "vehicle_id", "left")
    stored = col("stored_kwh")
    capacity = col("capacity_kwh")
    return batteries.fillna({"stored_kwh": 0.0}).select(
        "vehicle_id",
        "last_ts",
        "stored_kwh",
        (stored / capacity).alias("state_of_charge"),
        transfer_hours(capacity - stored, CHARGE_KW).alias("to_full_h"),
        transfer_hours(stored, DISCHARGE_KW).alias("to_empty_h"),
    )


def battery_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events by charge direction and estimate the full-cycle time at each session's mean power."""
    events, vehicles = load_events_and_vehicles(spark, data_dir)
    active_events = events.filter((col("power_kw") != 0) & (col("duration_h") > 0))
    with_direction = counted_events(active_events, vehicles).withColumn(
        "charges", col("power_kw") > 0
    )
    same_direction = col("charges") == col("previous_charges")
    order = event_order(active_events)
    session_cols = ["session_no", "charges", "capacity_kwh", "efficiency"]
    partial_sessions = (
        order.with_run_number(
            with_direction, ["charges"], same_direction, "session_no", keep_parts=True
        )
        .groupBy(*order.parts, *session_cols)
        .agg(
            F.min("ts").alias("start_ts"),
            count("*").alias("n_events"),
            F.sum("duration_h").alias("active_h"),
            F.sum(F.abs("power_kw") * col("duration_h")).alias("energy_kwh"),
        )
    )
    # A session may span chunks. There can be one session per event, so merge the partials with the same parallelism.
    totals = [
        F.sum(name).alias(name) for name in ("n_events", "active_h", "energy_kwh")
    ]
    repartitioned = (
        spread(partial_sessions, "vehicle_id", "session_no", finer=order.finer)
        if order.is_cut
        else partial_sessions
    )
    sessions = repartitioned.groupBy("vehicle_id", *session_cols).agg(
        F.min("start_ts").alias("start_ts"), *totals
    )
    return sessions.select(
        "vehicle_id",
        "session_no",
        when(col("charges"), "charge").otherwise("discharge").alias("direction"),
        "start_ts",
        "n_events",
        "active_h",
        "energy_kwh",
        transfer_hours("capacity_kwh", col("energy_kwh") / col("active_h")).alias(
            "full_cycle_h"
        ),
    )


def battery_event_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and validate events, and return the invalid ones with their rejection reason.

    Writes the tables ``accepted_events`` and ``quarantined_events``.
    """
    folder = output_folder(spark, output_dir)
    events, vehicles = load_events_and_vehicles(spark, data_dir)
    valid_events = check_events(
        repartition_by_size(events, "event_id").distinct(), vehicles
    ).filter("reason IS NULL")
    store(valid_events.select(*events.columns), f"{folder}/accepted_events")
    return quarantine_events(events, vehicles, folder).select(
        "event_id", "vehicle_id", "reason", "n_copies"
    )


def quarantine_events(events: DataFrame, vehicles: DataFrame, folder: str) -> DataFrame:
    """Write the deduplicated invalid events to ``quarantined_events``, with ``reason`` and ``n_copies``."""
    invalid_events = check_events(events, vehicles).filter("reason IS NOT NULL")
    deduplicated = keep_first(
        invalid_events.select(*events.columns, "reason"),
        ["event_id"],
        ["event_id"],
        count="n_copies",
    )
    return store(deduplicated, f"{folder}/quarantined_events")


def load_events_and_vehicles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the ledger's source tables, ``battery_events`` and ``vehicles``."""
    return load(spark, data_dir, "battery_events"), load(spark, data_dir, "vehicles")
