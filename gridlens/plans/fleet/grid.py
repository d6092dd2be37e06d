"""Fleet metrics by grid area: stored energy, frequency, imbalance and cost."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from gridlens.functions.battery import imbalance_columns
from gridlens.functions.clock import HOUR, QUARTER_HOUR, floor_time, utc_date
from gridlens.operators.asof import asof_join, latest_per_tick
from gridlens.operators.ledger import (
    build_ledger,
    distinct_events,
    energy_flows,
    fleet_ticks,
    ticks_and_rejects,
    with_quiet_ticks,
    with_vehicle,
)
from gridlens.operators.totals import sum_groups
from gridlens.plans.fleet.batteries import load_events_and_vehicles
from gridlens.runtime import partition_multiplier, output_folder, spread
from gridlens.sources.catalog import AREA, load, usable_prices, usable_readings
from gridlens.sources.table import store_all

# Readings older than this are too stale to represent the current frequency.
READING_TOLERANCE = timedelta(seconds=60)


def fleet_energy_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's stored energy at the start of every hour, including idle vehicles and hours without events."""
    events, vehicles = load_events_and_vehicles(spark, data_dir)
    multiplier = partition_multiplier(events)
    return with_quiet_ticks(
        fleet_ticks(build_ledger(events, vehicles), HOUR, multiplier), HOUR, multiplier
    )


def fleet_imbalance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each fleet's active hours from its stored energy and the grid frequency at the start of the hour.

    Recommendations only label historical hours and never feed back into them. Writes the tables
    ``imbalance_log`` and ``quarantined_events``.
    """
    folder = output_folder(spark, output_dir)
    ticks, rejected_events = ticks_and_rejects(
        *load_events_and_vehicles(spark, data_dir), HOUR
    )
    readings = usable_readings(load(spark, data_dir, "frequency_readings"))
    with_frequency = ticks.join(
        latest_per_tick(readings, AREA, HOUR, READING_TOLERANCE),
        ["area_id", "tick_ts"],
        "left",
    )
    scores = imbalance_columns("stored_kwh", col("frequency_hz") - col("nominal_hz"))
    imbalance_log = with_frequency.withColumns(scores).select(
        "area_id", "tick_ts", "stored_kwh", "frequency_hz", *scores
    )
    return store_all(
        folder, imbalance_log=imbalance_log, quarantined_events=rejected_events
    )["imbalance_log"]


def battery_event_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each battery event to the latest frequency reading in its vehicle's area, at most a minute old."""
    events, vehicles = load_events_and_vehicles(spark, data_dir)
    events_with_area = with_vehicle(
        distinct_events(events, ["event_id", "vehicle_id", "ts"]), vehicles
    )
    readings = usable_readings(load(spark, data_dir, "frequency_readings")).select(
        "area_id", "ts", "frequency_hz"
    )
    joined = asof_join(
        events_with_area.select("event_id", "area_id", "ts"),
        readings,
        AREA,
        "event_id",
        READING_TOLERANCE,
        "reading",
    )
    return joined.select(
        "event_id",
        "area_id",
        col("reading.ts").alias("reading_ts"),
        "reading.frequency_hz",
    )


def fleet_energy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the energy actually charged and discharged per fleet and day, and its net cost at area spot prices."""
    events, vehicles = load_events_and_vehicles(spark, data_dir)
    ledger = build_ledger(events, vehicles)
    multiplier = partition_multiplier(events)
    binned = ledger.filter(col("area_id").isNotNull()).withColumn(
        "ts", floor_time("ts", QUARTER_HOUR)
    )
    aggregations = [
        count("*").alias("n_events"),
        F.sum("applied_kwh").alias("net_kwh"),
        *energy_flows(),
    ]
    quarter_hour_totals = sum_groups(
        binned, ["area_id", "ts"], aggregations, "event_id", multiplier
    )
    with_prices = quarter_hour_totals.join(
        usable_prices(load(spark, data_dir, "spot_prices")), ["area_id", "ts"], "left"
    )
    price = col("price_eur_mwh")
    repartitioned = spread(
        with_prices.withColumn("event_date", utc_date("ts")),
        "area_id",
        "event_date",
        finer=multiplier,
    )
    return repartitioned.groupBy("area_id", "event_date").agg(
        F.sum("charged_kwh").alias("charged_kwh"),
        F.sum("discharged_kwh").alias("discharged_kwh"),
        F.sum(coalesce(col("net_kwh") * price / 1000, lit(0.0))).alias("net_cost_eur"),
        F.sum(when(price.isNull(), col("n_events")).otherwise(0)).alias("n_unpriced"),
    )
