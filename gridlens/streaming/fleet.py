"""Streaming jobs for vehicle telemetry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct, when

from gridlens.functions.battery import imbalance_columns
from gridlens.functions.clock import HOUR, floor_time
from gridlens.functions.numbers import finite_or_null, is_finite, positive_or_null
from gridlens.operators.cleaning import keep_first
from gridlens.operators.ledger import (
    check_events,
    closing_charge,
    event_order,
    post_events,
    with_vehicle,
)
from gridlens.runtime import repartition_by_size
from gridlens.sources.catalog import usable_readings
from gridlens.streaming.job import AggregatingJob
from gridlens.streaming.settling import WatermarkJob


class LiveLedger(WatermarkJob):
    """Appends on-time events and their resulting charge to ``ledger``. ``charges`` holds the state between batches."""

    feeds = ("battery_events",)

    def __init__(self, spark: SparkSession, folder: str, vehicles: DataFrame) -> None:
        super().__init__(spark, folder)
        self.vehicles = vehicles
        self.output = self.table("ledger")
        self.charges = self.table("charges", key=["vehicle_id"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Join events to the vehicle table per micro-batch, since skewed vehicle keys cannot be detected on a stream."""
        validated_df = self.with_verdict(
            check_events(batch_df, self.vehicles), "battery_events", col("reason")
        )
        super().write_batch(
            validated_df.select(
                *batch_df.columns, "area_id", "capacity_kwh", "feed", "verdict"
            ),
            batch_id,
        )

    def compute(self, finalized_df: DataFrame, version: int) -> DataFrame:
        events_df = repartition_by_size(
            finalized_df.drop("feed", "received_at"), "event_id"
        ).distinct()
        if self.charges.latest(before=version):
            events_df = with_vehicle(events_df, self.charges.read(before=version))
        return post_events(events_df, event_order(finalized_df)).drop("area_id")

    def remember(self, finalized_df: DataFrame, version: int) -> None:
        appended_df = self.output.read_appended([version])
        self.charges.upsert(
            appended_df.groupBy("vehicle_id").agg(
                closing_charge().alias("opening_kwh")
            ),
            version,
        )


class FleetMonitor(WatermarkJob):
    """Appends each fleet's stored energy, mean deviation and imbalance per completed hour to ``fleet_hours``."""

    feeds = ("battery_snapshots", "frequency_readings")
    step = HOUR

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.output = self.table("fleet_hours")

    def prepare(self, snapshots_df: DataFrame, readings_df: DataFrame) -> DataFrame:
        gauges_df = self.with_verdict(
            snapshots_df,
            "battery_snapshots",
            when(finite_or_null("gauge_kwh").isNull(), "no_value"),
        )
        return gauges_df.unionByName(
            self.with_verdict(readings_df, "frequency_readings"),
            allowMissingColumns=True,
        )

    def compute(self, finalized_df: DataFrame, version: int) -> DataFrame:
        hour_keys = ["area_id", "tick_ts"]
        bucketed_df = finalized_df.withColumn("tick_ts", floor_time("ts", HOUR))
        snapshots_df, readings_df = (
            bucketed_df.filter(col("feed") == feed) for feed in self.feeds
        )
        energy_df = (
            keep_first(snapshots_df, [*hour_keys, "vehicle_id"], ["ts", "snapshot_id"])
            .groupBy(*hour_keys)
            .agg(count("*").alias("n_vehicles"), F.sum("gauge_kwh").alias("stored_kwh"))
        )
        mean_deviation = avg(col("frequency_hz") - col("nominal_hz")).alias(
            "deviation_hz"
        )
        deviation_df = (
            usable_readings(readings_df).groupBy(*hour_keys).agg(mean_deviation)
        )
        return energy_df.join(deviation_df, hour_keys, "left").withColumns(
            imbalance_columns("stored_kwh", "deviation_hz")
        )


class VehicleStates(AggregatingJob):
    """Maintains each vehicle's latest reported charge in ``vehicle_states``, with one state store row per vehicle."""

    feeds = ("battery_snapshots",)

    def __init__(self, spark: SparkSession, folder: str, vehicles: DataFrame) -> None:
        super().__init__(spark, folder)
        self.capacities = vehicles.select(
            "vehicle_id", positive_or_null("capacity_kwh").alias("capacity_kwh")
        )
        self.output = self.table("vehicle_states", key=["vehicle_id"])

    def prepare(self, snapshots_df: DataFrame) -> DataFrame:
        latest_snapshot = F.max(
            struct("ts", "snapshot_id", "area_id", "gauge_kwh")
        ).alias("latest")
        valid_df = snapshots_df.filter(is_finite("gauge_kwh"))
        return (
            valid_df.groupBy("vehicle_id")
            .agg(latest_snapshot)
            .select("vehicle_id", "latest.*")
        )

    def finish(self, updates_df: DataFrame) -> DataFrame:
        state_of_charge = (col("gauge_kwh") / col("capacity_kwh")).alias(
            "state_of_charge"
        )
        enriched_df = updates_df.join(self.capacities, "vehicle_id", "left")
        return enriched_df.select(
            "vehicle_id", "snapshot_id", "ts", "area_id", "gauge_kwh", state_of_charge
        )
