"""Incremental load of daily battery balances per vehicle, recomputed when events or vehicle capacities change."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from gridlens.functions.clock import utc_date
from gridlens.functions.numbers import positive_or_null
from gridlens.operators.ledger import (
    build_ledger,
    closing_charge,
    counted_events,
    energy_flows,
    event_order,
    post_events,
)
from gridlens.plans.fleet.batteries import load_events_and_vehicles
from gridlens.runtime import (
    partition_multiplier,
    materialize,
    output_folder,
    spread,
    repartition_by_size,
)
from gridlens.sources.table import Table
from gridlens.streaming.replay import arrival_cuts

VEHICLE_DAY = ["vehicle_id", "event_date"]


class BalanceStore:
    """Manages the ``daily_balances`` table and its source tables, the event ``journal`` and ``capacities``.

    Each run writes the same version to all three, so a partially committed run is completed before the next starts.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.journal = Table(spark, f"{folder}/journal", partition_by=["event_date"])
        self.capacities = Table(spark, f"{folder}/capacities")
        self.balances = Table(spark, f"{folder}/daily_balances", key=VEHICLE_DAY)

    def load(
        self,
        events: DataFrame,
        vehicles: DataFrame,
        received_through: int,
        loaded_through: int | None = None,
    ) -> None:
        """Load new events received up to and including ``received_through`` (epoch microseconds).

        Events are matched against the journal by ID, so late-arriving events are still loaded.
        If a vehicle's capacity was added, changed or removed, all its daily balances are recomputed or deleted.
        If the same ``events`` were just loaded up to an earlier cutoff, pass ``loaded_through`` to skip that range.
        """
        capacities = vehicles.filter(
            positive_or_null("capacity_kwh").isNotNull()
        ).select("vehicle_id", "area_id", "capacity_kwh")
        in_batch = col("received_at") <= timestamp_micros(lit(received_through))
        if loaded_through is not None:
            in_batch &= col("received_at") > timestamp_micros(lit(loaded_through))
        new_events = events.filter(col("ts").isNotNull() & in_batch)
        if self.journal.latest():
            self._finish_run(capacities)
            new_events = materialize(self._unknown(new_events))
            if new_events.isEmpty() and self._rerated(capacities).isEmpty():
                return
        # Repartition first, because each write task sorts all its rows by date.
        self.journal.append(
            repartition_by_size(new_events, "event_id").withColumn(
                "event_date", utc_date("ts")
            )
        )
        self._finish_run(capacities)

    def _unknown(self, events: DataFrame) -> DataFrame:
        """Return the events that are not yet in the journal.

        Forces a sort-merge join: the journal's IDs compress so well that Spark might otherwise broadcast them.
        """
        existing_ids = self.journal.read().select("event_id")
        multiplier = max(
            partition_multiplier(events), partition_multiplier(existing_ids)
        )
        events, existing_ids = (
            spread(df, "event_id", finer=multiplier) for df in (events, existing_ids)
        )
        return events.join(existing_ids.hint("merge"), "event_id", "left_anti")

    def _finish_run(self, capacities: DataFrame) -> None:
        version = self.journal.latest().version
        if version in self.balances:
            return
        capacities = self.capacities.replace(capacities, version).read()
        events = self.journal.read_appended([version])
        if self.balances.latest():
            self._restate(events, capacities, version)
        else:
            self.balances.upsert(
                daily_balances(build_ledger(events, capacities)), version
            )

    def _restate(
        self, new_events: DataFrame, capacities: DataFrame, version: int
    ) -> None:
        """Recompute each vehicle from the date of its earliest new event, or in full if its capacity changed."""
        min_date = lit(date.min.isoformat()).cast("date")
        capacity_changes = self._rerated(capacities, version).withColumn(
            "event_date", min_date
        )
        start_dates = (
            new_events.select(*VEHICLE_DAY)
            .union(capacity_changes)
            .groupBy("vehicle_id")
            .agg(F.min("event_date").alias("since"))
        )
        affected_vehicles = materialize(
            start_dates.join(capacities, "vehicle_id", "left")
        )
        existing_balances = self.balances.read().join(affected_vehicles, "vehicle_id")
        unchanged_balances = existing_balances.filter(col("event_date") < col("since"))
        opening_balances = unchanged_balances.groupBy("vehicle_id").agg(
            max_by("closing_kwh", "event_date").alias("opening_kwh")
        )

        # A vehicle without a capacity has existing balances only if its capacity was removed in this run.
        is_removed = col("capacity_kwh").isNull() & (col("since") <= min_date)
        first_day, n_removed = affected_vehicles.agg(
            F.min(unix_date("since")), count_if(is_removed)
        ).first()
        events = self.journal.read().filter(unix_date("event_date") >= lit(first_day))
        valid_events = counted_events(
            events,
            materialize(affected_vehicles.join(opening_balances, "vehicle_id", "left")),
        )
        changes = daily_balances(
            post_events(
                valid_events.filter(utc_date("ts") >= col("since")), event_order(events)
            )
        )
        if n_removed:
            keys_to_delete = existing_balances.filter("capacity_kwh IS NULL").select(
                *VEHICLE_DAY
            )
            changes = changes.unionByName(keys_to_delete, allowMissingColumns=True)
        self.balances.upsert(changes, version, remove=col("n_events").isNull())

    def _rerated(
        self, capacities: DataFrame, before_version: int | None = None
    ) -> DataFrame:
        """Return the vehicles whose capacity differs from the stored snapshot, or all vehicles if there is none."""
        if not self.capacities.latest(before_version):
            return capacities.select("vehicle_id").union(
                self.balances.read().select("vehicle_id")
            )
        previous_capacities = self.capacities.read(before_version).select(
            "vehicle_id", col("capacity_kwh").alias("used_kwh")
        )
        return (
            capacities.join(previous_capacities, "vehicle_id", "full")
            .filter("NOT capacity_kwh <=> used_kwh")
            .select("vehicle_id")
        )


def daily_balances(ledger: DataFrame) -> DataFrame:
    """Aggregate opening charge, closing charge and energy flows for each vehicle and day with events."""
    opening_charge = min_by(
        col("stored_kwh") - col("applied_kwh"), struct("ts", "event_id")
    )
    return ledger.groupBy("vehicle_id", utc_date("ts").alias("event_date")).agg(
        count("*").alias("n_events"),
        opening_charge.alias("opening_kwh"),
        closing_charge().alias("closing_kwh"),
        *energy_flows(),
    )


def battery_daily_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Incrementally load new events into ``output_dir`` and return the stored daily balances.

    The backlog is processed in ``runs`` batches in arrival order, each committed as it completes.
    """
    balance_store = BalanceStore(spark, output_folder(spark, output_dir))
    events, vehicles = load_events_and_vehicles(spark, data_dir)
    loaded_through = None
    for received_through in arrival_cuts(
        events.select(unix_micros("received_at")), runs
    ):
        balance_store.load(events, vehicles, received_through, loaded_through)
        loaded_through = received_through
    return balance_store.balances.read()
