"""Battery ratings and charge times per vehicle, and rated capacity per fleet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from gridlens.functions.battery import (
    CHARGE_KW,
    DISCHARGE_KW,
    max_current_a,
    max_power_w,
    supply_type,
    transfer_hours,
)
from gridlens.functions.numbers import positive_or_null
from gridlens.sources.catalog import load


def vehicle_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each battery's supply type, maximum current and maximum power."""
    return add_vehicle_ratings(load(spark, data_dir, "vehicles")).select(
        "vehicle_id", "supply", "max_current_a", "max_power_w"
    )


def vehicle_charge_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours to fully charge or discharge each battery, at the standard rates and at rated power."""
    capacity = positive_or_null("capacity_kwh")
    return load(spark, data_dir, "vehicles").select(
        "vehicle_id",
        transfer_hours(capacity, CHARGE_KW).alias("charge_h"),
        transfer_hours(capacity, DISCHARGE_KW).alias("discharge_h"),
        transfer_hours(capacity, max_power_w() / 1000).alias("rated_h"),
    )


def fleet_rated_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rated storage capacity, power and current by fleet and supply type."""
    with_ratings = add_vehicle_ratings(
        load(spark, data_dir, "vehicles").filter(col("area_id").isNotNull())
    )
    totals = {
        "total_capacity_kwh": when(col("max_power_w").isNotNull(), col("capacity_kwh")),
        "total_power_w": col("max_power_w"),
        "total_current_a": col("max_current_a"),
    }
    return with_ratings.groupBy("area_id", "supply").agg(
        count("*").alias("n_vehicles"),
        count("max_power_w").alias("n_rated"),
        *[
            coalesce(F.sum(value), lit(0.0)).alias(name)
            for name, value in totals.items()
        ],
    )


def add_vehicle_ratings(vehicles: DataFrame) -> DataFrame:
    """Add the ``supply``, ``max_current_a`` and ``max_power_w`` columns to ``vehicles``."""
    return vehicles.withColumns(
        {
            "supply": supply_type(),
            "max_current_a": max_current_a(),
            "max_power_w": max_power_w(),
        }
    )
