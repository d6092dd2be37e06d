"""Battery ratings, charging times and the fleet imbalance score, computed from vehicle registry columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from gridlens.functions.numbers import ColumnOrName, as_column, positive_or_null

# Standard fleet charge and discharge rates, and the fallback for a null efficiency in the registry.
CHARGE_KW = 10
DISCHARGE_KW = 15
DEFAULT_EFFICIENCY = 0.8


def supply_type() -> Column:
    """Classify the supply as ``ac1``, ``ac3`` or ``dc``. Single-phase takes precedence; null flags count as false."""
    return when(col("is_1phase"), "ac1").when(col("is_3phase"), "ac3").otherwise("dc")


def effective_voltage() -> Column:
    """Return the RMS voltage for AC (line-to-line for three-phase), or the unchanged voltage for DC."""
    supply = supply_type()
    factor = (
        when(supply == "ac1", math.sqrt(1 / 2))
        .when(supply == "ac3", math.sqrt(3 / 2))
        .otherwise(1.0)
    )
    return positive_or_null("voltage_v") * factor


def max_power_w() -> Column:
    """Return the rated power, or null unless capacity, voltage and C-rate are all finite and positive."""
    return when(
        positive_or_null("voltage_v").isNotNull(),
        positive_or_null("capacity_kwh") * 1000 * positive_or_null("c_rate"),
    )


def max_current_a() -> Column:
    """Return the current needed to deliver the rated power at the effective voltage."""
    return try_divide(max_power_w(), effective_voltage())


def transfer_hours(energy_kwh: ColumnOrName, power_kw: Column | float) -> Column:
    """Return the hours needed to charge or discharge ``energy_kwh``, or null if efficiency is outside (0, 1]."""
    efficiency = coalesce("efficiency", lit(DEFAULT_EFFICIENCY))
    return when(
        (efficiency > 0) & (efficiency <= 1),
        try_divide(energy_kwh, efficiency * power_kw),
    )


def imbalance_columns(
    stored_kwh: ColumnOrName, deviation_hz: ColumnOrName
) -> dict[str, Column]:
    """Return ``imbalance_score`` and ``advised_kw``, the standard rate selected by the score's sign.

    The score subtracts hertz from kilowatt hours. It is a reporting convention, not a physical
    quantity, and should not be used to control chargers.
    """
    score = as_column(stored_kwh) - as_column(deviation_hz)
    is_positive = F.round(score, 6) > 0
    return {
        "imbalance_score": score,
        "advised_kw": when(is_positive, CHARGE_KW).when(~is_positive, -DISCHARGE_KW),
    }
