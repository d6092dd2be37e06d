"""Seasonal decomposition of series into a trend, any number of nested cycles, and a remainder."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    pmod,
    sqrt,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from gridlens.functions.clock import floor_div, to_micros, slot_index
from gridlens.runtime import materialize

# Minimum number of periods a series must span to distinguish a cycle from noise.
MIN_PERIODS = 2
# A series whose mean squared deviation from its trend is below this is flat, up to rounding error.
FLAT_TOLERANCE = 1e-18


class Decomposition(NamedTuple):
    """Result of an additive decomposition.

    ``parts`` holds each row's ``trend``, one column per cycle and the ``remainder``, which sum to its value.

    ``strengths`` holds each series' row count ``n``, its ``rms`` deviation from the trend, and a ``<part>_share``
    of that variance for each cycle and the remainder. The shares sum to 1, or are null for a flat series.
    """

    parts: DataFrame
    strengths: DataFrame


def decompose(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    step: timedelta,
    cycles: Mapping[str, timedelta],
) -> Decomposition:
    """Compute the classical additive decomposition of ``column``, which must not contain nulls. Gaps are not filled.

    ``cycles`` maps names to periods. Each period must be a multiple of the previous one, and the first a multiple
    of ``step``. The trend is the :func:`moving_mean` over the longest period. Each cycle is the per-phase mean of
    the residual after removing the trend and shorter cycles. It is 0 for a series shorter than two periods.
    """
    if not cycles or any(
        longer % shorter for shorter, longer in pairwise([step, *cycles.values()])
    ):
        raise ValueError(
            "Give periods that are each a multiple of the step and of the period before."
        )
    max_period = max(cycles.values())
    with_trend = moving_mean(
        df.select(*keys, "ts", column), keys, column, max_period, "trend"
    )
    rows = materialize(with_trend).withColumn(
        "_phase", pmod(slot_index("ts", step), max_period // step)
    )
    detrended = col(column) - col("trend")

    # All cycles derive from one row per phase of the longest period, which bounds the size of these windows.
    phases = rows.groupBy(*keys, "_phase").agg(
        count("*").alias("_n"),
        F.sum(detrended).alias("_rest"),
        F.sum(detrended * detrended).alias("_squares"),
        F.min(unix_micros("ts")).alias("_first"),
        F.max(unix_micros("ts")).alias("_last"),
    )
    series_window = Window.partitionBy(*keys)
    phases = phases.withColumn(
        "_span",
        F.max("_last").over(series_window) - F.min("_first").over(series_window),
    )
    for name, period in cycles.items():
        phase_window = Window.partitionBy(*keys, col("_phase") % (period // step))
        mean = F.sum("_rest").over(phase_window) / F.sum("_n").over(phase_window)
        phases = phases.withColumn(
            name,
            when(col("_span") >= MIN_PERIODS * to_micros(period), mean).otherwise(0.0),
        )
        phases = phases.withColumn("_rest", col("_rest") - col("_n") * col(name))

    remainder = (detrended - sum(map(col, cycles))).alias("remainder")
    components = rows.join(phases, [*keys, "_phase"]).select(
        *keys, "ts", column, "trend", *cycles, remainder
    )
    return Decomposition(components, _component_strengths(phases, keys, list(cycles)))


def moving_mean(
    df: DataFrame, keys: Sequence[str], column: str, width: timedelta, name: str
) -> DataFrame:
    """Add the centred moving average of ``column`` over ``[ts - width / 2, ts + width / 2)``.

    Time is split into buckets as wide as the window, so each window is a suffix of one bucket plus a prefix of
    the next. Both are running sums outward from their shared boundary. This takes constant time per row and two
    buckets per task and, unlike subtracting running sums, keeps an outlier from corrupting other windows.
    """
    width_micros = to_micros(width)
    ts_micros = unix_micros("ts")
    half_width = width_micros // 2
    bucket = floor_div(ts_micros, width_micros)
    rows = df.withColumn("_border", explode(array(bucket, bucket + 1)))
    boundary_window = Window.partitionBy(*keys, "_border")
    backward = boundary_window.orderBy(-ts_micros).rangeBetween(
        Window.unboundedPreceding, half_width
    )
    forward = boundary_window.orderBy(ts_micros).rangeBetween(
        Window.unboundedPreceding, width_micros - half_width - 1
    )
    is_earlier = bucket < col("_border")
    earlier = when(is_earlier, col(column))
    later = when(~is_earlier, col(column))
    total = zeroifnull(F.sum(earlier).over(backward)) + zeroifnull(
        F.sum(later).over(forward)
    )
    means = rows.withColumn(
        name,
        try_divide(total, count(earlier).over(backward) + count(later).over(forward)),
    )
    return means.filter(
        col("_border") == floor_div(ts_micros - half_width, width_micros) + 1
    ).drop("_border")


def _component_strengths(
    phases: DataFrame, keys: Sequence[str], cycles: Sequence[str]
) -> DataFrame:
    """Compute each component's share of the detrended variance.

    Nested means are orthogonal to each other and to the remainder, so their sums of squares are additive.
    """
    mean_square = F.sum("_squares") / F.sum("_n")
    sum_of_squares = when(mean_square > FLAT_TOLERANCE, F.sum("_squares"))
    shares = {
        name: F.sum(col("_n") * col(name) ** 2) / sum_of_squares for name in cycles
    }
    shares["remainder"] = 1 - sum(shares.values())
    return phases.groupBy(*keys).agg(
        F.sum("_n").alias("n"),
        sqrt(mean_square).alias("rms"),
        *[share.alias(f"{name}_share") for name, share in shares.items()],
    )
