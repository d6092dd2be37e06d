"""Cycle detection over all periods that divide a given longest period.

A series' *profile* is its mean detrended value at each phase of the longest period. Folding the profile over a
period retains the signal that repeats with that period or any divisor of it. Möbius inversion isolates the
component that no shorter period explains, and these components are orthogonal (Vaidyanathan, "Ramanujan Sums in the
Context of Signal Processing", 2014). Unlike in a correlogram, a daily cycle therefore doesn't reappear as a weekly one.

Noise also has such components, and they are large for low-frequency noise. Even and odd repetitions of the longest
period are therefore profiled separately, and only the signal common to both is counted.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    unix_micros,
    when,
    zeroifnull,
)

from gridlens.functions.clock import to_micros, slot_index
from gridlens.operators.arrow import create_small_df
from gridlens.operators.decomposition import FLAT_TOLERANCE, MIN_PERIODS, moving_mean

# Components below this share of a series' variance are treated as rounding error.
NEGLIGIBLE_THRESHOLD = 1e-6


def find_cycles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    step: timedelta,
    max_period: timedelta,
    min_share: float = 0.01,
    min_agreement: float = 0.8,
) -> DataFrame:
    """Return one row per series and period of at least two steps that divides ``max_period``.

    ``column`` must not contain nulls. ``period_steps`` and ``period_seconds`` give the period. ``share`` is the
    fraction of detrended variance explained by that period alone, and fluctuates around 0 if there is no cycle.
    ``agreement`` is 1 if even and odd repetitions show the same pattern, and -1 if they show opposite patterns.
    ``is_cycle`` is true if both ``min_share`` and ``min_agreement`` are met.

    A non-sinusoidal cycle also appears at its harmonics. A phase with no rows is treated as lying on the trend.
    A flat series, or one shorter than twice ``max_period``, has null metrics and no cycle.
    """
    if max_period % step or max_period < 2 * step:
        raise ValueError("The longest period must be two or more whole steps.")
    n_phases = max_period // step
    profiles = _phase_profiles(df, keys, column, step, max_period)
    # Normalise each fold's sums by the number of phases summed, then take the mean square over the fold length.
    weight = col("_fold") / n_phases**2 / col("_variation")
    folds = (
        profiles.withColumn("_fold", explode(lit(_divisors(n_phases))))
        .groupBy(*keys, "_fold", "_variation", col("_phase") % col("_fold"))
        .agg(F.sum("_even").alias("_even"), F.sum("_odd").alias("_odd"))
        .groupBy(*keys, "_fold")
        .agg(
            F.sum(weight * expr("_even * _odd")).alias("_common"),
            F.sum(weight * expr("(_even * _even + _odd * _odd) / 2")).alias("_total"),
        )
    )

    terms = [
        {"period_steps": period, "_fold": fold, "_sign": _moebius(period // fold)}
        for period in _divisors(n_phases)[1:]
        for fold in _divisors(period)
    ]
    inversion_df = broadcast(
        create_small_df(
            df.sparkSession, terms, "period_steps long, _fold int, _sign int"
        )
    )
    share = expr("sum(_sign * _common)")
    total = expr("sum(_sign * _total)")
    agreement = when(total > NEGLIGIBLE_THRESHOLD, share / total)
    return (
        folds.join(inversion_df, "_fold")
        .groupBy(*keys, "period_steps")
        .agg(
            (col("period_steps") * step.total_seconds()).alias("period_seconds"),
            share.alias("share"),
            agreement.alias("agreement"),
            ((share >= min_share) & (agreement >= min_agreement))
            .eqNullSafe(True)
            .alias("is_cycle"),
        )
    )


def _phase_profiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    step: timedelta,
    max_period: timedelta,
) -> DataFrame:
    """Compute the even and odd profiles by phase, and the detrended variance (null for short or flat series).

    The result has one row per phase regardless of series length, and all downstream steps share one shuffle.
    """
    n_phases = max_period // step
    slot = slot_index("ts", step)
    ts_micros = unix_micros("ts")
    detrended = col(column) - col("_trend")
    is_even = pmod(slot, 2 * n_phases) < n_phases
    with_trend = moving_mean(
        df.select(*keys, "ts", column), keys, column, max_period, "_trend"
    )
    phases = with_trend.groupBy(*keys, pmod(slot, n_phases).alias("_phase")).agg(
        zeroifnull(avg(when(is_even, detrended))).alias("_even"),
        zeroifnull(avg(when(~is_even, detrended))).alias("_odd"),
        count("*").alias("_n"),
        F.sum(detrended * detrended).alias("_squares"),
        F.min(ts_micros).alias("_first"),
        F.max(ts_micros).alias("_last"),
    )
    window = Window.partitionBy(*keys)
    variance = F.sum("_squares").over(window) / F.sum("_n").over(window)
    is_long_enough = F.max("_last").over(window) - F.min("_first").over(
        window
    ) >= MIN_PERIODS * to_micros(max_period)
    return phases.withColumn(
        "_variation", when(is_long_enough & (variance > FLAT_TOLERANCE), variance)
    )


def _divisors(number: int) -> list[int]:
    return [divisor for divisor in range(1, number + 1) if number % divisor == 0]


@cache
def _moebius(number: int) -> int:
    return 1 if number == 1 else -sum(map(_moebius, _divisors(number)[:-1]))
