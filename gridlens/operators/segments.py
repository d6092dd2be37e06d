"""Outlier handling: replacing spikes, and segmenting a series at the exact change points of its level.

Rolling medians flag a level shift for about a whole window around it, since a median ignores where in the window the
new values begin. So each flagged row is classified by its side of the midpoint between the old and new levels. The
change point is the midpoint crossing with the fewest misclassified rows, which is robust to spikes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    nvl2,
    struct,
    try_divide,
    when,
)

from gridlens.operators.anomalies import Sensitivity, flag_outliers, assign_episode_ids
from gridlens.operators.cleaning import keep_first
from gridlens.operators.ordered import SeriesOrder
from gridlens.runtime import materialize

# Floating-point tolerance: a value past a midpoint by less than this fraction of the step counts as on it.
MIDPOINT_TOLERANCE = 1e-9


def remove_spikes(
    df: DataFrame, keys: Sequence[str], column: str, thresholds: Sensitivity
) -> DataFrame:
    """Apply a Hampel filter: replace each spike in ``column`` with the local level and flag it as ``was_spike``.

    Other values are unchanged, so level shifts are not smoothed. Rows without a value are dropped.
    """
    return _replace_spikes(flag_outliers(df, keys, column, thresholds), column).select(
        *df.columns, "was_spike"
    )


def level_segments(
    df: DataFrame, keys: Sequence[str], column: str, thresholds: Sensitivity
) -> DataFrame:
    """Split each series at its level shifts. Every row with a value belongs to one ``segment``, numbered from 1.

    Also returns ``start_ts``, ``end_ts``, ``n_rows``, ``n_spikes``, the ``mean`` with the spikes replaced, and
    the ``step`` at the start of the segment, which is null for the first.
    """
    flagged = flag_outliers(df.select(*keys, "ts", column), keys, column, thresholds)
    is_new = _is_past_midpoint(col(column))
    previous_is_new = _is_past_midpoint(col("follows")[column])
    candidate = struct(
        "follows",
        "step",
        is_new.alias("is_new"),
        (is_new & ~previous_is_new).alias("crosses"),
    )
    classified = flagged.withColumn("ballot", when(col("step").isNotNull(), candidate))
    rows = materialize(
        _replace_spikes(classified, column).select(
            *keys, "ts", column, "was_spike", "ballot"
        )
    )

    shifts = materialize(
        _locate_shifts(
            rows.filter("ballot IS NOT NULL").select(*keys, "ts", "ballot.*"), keys
        )
    )
    joined = rows.drop("ballot").join(shifts, [*keys, "ts"], "left")
    segment_start = isnotnull("step").cast("int")
    numbered = SeriesOrder.measure(rows, keys, ["ts"]).with_sum_before(
        joined, segment_start, "_earlier"
    )
    return numbered.groupBy(
        *keys, (col("_earlier") + segment_start + 1).alias("segment")
    ).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("n_rows"),
        count_if("was_spike").alias("n_spikes"),
        avg(column).alias("mean"),
        F.max("step").alias("step"),
    )


def _replace_spikes(flagged: DataFrame, column: str) -> DataFrame:
    return flagged.withColumns(
        {column: nvl2("spike", "level", column), "was_spike": isnotnull("spike")}
    )


def _is_past_midpoint(value: Column) -> Column:
    return try_divide(value - col("level_before"), "step") > 0.5 + MIDPOINT_TOLERANCE


def _locate_shifts(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``ts`` and ``step`` of each episode's lowest-cost crossing, with ties going to the earliest.

    An episode without a crossing comes from intermittent flags at the edge of a shift, and is not a separate shift.
    """
    episodes = materialize(assign_episode_ids(candidates, keys, "step"))
    # Within an episode, this cost differs from the number of misclassified rows only by a constant.
    scored = SeriesOrder.measure(episodes, keys, ["ts"]).with_sum_before(
        episodes, expr("if(is_new, 1, -1)"), "cost"
    )
    return keep_first(
        scored.filter("crosses"), [*keys, "episode"], ["cost", "ts"]
    ).select(*keys, "ts", "step")
