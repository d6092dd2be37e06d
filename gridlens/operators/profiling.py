"""Time series profiling: summary statistics, time range, gaps and first rows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    map_from_arrays,
    percentile_approx,
    stddev_samp,
    struct,
    when,
)

from gridlens.functions.clock import (
    DAY,
    floor_div,
    to_micros,
    micros_between,
    slot_index,
)
from gridlens.functions.numbers import bounded_mean
from gridlens.operators.joins import join_salted
from gridlens.operators.ordered import SeriesOrder
from gridlens.runtime import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def moments(column: str, suffix: str) -> list[Column]:
    """Return aggregates for ``n`` and the mean, sample standard deviation, min and max, named ``<stat>_<suffix>``."""
    agg_funcs = {"mean": bounded_mean, "std": stddev_samp, "min": F.min, "max": F.max}
    return [
        count(column).alias("n"),
        *[func(column).alias(f"{name}_{suffix}") for name, func in agg_funcs.items()],
    ]


def describe(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    row_id: str,
    suffix: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the :func:`moments`, exact linearly interpolated quartiles and any ``extra_aggs`` for each series.

    Nulls are not counted, but an all-null series still gets a row. ``row_id`` is unique within a
    series and breaks ties. Values are ranked by a distributed sort, because ``percentile`` would
    hold all of a series' values in one task's memory.
    """
    values = df.select(*keys, col(column).isNull().alias("_is_null"), column, row_id)
    order = SeriesOrder.measure(
        values, keys, ["_is_null", column, row_id], identity=[row_id]
    )
    ranked = order.with_sum_before(
        values, (~col("_is_null")).cast("int"), "_rank", total="_n"
    )

    def quantile(q: float) -> Column:
        target_rank = (col("_n") - 1) * q
        lower = F.max(when(col("_rank") == floor(target_rank), col(column)))
        upper = F.max(when(col("_rank") == ceil(target_rank), col(column)))
        return lower + (upper - lower) * F.max(target_rank - floor(target_rank))

    *base_aggs, max_agg = moments(column, suffix)
    quartiles = [quantile(q).alias(f"{name}_{suffix}") for name, q in QUARTILES.items()]
    return ranked.groupBy(*keys).agg(*base_aggs, *quartiles, max_agg, *extra_aggs)


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percents: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Return one approximate quantile per series and ``percent``, with a rank error of at most ``rank_error * n``."""
    # Double the accuracy to allow for ranks being rounded to integers.
    sketch = percentile_approx(
        column, [percent / 100 for percent in percents], round(2 / rank_error)
    )
    per_series = df.groupBy(*keys).agg(
        count(column).alias("n"), sketch.alias("_values")
    )
    quantile_map = map_from_arrays(lit(list(percents)), "_values")
    return per_series.select(
        *keys, "n", explode(quantile_map).alias("percent", column)
    ).select(*keys, "percent", "n", column)


def series_extent(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' length, first and last timestamp, most frequent step and number of irregular steps."""
    per_step = (
        _with_previous_ts(df, keys)
        .groupBy(*keys, micros_between("previous_ts", "ts").alias("step"))
        .agg(
            count("*").alias("times"),
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
        )
    )
    modal_step = F.max(
        when(
            col("step").isNotNull(), struct("times", (-col("step")).alias("shortness"))
        )
    )
    n_irregular = F.sum("times") - 1 - coalesce(modal_step["times"], lit(0))
    return per_step.groupBy(*keys).agg(
        F.sum("times").alias("n"),
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        (-modal_step["shortness"] / 1e6).alias("step_seconds"),
        n_irregular.alias("n_irregular"),
        (n_irregular == 0).alias("is_regular"),
    )


def find_gaps(df: DataFrame, keys: Sequence[str], step: timedelta) -> DataFrame:
    """Find consecutive timestamps more than ``step`` apart, and count the ``missing_slots`` between them."""
    delta_micros = micros_between("previous_ts", "ts")
    gaps = _with_previous_ts(df, keys).filter(delta_micros > to_micros(step))
    return gaps.select(
        *keys,
        col("previous_ts").alias("gap_start"),
        col("ts").alias("gap_end"),
        floor_div(delta_micros - 1, to_micros(step)).alias("missing_slots"),
    )


def head(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the ``n`` earliest rows of each series, with a 0-based ``position``.

    Timestamps must be unique within a series. Daily row counts identify the day of the last row needed,
    so later days are never sorted.
    """
    day = slot_index("ts", DAY)
    days = df.groupBy(*keys, day.alias("_day")).count()
    needed = (
        SeriesOrder(keys, ["_day"])
        .with_sum_before(days, col("count"), "_earlier")
        .filter(col("_earlier") < n)
    )
    cutoff_days = needed.groupBy(*keys).agg(F.max("_day").alias("_day"))
    candidates = materialize(
        join_salted(df, cutoff_days, keys).filter(day <= col("_day")).drop("_day")
    )
    first_rows = (
        SeriesOrder.measure(candidates, keys, ["ts"])
        .with_position(candidates)
        .filter(col("position") < n)
    )
    return first_rows.withColumn("position", col("position").cast("int"))


def _with_previous_ts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    timestamps = df.select(*keys, "ts").distinct()
    return SeriesOrder.measure(timestamps, keys, ["ts"]).with_lags(
        timestamps, {"previous_ts": ("ts", 1)}
    )
