"""Feature engineering: lags, sliding windows, calendar covariates and time-based splits."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    first,
    greatest,
    lag,
    lit,
    size,
    sort_array,
    struct,
    when,
    year,
)

from gridlens.functions.clock import (
    slot_offset_micros,
    shift_time,
    slot_index,
    utc_date,
    utc_month,
    week_onehot,
)
from gridlens.operators.grid import BLOCK, SLOT, time_extents, time_spine, with_blocks
from gridlens.operators.ordered import IS_OVERLAP, SeriesOrder, top_n_per_key
from gridlens.runtime import spread


def lag_columns(
    columns: dict[str, str], lags: Sequence[int]
) -> dict[str, tuple[str, int]]:
    """Map ``<prefix>_lag<k>`` to ``(column, k)`` for every lag and every ``prefix: column`` entry."""
    return {
        f"{prefix}_lag{k}": (column, k)
        for k in lags
        for prefix, column in columns.items()
    }


def add_lags(
    df: DataFrame, order: SeriesOrder, columns: dict[str, str], lags: Sequence[int]
) -> DataFrame:
    """Add the values from ``k`` rows earlier, regardless of the time between rows."""
    return order.with_lags(df, lag_columns(columns, lags))


def add_clock_lags(
    df: DataFrame,
    keys: Sequence[str],
    columns: dict[str, str],
    lags: Sequence[int],
    step: timedelta,
) -> DataFrame:
    """Add the values from exactly ``k`` steps earlier; null where the series has no row at that time."""
    blocks, window = _phase_aligned_blocks(df, keys, step, max(lags))
    lag_exprs = {
        name: first(column).over(window.rangeBetween(-k, -k))
        for name, (column, k) in lag_columns(columns, lags).items()
    }
    return (
        blocks.withColumns(lag_exprs)
        .filter(~col(IS_OVERLAP))
        .select(*df.columns, *lag_exprs)
    )


def training_windows(
    df: DataFrame, keys: Sequence[str], column: str, length: int, step: timedelta
) -> DataFrame:
    """Return the rows whose series has a row at each of the preceding ``length`` steps.

    ``history`` holds the ``column`` values of those preceding rows, oldest first. No sample spans a gap.
    """
    blocks, window = _phase_aligned_blocks(df, keys, step, length)
    samples = blocks.withColumns(
        {
            "history": array(
                *[lag(column, k).over(window) for k in range(length, 0, -1)]
            ),
            "_unbroken": lag(SLOT, length).over(window) == col(SLOT) - length,
        }
    )
    return samples.filter(col("_unbroken") & ~col(IS_OVERLAP)).select(
        *df.columns, "history"
    )


def latest_history(
    df: DataFrame, keys: Sequence[str], column: str, length: int
) -> DataFrame:
    """Collect each series' last ``length`` values and timestamps, oldest first. Shorter series are dropped."""
    sorted_rows = sort_array(collect_list(struct("ts", column)))
    latest_df = (
        top_n_per_key(df, keys, [desc("ts")], length, "_age")
        .groupBy(*keys)
        .agg(sorted_rows.alias("_rows"))
    )
    return latest_df.filter(size("_rows") == length).select(
        *keys,
        col("_rows")[column].alias("history"),
        col("_rows")["ts"].alias("history_ts"),
    )


def attach_calendar(
    df: DataFrame, keys: Sequence[str], step: timedelta, horizon: int
) -> DataFrame:
    """Align series to a gap-free grid extended by ``horizon`` slots, and add ``month_scaled`` and ``week_onehot``.

    The month is min-max scaled over the months covered by the series and its horizon.
    """
    extents = time_extents(df, keys).withColumn(
        "end_ts", shift_time("end_ts", horizon, step)
    )
    is_same_year = year(utc_date("start_ts")) == year(utc_date("end_ts"))
    extents = extents.withColumns(
        {
            "_lowest": when(is_same_year, utc_month("start_ts")).otherwise(1),
            "_highest": when(is_same_year, utc_month("end_ts")).otherwise(12),
        }
    )
    month = (utc_month("ts") - col("_lowest")) / greatest(
        col("_highest") - col("_lowest"), lit(1)
    )
    grid = time_spine(extents, step).join(df, [*keys, "ts"], "left")
    value_cols = [name for name in df.columns if name not in (*keys, "ts")]
    return grid.select(
        *keys,
        "ts",
        month.alias("month_scaled"),
        week_onehot("ts").alias("week_onehot"),
        *value_cols,
    )


def is_training_row(cutoff: datetime) -> Column:
    """Return whether a row is in the training set, i.e. at or before ``cutoff``."""
    return col("ts") <= lit(cutoff)


def split_label(cutoff: datetime) -> Column:
    """Label rows ``train`` up to and including ``cutoff``, and ``validation`` after it."""
    return when(is_training_row(cutoff), "train").otherwise("validation")


def holdout_last(df: DataFrame, order: SeriesOrder, n: int) -> DataFrame:
    """Add ``split``: ``test`` for each series' last ``n`` rows and ``train`` for the others.

    Also adds each row's ``position`` and the series' ``n_train``, from which folds can be derived.
    """
    numbered = order.with_position(df, total="n_train")
    numbered = numbered.withColumn("n_train", greatest(col("n_train") - n, lit(0)))
    return numbered.withColumn(
        "split", when(col("position") < col("n_train"), "train").otherwise("test")
    )


def _phase_aligned_blocks(
    df: DataFrame, keys: Sequence[str], step: timedelta, lookback: int
) -> tuple[DataFrame, WindowSpec]:
    """Partition into blocks of rows spaced whole steps apart. Off-grid rows form a separate series per phase offset."""
    slotted = df.withColumns(
        {SLOT: slot_index("ts", step), "_phase": slot_offset_micros("ts", step)}
    )
    partition_cols = [*keys, "_phase", BLOCK]
    return spread(with_blocks(slotted, lookback), *partition_cols), Window.partitionBy(
        *partition_cols
    ).orderBy(SLOT)
