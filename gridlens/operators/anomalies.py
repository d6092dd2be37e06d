"""Detect spikes and level shifts using rolling medians.

The *level* of a window is its median, and the *spread* is its median absolute deviation (MAD).
Unlike the mean and standard deviation, both are robust to the outliers being detected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from gridlens.operators.arrow import (
    Batches,
    Columns,
    map_partitions,
    mark_group_starts,
    column_to_numpy,
)
from gridlens.operators.ordered import IS_OVERLAP, SeriesOrder
from gridlens.runtime import materialize, spread

_ROLLING_STAT_COLS = (
    "level",
    "spread",
    "level_before",
    "spread_before",
    "level_after",
    "spread_after",
)
_START_FLAG_COL = "_opens"


@dataclass(frozen=True)
class Sensitivity:
    """Thresholds for flagging a value as an outlier relative to the ``reach`` rows on each side.

    The default ``spreads``, in MADs, equals five standard deviations of Gaussian noise. The MAD is floored
    at ``least_spread`` so that last-digit jitter in a nearly constant meter is not flagged as a spike.
    """

    reach: int = 30
    spreads: float = 7.413
    least_spread: float = 1.0

    def __post_init__(self) -> None:
        if self.reach < 1:
            raise ValueError("The reach must be at least one row.")

    def if_odd(self, deviation: Column, mad: Column) -> Column:
        """Return ``deviation`` if its magnitude exceeds the outlier threshold for ``mad``, otherwise null."""
        return when(
            F.abs(deviation) > self.spreads * greatest(mad, lit(self.least_spread)),
            deviation,
        )


def flag_outliers(
    df: DataFrame, keys: Sequence[str], column: str, thresholds: Sensitivity
) -> DataFrame:
    """Flag outliers after dropping null values. Keys must be non-null, and ``ts`` unique within a series.

    Adds the :func:`rolling_medians` columns, ``spike`` (the deviation from the centred median) and ``step``
    (``level_after`` minus ``level_before``). Each of the last two is null unless it exceeds the threshold.
    """
    non_null_df = df.filter(col(column).isNotNull())
    stats_df = rolling_medians(
        non_null_df,
        SeriesOrder.measure(non_null_df, keys, ["ts"]),
        column,
        thresholds.reach,
    )
    spike = thresholds.if_odd(col(column) - col("level"), col("spread"))
    step = thresholds.if_odd(
        expr("level_after - level_before"), greatest("spread_before", "spread_after")
    )
    return stats_df.withColumns({"spike": spike, "step": step})


def find_anomaly_episodes(
    df: DataFrame, keys: Sequence[str], column: str, thresholds: Sensitivity
) -> DataFrame:
    """Group the spikes and level shifts found by :func:`flag_outliers` into episodes.

    An episode is a run of consecutive outlier rows with the same ``kind`` and sign.
    Returns the keys, ``kind``, ``start_ts``, ``end_ts``, ``n_rows`` and the ``size`` with the largest magnitude.
    """
    flagged = flag_outliers(df.select(*keys, "ts", column), keys, column, thresholds)
    unpivoted = flagged.select(
        *keys,
        "ts",
        "follows",
        expr("stack(2, 'spike', spike, 'step', step) AS (kind, size)"),
    )
    outliers = assign_episode_ids(
        materialize(unpivoted.filter("size IS NOT NULL")), [*keys, "kind"], "size"
    )
    episodes = outliers.groupBy(*keys, "kind", "episode").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("n_rows"),
        max_by("size", F.abs("size")).alias("size"),
    )
    return episodes.drop("episode")


def assign_episode_ids(
    outliers: DataFrame, keys: Sequence[str], size_col: str
) -> DataFrame:
    """Add an ``episode`` ID to materialised outliers. Same-sign rows adjacent in the source series share an ID."""
    continues_run = expr(
        f"follows.ts = previous_ts AND sign({size_col}) = sign(previous_{size_col})"
    )
    return SeriesOrder.measure(outliers, keys, ["ts"]).with_run_number(
        outliers, ["ts", "follows", size_col], continues_run, "episode"
    )


def rolling_medians(
    df: DataFrame, order: SeriesOrder, column: str, reach: int
) -> DataFrame:
    """Add the rolling median and MAD of ``column``, which must be non-null, over three windows.

    ``level`` and ``spread`` cover the current row and up to ``reach`` rows on each side. The ``_before`` columns
    cover the preceding ``reach`` rows, and the ``_after`` columns ``reach`` rows starting at the current one. Both
    are null for incomplete windows. ``follows`` holds the previous row's ordering columns and value.

    Spark's ``median`` does not support sliding frames, and sorting a collected window per row is many times
    slower than a vectorised sort per batch. Each task holds one batch regardless of series length.
    """
    chunks = spread(order.with_margins(df, reach, reach), *order.parts)
    lagged_df = chunks.withColumn(
        "follows", lag(struct(*order.by, column)).over(order.window)
    )
    passthrough_cols = [*df.columns, "follows"]
    compute_stats = partial(
        _compute_rolling_stats,
        parts=order.parts,
        kept=passthrough_cols,
        column=column,
        reach=reach,
    )
    result_ddl = ", ".join(f"{name} double" for name in _ROLLING_STAT_COLS)
    return map_partitions(
        lagged_df.sortWithinPartitions(*order.parts, *order.by),
        compute_stats,
        result_ddl,
        passthrough_cols,
    )


def _compute_rolling_stats(
    batches: Batches, parts: Sequence[str], kept: Sequence[str], column: str, reach: int
) -> Iterator[Columns]:
    """Yield each row's statistics once the next ``reach`` rows arrive, buffering ``reach`` rows of lookback."""
    compute_stats = partial(_measure, kept=kept, column=column, reach=reach)
    buffer, n_done = [], 0
    for batch, is_start in mark_group_starts(batches, parts):
        rows = pa.Table.from_batches(
            [*buffer, batch.append_column(_START_FLAG_COL, pa.array(is_start))]
        )
        n_ready = max(len(rows) - reach, n_done)
        yield compute_stats(rows, np.arange(n_done, n_ready))
        n_done = min(n_ready, reach)
        buffer = rows.slice(n_ready - n_done).to_batches()
    if buffer:
        rows = pa.Table.from_batches(buffer)
        yield compute_stats(rows, np.arange(n_done, len(rows)))


def _measure(
    rows: pa.Table, due: np.ndarray, kept: Sequence[str], column: str, reach: int
) -> Columns:
    due = due[~column_to_numpy(rows, IS_OVERLAP)[due]]
    # Put all chunks in one array, with enough NaN padding that no window spans two chunks.
    positions = np.arange(len(rows)) + reach * (
        1 + np.cumsum(column_to_numpy(rows, _START_FLAG_COL))
    )
    padded = np.full(positions[-1] + reach + 1, np.nan)
    padded[positions] = column_to_numpy(rows, column)

    centred = _level_and_spread(
        sliding_window_view(padded, 2 * reach + 1)[positions[due] - reach], least=1
    )
    starts, inverse = np.unique(
        [positions[due] - reach, positions[due]], return_inverse=True
    )
    one_sided = _level_and_spread(
        sliding_window_view(padded, reach)[starts], least=reach
    )
    stats = zip(
        _ROLLING_STAT_COLS,
        (*centred, *one_sided[:, inverse[0]], *one_sided[:, inverse[1]]),
        strict=True,
    )
    passthrough = {name: rows[name].take(due) for name in kept}
    return passthrough | {
        name: pa.array(values, mask=np.isnan(values)) for name, values in stats
    }


def _level_and_spread(windows: np.ndarray, least: int) -> np.ndarray:
    """Return each window's median and MAD, ignoring NaNs. Both are NaN with fewer than ``least`` values."""
    n_values = np.count_nonzero(~np.isnan(windows), axis=1)
    row_idx = np.arange(len(windows))

    def median(values: np.ndarray) -> np.ndarray:
        sorted_values = np.sort(values, axis=1)
        return (
            sorted_values[row_idx, (n_values - 1) // 2]
            + sorted_values[row_idx, n_values // 2]
        ) / 2

    level = median(windows)
    return np.where(
        n_values >= least, [level, median(np.abs(windows - level[:, None]))], np.nan
    )
