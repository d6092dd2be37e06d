"""Mergeable summaries per series and period, which give statistics for any range of periods without the raw rows.

Count, mean, standard deviation, min and max merge exactly. Quartiles come from KLL sketches (Karnin, Lang
and Liberty, 2016), whose rank error doesn't grow however many of them are merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    max_by,
    var_pop,
)

from gridlens.functions.numbers import bounded_mean
from gridlens.operators.profiling import QUARTILES

# A sketch retains about three times this many values, or 50 kB. With 99% confidence its rank error is at most
# 0.14% of the rows, and the probability of a 0.5% error is negligible.
SKETCH_SIZE = 2048


def summarise(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute one summary of ``column`` per key. Nulls are not counted, so ``n`` may be 0.

    Rows are partially aggregated on the map side, so a skewed key shuffles only one sketch per task.
    """
    return df.groupBy(*keys).agg(
        count(column).alias("n"),
        bounded_mean(column).alias("mean"),
        var_pop(column).alias("variance"),
        F.min(column).alias("min"),
        F.max(column).alias("max"),
        kll_sketch_agg_double(column, SKETCH_SIZE).alias("sketch"),
    )


def describe_merged(
    summaries: DataFrame, keys: Sequence[str], suffix: str
) -> DataFrame:
    """Merge each key's summaries into statistics with the same columns as :func:`profiling.describe`."""
    non_empty = summaries.filter("n > 0")
    with_pivot = non_empty.withColumn(
        "_pivot", max_by("mean", "n").over(Window.partitionBy(*keys))
    )
    merged = with_pivot.groupBy(*keys).agg(
        *[agg.alias(name) for name, agg in _merge_aggregates().items()]
    )
    return merged.select(*keys, *_statistic_columns(suffix))


def describe_ranges(
    summaries: DataFrame, keys: Sequence[str], period: str, suffix: str
) -> DataFrame:
    """Compute statistics for every range of a key's periods, from ``first_<period>`` through ``last_<period>``.

    Each range extends the previous one by a single merge. The number of periods per key is bounded by the calendar.
    """
    non_empty = summaries.filter("n > 0")
    start_col = f"first_{period}"
    starts = non_empty.select(
        *keys, col(period).alias(start_col), col("mean").alias("_pivot")
    )
    running_window = Window.partitionBy(*keys, start_col).orderBy(period)
    ranges = non_empty.join(starts, list(keys)).filter(col(period) >= col(start_col))
    merged = ranges.withColumns(
        {name: agg.over(running_window) for name, agg in _merge_aggregates().items()}
    )
    return merged.select(
        *keys,
        start_col,
        col(period).alias(f"last_{period}"),
        *_statistic_columns(suffix),
    )


def _merge_aggregates() -> dict[str, Column]:
    """Return the aggregates that merge summaries.

    Sums are centred on ``_pivot``, one of the means, to avoid catastrophic cancellation.
    """
    offset = col("mean") - col("_pivot")
    return {
        "_n": F.sum("n"),
        "_origin": first("_pivot"),
        "_sum": F.sum(col("n") * offset),
        "_squares": F.sum(col("n") * (col("variance") + offset * offset)),
        "_min": F.min("min"),
        "_max": F.max("max"),
        "_sketch": kll_merge_agg_double("sketch", SKETCH_SIZE),
    }


def _statistic_columns(suffix: str) -> list[Column]:
    stats = {
        "mean": expr("_origin + _sum / _n"),
        "std": expr(
            "sqrt(try_divide(greatest(_squares - _sum * _sum / _n, 0), _n - 1))"
        ),
        "min": col("_min"),
        **{
            name: kll_sketch_get_quantile_double("_sketch", lit(q))
            for name, q in QUARTILES.items()
        },
        "max": col("_max"),
    }
    return [
        col("_n").alias("n"),
        *[stat.alias(f"{name}_{suffix}") for name, stat in stats.items()],
    ]
