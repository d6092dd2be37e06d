"""Deduplication and missing-value handling."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, min_by, struct

from gridlens.functions.numbers import bounded_mean, finite_or_null
from gridlens.operators.joins import join_salted


def keep_first(
    df: DataFrame, keys: Sequence[str], by: Sequence[str], count: str | None = None
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the lowest ``by`` even if its values are null.

    ``count`` names an optional column holding the number of input rows per key. This is an aggregation,
    so duplicates are combined before the shuffle regardless of how many there are.
    """
    return _deduplicate(df, keys, by, min_by, count)


def keep_last(
    df: DataFrame, keys: Sequence[str], by: Sequence[str], count: str | None = None
) -> DataFrame:
    """Deduplicate like :func:`keep_first`, but keep the row with the highest ``by``."""
    return _deduplicate(df, keys, by, max_by, count)


def nullify_non_finite(df: DataFrame, *columns: str) -> DataFrame:
    """Replace NaN and infinite values with null so that they do not propagate through sums."""
    return df.withColumns({name: finite_or_null(name) for name in columns})


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any of ``columns`` (all columns by default)."""
    return df.dropna(how="any", subset=None if columns is None else list(columns))


def impute_mean(
    df: DataFrame, keys: Sequence[str], column: str, row_id: str = "ts"
) -> DataFrame:
    """Fill nulls in ``column`` with the series mean and flag them as ``was_missing``.

    An all-null series stays null. The means are joined back rather than computed in a
    window, which would force each series into a single task.
    """
    means = df.groupBy(*keys).agg(bounded_mean(column).alias("_mean"))
    imputed_cols = {
        "was_missing": col(column).isNull(),
        column: coalesce(column, "_mean"),
    }
    return (
        join_salted(df, means, keys, "left", salt=row_id)
        .withColumns(imputed_cols)
        .drop("_mean")
    )


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    agg_fn: Callable[[str, Column], Column],
    count: str | None,
) -> DataFrame:
    # A plain ordering column allows hash aggregation; a struct forces sort-based aggregation.
    sort_key = col(by[0]) if len(by) == 1 else struct(*by)
    agg_exprs = [
        agg_fn(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    if count:
        agg_exprs.append(F.count("*").alias(count))
    return df.groupBy(*keys).agg(*agg_exprs)
