"""Range partitioning of long series into *chunks* with roughly equal row counts.

Chunk boundaries are quantiles of a small sample of each series' rows. Unlike fixed time intervals,
they adapt to skewed data, even when rows are concentrated at a single timestamp.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    row_number,
    struct,
    when,
)

from gridlens.functions.numbers import hash_sample_predicate
from gridlens.runtime import materialize, task_rows

CHUNK = "_chunk"
SERIES = "_series"
# Caps the number of boundaries and the size of every broadcast per-chunk table. Past this limit, chunks grow instead.
MAX_BOUNDARIES = 50_000

_SAMPLES_PER_CHUNK = 16
_FAN_OUT = 16


@dataclass(frozen=True, eq=False)
class ChunkBoundaries:
    """Chunk boundaries for all long series, indexed so that a row's chunk is found in a few broadcast joins.

    Each row of ``pages`` lists up to 15 boundaries of one series, spaced ``_span`` chunks apart starting from
    chunk ``_from``. Each join narrows the range of candidate chunks by a factor of 16.
    """

    keys: Sequence[str]
    by: Sequence[str]
    pages: DataFrame
    most: int
    may_be_long: Column

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        by: Sequence[str],
        identity: Sequence[str],
    ) -> ChunkBoundaries | None:
        """Compute the chunk boundaries for ``df``, or return None if no series needs splitting.

        Rows are sampled by a hash of ``identity``, which Catalyst evaluates at the scan, before any deduplication.
        """
        stride = max(task_rows(df.sparkSession) // _SAMPLES_PER_CHUNK, 1)
        while True:
            samples = df.filter(hash_sample_predicate(stride, *identity))
            boundary_counts = samples.groupBy(*keys).agg(
                floor(count("*") / _SAMPLES_PER_CHUNK).alias("_cuts")
            )
            long_series = boundary_counts.filter(col("_cuts") > 1).take(MAX_BOUNDARIES)
            counts = [series["_cuts"] for series in long_series]
            if sum(counts) <= MAX_BOUNDARIES:
                break
            stride *= math.ceil(sum(counts) / MAX_BOUNDARIES)
        if not long_series:
            return None
        # Unlike a join, an IN filter is pushed down to the scan.
        may_be_long = (
            col(keys[0]).isin([series[0] for series in long_series])
            | col(keys[0]).isNull()
        )
        samples = samples.filter(may_be_long).select(
            struct(*keys).alias(SERIES), struct(*by).alias("mark")
        )
        return cls(
            keys,
            by,
            materialize(_build_boundary_pages(samples, max(counts))),
            max(counts),
            may_be_long,
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add a ``CHUNK`` column: the number of boundaries at or before each row in its series."""
        sort_key = struct(*self.by)
        # Unrolling these comparisons would generate a method too large for the JVM to compile.
        n_preceding = coalesce(
            array_size(F.filter("_cuts", lambda boundary: boundary <= sort_key)), lit(0)
        )
        df = df.withColumn(CHUNK, lit(0))
        for span in reversed(_level_spans(self.most)):
            joined = join_by_chunk(
                df, self.pages.filter(col("_span") == span), self.keys, "_from"
            )
            df = joined.withColumn(CHUNK, col(CHUNK) + span * n_preceding).select(
                *df.columns
            )
        return df

    def long_series(self, df: DataFrame) -> DataFrame:
        """Filter to the series that were split, and label each row with its chunk."""
        rows = df.filter(self.may_be_long)
        if len(self.keys) > 1:
            rows = rows.join(
                broadcast(self.pages.select(SERIES)),
                same_series(self.keys),
                "left_semi",
            )
        return self.label(rows)


def same_series(keys: Sequence[str]) -> Column:
    """Build the join condition for a ``SERIES`` column. Struct equality is null-safe, so null keys are chunked too."""
    return struct(*keys) == col(SERIES)


def join_by_chunk(
    labelled_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], chunk_col: str
) -> DataFrame:
    """Left-join a small lookup table keyed by ``SERIES`` and the chunk number in ``chunk_col``.

    Spark allocates a full memory page (up to 64 MB) for even a tiny broadcast table unless its key fits in 64 bits.
    The join key is therefore the chunk plus a 32-bit hash of the series, and matches are verified on the series itself.
    """
    row_series = struct(*keys)
    lookup_series = col(SERIES)
    # Cast first, because equal values of different types hash differently.
    lookup_hash = F.hash(
        *[lookup_series[key].try_cast(labelled_df.schema[key].dataType) for key in keys]
    )
    # Use between(), because an equality check would become part of the join key.
    condition = (
        (F.hash(*keys) == lookup_hash)
        & (col(CHUNK) == col(chunk_col))
        & row_series.between(lookup_series, lookup_series)
    )
    return labelled_df.join(broadcast(lookup_df), condition, "left")


def _level_spans(max_boundaries: int) -> list[int]:
    return [
        _FAN_OUT**level
        for level in range(max_boundaries.bit_length())
        if _FAN_OUT**level <= max_boundaries
    ]


def _build_boundary_pages(samples: DataFrame, max_boundaries: int) -> DataFrame:
    window = Window.partitionBy(SERIES)
    boundary_index = (col("rank") / _SAMPLES_PER_CHUNK).cast("int")
    span = coalesce(
        *[
            when(boundary_index % span == 0, span)
            for span in reversed(_level_spans(max_boundaries))
        ]
    )
    return (
        samples.withColumns(
            {
                "rank": row_number().over(window.orderBy("mark")),
                "n": count("*").over(window),
            }
        )
        .filter(
            (col("rank") % _SAMPLES_PER_CHUNK == 0)
            & (col("n") >= 2 * _SAMPLES_PER_CHUNK)
        )
        .groupBy(
            SERIES,
            span.alias("_span"),
            (boundary_index - boundary_index % (span * _FAN_OUT)).alias("_from"),
        )
        .agg(collect_list("mark").alias("_cuts"))
    )
