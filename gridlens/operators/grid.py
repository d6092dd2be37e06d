"""Time series on a regular time grid.

On a grid, a *block* of consecutive slots holds a bounded number of rows, so long series can be
partitioned by slot index alone.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence

from gridlens.functions.clock import floor_div, slot_index, slot_start
from gridlens.operators.ordered import IS_OVERLAP
from gridlens.runtime import spread, task_rows

SLOT = "_slot"
BLOCK = "_block"
_RANGE_CHUNK_SIZE = 4096


def explode_range(
    df: DataFrame, first: Column, last: Column, name: str, partition_factor: int = 1
) -> DataFrame:
    """Repeat each row for every integer from ``first`` through ``last``, as column ``name``.

    Ranges are split into chunks, so a long range neither builds a large array nor runs in a single task.
    The chunks are repartitioned into ``partition_factor`` times the session's shuffle partitions.
    """
    chunks = df.withColumn(
        "_from", explode(sequence(first, last, lit(_RANGE_CHUNK_SIZE)))
    )
    numbers = sequence("_from", least(col("_from") + _RANGE_CHUNK_SIZE - 1, last))
    return (
        spread(chunks, *chunks.columns, finer=partition_factor)
        .withColumn(name, explode(numbers))
        .drop("_from")
    )


def time_spine(extents: DataFrame, step: timedelta) -> DataFrame:
    """Expand rows with ``start_ts`` and ``end_ts`` to one row per grid timestamp ``ts``, both ends inclusive."""
    slots = explode_range(
        extents, slot_index("start_ts", step), slot_index("end_ts", step), SLOT
    )
    return slots.withColumn("ts", slot_start(SLOT, step)).drop(
        SLOT, "start_ts", "end_ts"
    )


def time_extents(df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Return the ``start_ts`` and ``end_ts`` of each series, along with any ``extra_aggs``."""
    return df.groupBy(*keys).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), *extra_aggs
    )


def regular_grid(
    df: DataFrame, keys: Sequence[str], step: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Add a row of nulls for every missing slot within a series whose timestamps are aligned to the grid.

    ``extra_aggs`` are computed per series and repeated on each of its rows.
    """
    return time_spine(time_extents(df, keys, *extra_aggs), step).join(
        df, [*keys, "ts"], "left"
    )


def block_size(df: DataFrame, min_size: int) -> int:
    """Return the slots per block: small enough to balance tasks, and large enough to limit overlap overhead."""
    return max(task_rows(df.sparkSession) // 8, min_size, 1)


def with_blocks(df: DataFrame, lookback: int = 0, lookahead: int = 0) -> DataFrame:
    """Assign rows to a ``BLOCK`` by their ``SLOT``.

    Each block also gets copies of the rows up to ``lookback`` slots before it and up to
    ``lookahead`` slots after it, flagged with ``IS_OVERLAP``.
    """
    size = block_size(df, max(lookback, lookahead))
    blocks = sequence(
        floor_div(col(SLOT) - lookahead, size), floor_div(col(SLOT) + lookback, size)
    )
    return df.withColumn(BLOCK, explode(blocks)).withColumn(
        IS_OVERLAP, col(BLOCK) != floor_div(SLOT, size)
    )
