"""Running balance that is clamped between zero and an upper bound after every step.

This cannot be expressed as a window function, because each clamp affects all later rows. However, every
step is a map ``x -> clip(x + shift, low, high)``, and such maps are closed under composition. Each chunk
of a long series is therefore reduced to one map, a prefix scan over those maps gives each chunk's opening
balance, and all chunks are then processed in parallel.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import BooleanType, DoubleType, StructType

from gridlens.operators.arrow import (
    Columns,
    map_groups,
    mark_group_starts,
    scalar,
    column_to_numpy,
)
from gridlens.operators.cuts import CHUNK
from gridlens.operators.ordered import SeriesOrder
from gridlens.runtime import spread


def clamped_balance(
    df: DataFrame,
    order: SeriesOrder,
    kept: Sequence[str],
    change: Column,
    ceiling: Column,
    opening: Column,
    ends: str | None = None,
) -> DataFrame:
    """Return the ``kept`` columns, each row's ``balance`` after ``change``, and the amount actually ``applied``.

    ``kept`` must include the columns of ``order``, which must be non-null. ``ceiling`` and ``opening`` must be
    constant within a series. ``ends`` names an optional flag column that is true for the last row of each
    series, and otherwise only at the end of a chunk or an Arrow batch.
    """
    schema = (
        StructType([df.schema[name] for name in kept])
        .add("balance", DoubleType())
        .add("applied", DoubleType())
    )
    if ends:
        schema = schema.add(ends, BooleanType())
    steps = df.select(
        *kept, change.alias("_shift"), ceiling.alias("_high"), opening.alias("_opening")
    )
    if order.is_cut:
        steps = order.with_carry(
            steps, _chunk_opening_balances(steps, order), col("_carried")
        )
        steps = steps.withColumn("_opening", coalesce("_carried", "_opening")).drop(
            "_carried"
        )
    sorted_df = spread(steps, *order.parts, finer=order.finer).sortWithinPartitions(
        *order.parts, *order.by
    )
    return sorted_df.mapInArrow(
        partial(_accumulate_balances, parts=order.parts, kept=kept, ends=ends), schema
    )


def _chunk_opening_balances(steps: DataFrame, order: SeriesOrder) -> DataFrame:
    chunks = order.long_series(steps).select(
        *order.parts, *order.by, "_shift", "_high", "_opening"
    )
    chunk_maps = map_groups(
        chunks,
        order.parts,
        partial(_reduce_chunk, by=order.by),
        "_shift double, _low double, _high double, _opening double",
        order.finer,
    )
    return map_groups(
        chunk_maps,
        order.keys,
        _compute_opening_balances,
        f"{CHUNK} int, _carried double",
    )


def _compose_prefix_maps(
    shift: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compose each map with all preceding maps, using a prefix scan that doubles its stride on every pass."""
    shift = shift.astype(float)
    low = low.astype(float)
    high = high.astype(float)
    stride = 1
    # A map with equal bounds is constant, so earlier maps cannot affect it.
    while stride < len(shift) and (low[stride:] < high[stride:]).any():
        later_shift = shift[stride:]
        bounds = (low[stride:], high[stride:])
        low[stride:], high[stride:] = (
            np.clip(low[:-stride] + later_shift, *bounds),
            np.clip(high[:-stride] + later_shift, *bounds),
        )
        shift[stride:] = shift[:-stride] + later_shift
        stride *= 2
    return shift, low, high


def _bounded_shift(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Cap the magnitude of each change at the ceiling. Larger changes have the same effect but lose precision."""
    high = column_to_numpy(rows, "_high")
    return np.clip(column_to_numpy(rows, "_shift"), -high, high)


def _reduce_chunk(chunk: pa.Table, by: Sequence[str]) -> Columns:
    chunk = chunk.sort_by([(name, "ascending") for name in by])
    shift, low, high = _compose_prefix_maps(
        _bounded_shift(chunk), np.zeros(chunk.num_rows), column_to_numpy(chunk, "_high")
    )
    return {
        "_shift": shift[-1:],
        "_low": low[-1:],
        "_high": high[-1:],
        "_opening": [scalar(chunk, "_opening")],
    }


def _compute_opening_balances(maps: pa.Table) -> Columns:
    maps, opening = maps.sort_by(CHUNK), scalar(maps, "_opening")
    shift, low, high = _compose_prefix_maps(
        column_to_numpy(maps, "_shift"),
        column_to_numpy(maps, "_low"),
        column_to_numpy(maps, "_high"),
    )
    closing_balances = np.clip(opening + shift, low, high)
    return {
        CHUNK: maps[CHUNK],
        "_carried": np.concatenate([[opening], closing_balances[:-1]]),
    }


def _accumulate_balances(
    batches: Iterable[pa.RecordBatch],
    parts: Sequence[str],
    kept: Sequence[str],
    ends: str | None,
) -> Iterator[pa.RecordBatch]:
    carried_balance = 0.0
    for batch, is_start in mark_group_starts(batches, parts):
        shift = _bounded_shift(batch)
        ceiling = column_to_numpy(batch, "_high")
        opening = column_to_numpy(batch, "_opening").astype(float)
        if not is_start[0]:
            is_start[0], opening[0] = True, carried_balance
        # Make each group's first step a constant map, so the previous series cannot leak into it.
        first_balance = np.clip(opening + shift, 0, ceiling)
        _, balance, _ = _compose_prefix_maps(
            shift,
            np.where(is_start, first_balance, 0),
            np.where(is_start, first_balance, ceiling),
        )
        applied = balance - np.where(is_start, opening, np.roll(balance, 1))
        carried_balance = balance[-1]
        result = batch.select(kept).append_column("balance", pa.array(balance))
        result = result.append_column("applied", pa.array(applied))
        yield (
            result.append_column(ends, pa.array(np.append(is_start[1:], True)))
            if ends
            else result
        )
