"""Arrow helpers for applying NumPy functions to bounded groups and record batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from gridlens.runtime import spread

Batches = Iterable[pa.RecordBatch]
Columns = dict[str, Any]
Rows = pa.Table | pa.RecordBatch


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    result_ddl: str,
    partition_factor: int = 1,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that groups are bounded in size.

    The result has the key columns followed by the columns declared in ``result_ddl``. A group for
    which ``func`` returns no columns produces no rows. A higher ``partition_factor`` uses more
    partitions, making it less likely that several expensive groups land in the same task.
    """
    schema, arrow_schema = _output_schema(df, keys, result_ddl)

    def process_group(group: pa.Table) -> pa.Table:
        return _build_keyed_table(group, keys, func(group), arrow_schema)

    return (
        spread(df, *keys, finer=partition_factor)
        .groupBy(*keys)
        .applyInArrow(process_group, schema)
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    result_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each cogroup as in :func:`map_groups`, skipping keys missing from either DataFrame."""
    schema, arrow_schema = _output_schema(left, keys, result_ddl)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        columns = (
            func(left_group, right_group)
            if left_group.num_rows and right_group.num_rows
            else {}
        )
        return _build_keyed_table(left_group, keys, columns, arrow_schema)

    # toDF assigns new expression IDs, avoiding ambiguous columns when both sides derive from the same DataFrame.
    grouped = [
        spread(side.toDF(*side.columns), *keys).groupBy(*keys) for side in (left, right)
    ]
    return grouped[0].cogroup(grouped[1]).applyInArrow(process_cogroup, schema)


def map_rows(
    df: DataFrame,
    keep: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    result_ddl: str,
    batch_size: int,
) -> DataFrame:
    """Compute the ``result_ddl`` columns for up to ``batch_size`` rows per call, passing ``keep`` columns through."""
    schema, arrow_schema = _output_schema(df, keep, result_ddl)

    def process_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, batch_size):
            columns = {name: batch[name] for name in keep} | func(batch)
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    result_ddl: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield both the ``keep`` and ``result_ddl`` columns."""
    schema, arrow_schema = _output_schema(df, keep, result_ddl)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield from pa.Table.from_pydict(columns, schema=arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def create_small_df(
    spark: SparkSession, rows: Sequence[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as settings or weights, using Arrow to avoid a Python task."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def slice_batches(batches: Batches, rows: int) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def coalesce_batches(batches: Batches, rows: int) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``rows`` rows. The last table may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.Table]:
    """Rebatch a partition sorted by ``key`` so that all rows for a key are in the same table."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        keys = column_to_numpy(batch, key)
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (
            buffer and column_to_numpy(buffer[0], key)[0] != keys[0]
        ):
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def mark_group_starts(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each batch with a mask of the rows that start a group. Input must be sorted by non-null ``keys``."""
    previous_key = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        columns = [column_to_numpy(batch, name) for name in keys]
        is_start = np.zeros(batch.num_rows, dtype=bool)
        for column in columns:
            is_start[1:] |= column[1:] != column[:-1]
        is_start[0] = [column[0] for column in columns] != previous_key
        previous_key = [column[-1] for column in columns]
        yield batch, is_start


def column_to_numpy(rows: Rows, name: str) -> np.ndarray:
    """Convert a column to a NumPy array, which may be read-only. Timestamps become epoch microseconds."""
    return _to_numpy(rows[name])


def scalar(rows: Rows, name: str) -> Any:
    """Return the first value of a column."""
    return rows[name][0].as_py()


def column_to_matrix(rows: Rows, name: str) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    column = rows[name]
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return _to_numpy(column.flatten()).reshape(len(column), -1)


def matrix_to_column(values: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. This is the inverse of :func:`column_to_matrix`."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def _to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    array = values.cast(pa.int64()) if pa.types.is_timestamp(values.type) else values
    return array.to_numpy(zero_copy_only=False)


def _output_schema(
    df: DataFrame, kept: Sequence[str], result_ddl: str
) -> tuple[StructType, pa.Schema]:
    fields = [StructField(name, df.schema[name].dataType) for name in kept]
    schema = StructType(fields + StructType.fromDDL(result_ddl).fields)
    return schema, to_arrow_schema(schema)


def _build_keyed_table(
    group: pa.Table, keys: Sequence[str], columns: Columns, schema: pa.Schema
) -> pa.Table:
    if not columns:
        return schema.empty_table()
    first_row_idx = np.zeros(len(next(iter(columns.values()))), dtype=np.int64)
    key_columns = {name: group[name].slice(0, 1).take(first_row_idx) for name in keys}
    return pa.Table.from_pydict(key_columns | columns, schema=schema)
