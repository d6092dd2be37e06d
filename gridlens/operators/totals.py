"""Grouped sums over high-cardinality keys that may also be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

from gridlens.runtime import spread

_MERGE_BUCKETS = 16


def sum_groups(
    df: DataFrame,
    keys: Sequence[str],
    sums: Sequence[Column],
    row_id: str,
    partition_factor: int,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the aliased ``sums`` and counts per key, in ``partition_factor`` times the session's shuffle partitions.

    Spark merges its partial sums in a fixed number of tasks, however many groups there are. If more tasks are needed,
    aggregation runs in two stages: rows are salted by ``row_id`` and summed, then the partial sums are merged by key.
    ``extra_cols`` must be constant within a group, and are passed through to the result.
    """
    group_cols = [*keys, *extra_cols]
    if partition_factor == 1:
        return df.groupBy(*group_cols).agg(*sums)
    salted = spread(
        df.withColumn("_lane", pmod(xxhash64(row_id), _MERGE_BUCKETS)),
        *keys,
        "_lane",
        finer=partition_factor
    )
    partial_sums = salted.groupBy(*group_cols, "_lane").agg(*sums).drop("_lane")
    totals = [
        F.sum(name).alias(name)
        for name in partial_sums.columns
        if name not in group_cols
    ]
    return (
        spread(partial_sums, *keys, finer=partition_factor)
        .groupBy(*group_cols)
        .agg(*totals)
    )
