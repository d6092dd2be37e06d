"""Joins for skewed data, where one join key may hold a large share of all rows.

Spark broadcasts the lookup side while it is small. Beyond that it shuffles both sides, and adaptive
query execution (AQE) splits a skewed partition, but only if both sides come straight from a shuffle
and the next step doesn't rely on the join's partitioning. Joining an aggregate back to its source
rows meets neither condition by itself.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    element_at,
    explode,
    floor,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from gridlens.functions.numbers import hash_sample_predicate
from gridlens.runtime import partition_multiplier, spread, task_rows

SALT_BUCKETS = 2**4
# Caps the broadcast list of skewed keys. Any key beyond the cap holds at most 1 / MAX_SKEWED_KEYS of the rows.
MAX_SKEWED_KEYS = 10_000
# The equivalent cap for hot keys that are inlined as literals in a query plan.
MAX_HOT_KEYS = 256

_SAMPLES_PER_TASK = 16
# A dimension table with more than this many tasks' worth of rows is never broadcast, however well its files compress.
_BROADCAST_TASKS = 16


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt: str = "ts",
) -> DataFrame:
    """Join a table that is far smaller than ``df``, such as one with a row per series, on salted keys.

    Each key's rows are bucketed by a hash of the ``salt`` column. This reduces skew directly, and meets
    both conditions for AQE to split the partitions further.
    """
    replicated = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    # A bitmask, unlike a modulo, is non-nullable, so no null filter is pushed into one branch of a shared scan.
    salted = df.withColumn("_salt", F.hash(salt).bitwiseAND(SALT_BUCKETS - 1))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt: str,
    how: str = "inner",
    also: Column | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join a table that is too large to replicate in full, on ``keys`` and the extra condition ``also``.

    Only keys that exceed the target rows per task are salted, each with as many buckets as it needs, and
    only their lookup rows are replicated. Counting them reads ``df`` a second time, which needs no extra
    scan if it comes from a shuffle. Rows with a null key match nothing, and are salted as well.

    Disable ``may_broadcast`` if a side takes far more memory than its file size suggests.
    """
    salt_counts = df.groupBy(*keys).agg(
        ceil(count("*") / task_rows(df.sparkSession)).alias("_salts")
    )
    skewed = broadcast(
        salt_counts.filter("_salts > 1")
        .orderBy(desc("_salts"), *keys)
        .limit(MAX_SKEWED_KEYS)
    )
    n_salts = coalesce("_salts", lit(1))
    has_key = reduce(operator.and_, [col(key).isNotNull() for key in keys])
    bucket = when(has_key, pmod(xxhash64(salt), n_salts)).otherwise(xxhash64(salt))
    left = df.join(skewed, list(keys), "left").select(
        *df.columns, coalesce(bucket, lit(0)).alias("_salt")
    )
    right = lookup_df.join(skewed, list(keys), "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    if not may_broadcast:
        right = right.hint("merge")

    aliases = {key: f"_fact_{key}" for key in (*keys, "_salt")}
    conditions = [col(key) == col(alias) for key, alias in aliases.items()] + (
        [] if also is None else [also]
    )
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        "_salt", "_salts", *aliases.values()
    )


def join_dimension(
    df: DataFrame, dim_df: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left-join a dimension table that has one row per key and grows with ``df``, such as the vehicles table.

    A small dimension is broadcast explicitly, as Spark might otherwise sort all of ``df`` in a fixed number of tasks.
    For a larger one, a small job finds the hot keys in a sample of ``df``, and only these are salted and replicated.
    A stream can't be sampled, so all its keys are salted. The sample also sets the partition count of a large join.
    """
    rows_per_task = task_rows(df.sparkSession)
    needs_shuffle = (
        dim_df.count() * (SALT_BUCKETS if df.isStreaming else 1)
        > _BROADCAST_TASKS * rows_per_task
    )
    if needs_shuffle:
        dim_df = dim_df.hint("merge")
    if df.isStreaming:
        return join_salted(df, dim_df, [key], "left", salt=row_id)
    if not needs_shuffle:
        return df.join(broadcast(dim_df), key, "left")

    stride, join_keys = rows_per_task // _SAMPLES_PER_TASK, [key]
    sample = df.filter(col(key).isNotNull() & hash_sample_predicate(stride, row_id))
    salt_counts = sample.groupBy(key).agg(
        floor(count("*") / _SAMPLES_PER_TASK).alias("_salts")
    )
    if hot_keys := dict(
        salt_counts.filter("_salts > 1").orderBy(desc("_salts"), key).take(MAX_HOT_KEYS)
    ):
        salts_by_key = map_from_arrays(
            lit(list(hot_keys)), lit(list(hot_keys.values()))
        )
        n_salts = when(
            col(key).isin(list(hot_keys)), element_at(salts_by_key, col(key))
        ).otherwise(1)
        dim_df = dim_df.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
        df, join_keys = df.withColumn("_salt", pmod(F.hash(row_id), n_salts)), [
            key,
            "_salt",
        ]
    if (partition_factor := partition_multiplier(sample, stride)) > 1:
        df, dim_df = (
            spread(side, *join_keys, finer=partition_factor) for side in (df, dim_df)
        )
        dim_df = dim_df.hint("merge")
    return df.join(dim_df, join_keys, "left").drop("_salt")
