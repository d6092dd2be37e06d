"""Salted joins and row numbering for skewed keys.

Each key's rows are spread over as many salt values as the session has shuffle partitions. Both functions
read ``df`` twice, so it should be materialized or cheap to compute.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from gridlens.runtime import shuffle_partitions


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, deal_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` on a salted key, replicating each lookup row only to the salts its key has in ``df``."""
    salted = _with_salt(df, deal_by)
    replicated = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def salted_row_number(df: DataFrame, key: str, deal_by: str, name: str) -> DataFrame:
    """Number each key's rows consecutively from 0, ordered by salt (a hash of ``deal_by``), then ``deal_by``."""
    salted = _with_salt(df, deal_by)
    preceding_count = F.sum("count").over(
        Window.partitionBy(key).orderBy("_salt")
    ) - col("count")
    salt_offsets = (
        salted.groupBy(key, "_salt")
        .count()
        .select(key, "_salt", preceding_count.alias("_base"))
    )
    local_idx = row_number().over(Window.partitionBy(key, "_salt").orderBy(deal_by)) - 1
    return (
        salted.join(salt_offsets, [key, "_salt"])
        .withColumn(name, col("_base") + local_idx)
        .drop("_salt", "_base")
    )


def _with_salt(df: DataFrame, deal_by: str) -> DataFrame:
    return df.withColumn(
        "_salt", pmod(xxhash64(deal_by), lit(shuffle_partitions(df.sparkSession)))
    )
