"""Streaming jobs that handle arbitrarily late data by recomputing the groups affected by each batch.

Keyed state would have to retain every row indefinitely. An append-only log stores the rows cheaply
instead, and each batch reads back only the days it affects.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, date_from_unix_date, lit, unix_date

from gridlens.functions.clock import utc_date
from gridlens.sources.table import Table
from gridlens.streaming.job import StreamJob

DAY = "day"


def append_by_day(log: Table, df: DataFrame, version: int) -> list[int]:
    """Append rows with a ``DAY`` column, record their distinct epoch days in the commit, and return those days.

    Sorting enables Parquet data skipping without the small files that partitioning by day would create.
    """
    log.append(df.sortWithinPartitions(DAY), version, days=collect_set(unix_date(DAY)))
    return log.commit(version).notes["days"]


def read_days(log: Table, days: list[int], before: int) -> DataFrame:
    """Read all rows for ``days`` committed before version ``before``. May include rows for days in between."""
    versions = [
        commit.version
        for commit in log.commits(before)
        if not set(days).isdisjoint(commit.notes["days"])
    ]
    start_date, end_date = (
        date_from_unix_date(lit(agg_func(days, default=0))) for agg_func in (min, max)
    )
    return log.read_appended(versions).filter(col(DAY).between(start_date, end_date))


class GroupRecomputeJob(StreamJob):
    """Appends each batch to the ``history`` table and replaces the affected groups in ``output``.

    A group is identified by the output table's key and must fall within one UTC day. Prepared rows
    must include ``ts`` and the key columns.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.history = self.table("history")

    @abstractmethod
    def compute(self, df: DataFrame) -> DataFrame:
        """Compute the output from the full history of the affected groups. Groups with no output are deleted."""

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        key_cols = self.output.key
        days = append_by_day(
            self.history, batch.withColumn(DAY, utc_date("ts")), batch_id
        )
        affected_keys = (
            self.history.read_appended([batch_id]).select(*key_cols).distinct()
        )
        group_history = read_days(self.history, days, before=batch_id + 1).join(
            affected_keys, key_cols, "left_semi"
        )
        recomputed = self.compute(group_history)
        value_col = next(name for name in recomputed.columns if name not in key_cols)
        changes = affected_keys.join(recomputed, key_cols, "left").select(
            *recomputed.columns
        )
        self.output.upsert(changes, batch_id, remove=col(value_col).isNull())
