"""Streaming jobs that buffer rows until their results are final.

Rows are buffered in a table until the watermark passes their event time (see :mod:`gridlens.streaming.timeliness`).
Unlike Spark's state store, a table retains late rows for inspection and can be flushed when a feed ends.
It also allows reuse of the batch operators, which spread a skewed vehicle or area across tasks where
keyed state would process it in a single task.
"""

from abc import abstractmethod
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from gridlens.functions.clock import to_micros
from gridlens.streaming.job import StreamJob
from gridlens.streaming.timeliness import ALLOWED_DELAY, IDLE_TIMEOUT, is_late

ACCEPTED = "accepted"


@dataclass(frozen=True)
class Progress:
    """Job progress, stored with each output commit. Timestamps are epoch microseconds.

    ``horizon`` is the watermark: everything before it is final. ``waiting`` lists the batches with pending rows.
    """

    clocks: dict[str, int] = field(default_factory=dict)
    horizon: int | None = None
    waiting: list[int] = field(default_factory=list)
    n_late: int = 0
    is_closed: bool = False


class WatermarkJob(StreamJob):
    """Appends final results to ``output``, and pending or rejected rows to ``arrivals``, partitioned by ``verdict``.

    Rows finalised in the batch they arrive in are never buffered, which covers nearly all rows during catch-up.
    Every feed must first pass through :meth:`with_verdict`. The watermark advances in multiples of ``step``.
    """

    step: ClassVar[timedelta] = timedelta(microseconds=1)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.arrivals = self.table("arrivals", partition_by=["verdict"])

    @abstractmethod
    def compute(self, finalised: DataFrame, version: int) -> DataFrame:
        """Compute the output for the accepted rows in a newly finalised time range."""

    def remember(self, finalised: DataFrame, version: int) -> None:
        """Save any state that later time ranges need from this one under ``version``."""

    @staticmethod
    def with_verdict(
        stream: DataFrame, feed: str, rejection_reason: Column | None = None
    ) -> DataFrame:
        """Add the ``feed`` name and a ``verdict`` column: ``late``, the job's rejection reason, or ``accepted``."""
        verdict = coalesce(
            when(is_late(), "late"), lit(rejection_reason).cast("string"), lit(ACCEPTED)
        )
        return stream.withColumns({"feed": lit(feed), "verdict": verdict})

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._progress_before(None).is_closed and batch_id not in self.arrivals:
            raise RuntimeError(
                f"The job in {self.folder} was closed and takes no more rows."
            )
        previous = self._progress_before(batch_id)
        is_accepted = col("verdict") == ACCEPTED
        # An on-time row can be behind the watermark only if its feed violated arrival order or was considered idle.
        is_out_of_order = is_accepted & (unix_micros("ts") < lit(previous.horizon))
        classified = batch.withColumn(
            "verdict", when(is_out_of_order, "out_of_order").otherwise(col("verdict"))
        ).persist()
        try:
            self._take(classified, batch_id, previous)
        finally:
            classified.unpersist()

    def close(self) -> None:
        last_commit = self.arrivals.latest()
        if last_commit is None:
            return
        if last_commit.version not in self.output:
            raise RuntimeError(
                f"The job in {self.folder} has an unfinished batch. Resume it before closing."
            )
        previous = self._progress_before(last_commit.version + 1)
        pending = self._accepted(previous.waiting, since=previous.horizon)
        self._settle(
            pending,
            last_commit.version + 1,
            Progress(n_late=previous.n_late, is_closed=True),
        )

    def outlook(self) -> DataFrame:
        """Return the final output plus provisional results for pending rows. Overwrites the ``provisional`` table."""
        progress = self._progress_before(None)
        final = self.result()
        pending = self._accepted(progress.waiting, since=progress.horizon)
        provisional = self.compute(pending, self.output.latest().version + 1).select(
            *final.columns
        )
        return final.union(self.table("provisional").replace(provisional).read())

    def set_aside(self) -> DataFrame:
        """Return the rejected rows, with the reason in ``verdict``."""
        return self.arrivals.read().filter(col("verdict") != ACCEPTED)

    def n_late(self) -> int:
        """Return the number of late rows received so far."""
        return self._progress_before(None).n_late

    def _take(self, classified: DataFrame, batch_id: int, previous: Progress) -> None:
        is_accepted = col("verdict") == ACCEPTED
        last_ts, n_late, *max_arrival_times = classified.agg(
            F.max(when(is_accepted, unix_micros("ts"))),
            count_if(col("verdict") == "late"),
            *[
                F.max(when(col("feed") == feed, unix_micros("received_at")))
                for feed in self.feeds
            ],
        ).first()
        clocks = dict(previous.clocks)
        for feed, arrival_time in zip(self.feeds, max_arrival_times, strict=True):
            if arrival_time is not None:
                clocks[feed] = max(arrival_time, clocks.get(feed, arrival_time))
        horizon = self._horizon(clocks) if clocks else None

        is_final = (
            lit(False)
            if horizon is None
            else col("ts") < timestamp_micros(lit(horizon))
        )
        self.arrivals.append(
            classified.filter(~(is_accepted & is_final)), batch_id, last_ts=last_ts
        )
        pending_ids = [
            version
            for version in (*previous.waiting, batch_id)
            if self._reaches(version, horizon)
        ]
        accepted = (
            classified.filter(is_accepted)
            .drop("verdict")
            .unionByName(self._accepted(previous.waiting, previous.horizon))
        )
        self._settle(
            accepted.filter(is_final),
            batch_id,
            Progress(clocks, horizon, pending_ids, previous.n_late + n_late),
        )

    def _horizon(self, clocks: dict[str, int]) -> int:
        idle_cutoff = max(clocks.values()) - to_micros(IDLE_TIMEOUT)
        slowest_clock = max(
            min(clocks.get(feed, idle_cutoff) for feed in self.feeds), idle_cutoff
        )
        return (
            (slowest_clock - to_micros(ALLOWED_DELAY))
            // to_micros(self.step)
            * to_micros(self.step)
        )

    def _accepted(self, batch_ids: list[int], since: int | None) -> DataFrame:
        df = (
            self.arrivals.read_appended(batch_ids)
            .filter(col("verdict") == ACCEPTED)
            .drop("verdict")
        )
        return (
            df
            if since is None
            else df.filter(col("ts") >= timestamp_micros(lit(since)))
        )

    def _settle(self, finalised: DataFrame, version: int, progress: Progress) -> None:
        if version not in self.output:
            self.output.append(
                self.compute(finalised, version), version, **asdict(progress)
            )
        if not progress.is_closed:
            self.remember(finalised, version)

    def _progress_before(self, version: int | None) -> Progress:
        commit = self.output.latest(before=version)
        return Progress(**commit.notes) if commit else Progress()

    def _reaches(self, batch_id: int, horizon: int | None) -> bool:
        last_ts = self.arrivals.commit(batch_id).notes["last_ts"]
        return last_ts is not None and (horizon is None or last_ts >= horizon)
