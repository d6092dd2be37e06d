"""Alerts for vehicles that stop reporting, triggered by per-vehicle timeouts in Spark's keyed state.

Every on-time snapshot is a heartbeat. Consecutive heartbeats within the gap limit form a *session*, which
triggers an alert once the feed's clock shows that no on-time heartbeat can extend it. Sessions can be
merged in any order, so each task pre-aggregates its snapshots into sessions and even a high-volume vehicle
sends only a few rows to its state. The state usually holds one session, and none after an alert.
"""

from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridlens.functions.clock import MILLISECOND, to_micros
from gridlens.functions.numbers import finite_or_null
from gridlens.operators.arrow import Batches, Columns, map_partitions, column_to_numpy
from gridlens.streaming.job import StatefulJob
from gridlens.streaming.timeliness import ALLOWED_DELAY, is_late

SILENCE_LIMIT = timedelta(hours=3)

_SESSION_SCHEMA = (
    "first_seen long, last_seen long, snapshot_id long, area_id long, gauge_kwh double"
)
# The watermark lags the feed's clock so that Spark does not drop rows that arrive slightly out of order.
_ALLOWED_DELAY_MS = ALLOWED_DELAY // MILLISECOND


class ActivitySession(NamedTuple):
    """A session's first and last heartbeat times in epoch microseconds, with the fields of its latest snapshot."""

    first_seen: int
    last_seen: int
    snapshot_id: int
    area_id: int
    gauge_kwh: float


class SilenceAlerts(StatefulJob):
    """Appends a row to ``silences`` for each vehicle heartbeat that is not followed by another within ``limit``.

    An alert fires when an on-time row from any vehicle advances the clock past the limit plus the allowed delay,
    and is never retracted. Timeouts have millisecond precision, so deadlines are rounded up.
    """

    feeds = ("battery_snapshots",)

    def __init__(
        self, spark: SparkSession, folder: str, limit: timedelta = SILENCE_LIMIT
    ) -> None:
        super().__init__(spark, folder)
        self.limit = to_micros(limit)
        self.output = self.table("silences")

    def prepare(self, snapshots: DataFrame) -> DataFrame:
        heartbeats = snapshots.where(~is_late())
        sessions = map_partitions(
            heartbeats,
            partial(_sessionise_batches, limit=self.limit),
            f"vehicle_id long, clock long, {_SESSION_SCHEMA}",
        )
        timestamped = sessions.withColumn("clock", timestamp_millis("clock"))
        watermarked = timestamped.withWatermark(
            "clock", f"{_ALLOWED_DELAY_MS} milliseconds"
        )
        # PySpark converts each column to pandas once per vehicle, and timestamps cost four times as much as numbers.
        # Pass the session as one struct column, and the clock as microseconds with its watermark metadata.
        clock = unix_micros("clock").alias(
            "clock", metadata=watermarked.schema["clock"].metadata
        )
        by_vehicle = watermarked.select(
            "vehicle_id", clock, struct(*ActivitySession._fields).alias("spell")
        ).groupBy("vehicle_id")
        return by_vehicle.applyInPandasWithState(
            partial(_update_session_state, limit=self.limit),
            outputStructType=f"vehicle_id long, {_SESSION_SCHEMA}",
            stateStructType=f"spells array<struct<{_SESSION_SCHEMA}>>",
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )

    def finish(self, expired_sessions: DataFrame) -> DataFrame:
        return expired_sessions.select(
            "vehicle_id",
            timestamp_micros("last_seen").alias("last_seen_ts"),
            timestamp_micros(col("last_seen") + self.limit).alias("due_ts"),
            "area_id",
            finite_or_null("gauge_kwh").alias("gauge_kwh"),
        )


def _sessionise_batches(batches: Batches, limit: int) -> Iterator[Columns]:
    """Yield the sessions in each batch, with each session's latest arrival time in milliseconds as ``clock``."""
    for batch in batches:
        heartbeats = batch.sort_by(
            [(name, "ascending") for name in ("vehicle_id", "ts", "snapshot_id")]
        )
        vehicle_ids = column_to_numpy(heartbeats, "vehicle_id")
        timestamps = column_to_numpy(heartbeats, "ts")
        is_session_end = np.append(
            (vehicle_ids[1:] != vehicle_ids[:-1]) | (np.diff(timestamps) > limit), True
        )
        first_idx, last_idx = np.flatnonzero(
            np.roll(is_session_end, 1)
        ), np.flatnonzero(is_session_end)
        yield {
            "clock": _ceil_to_ms(
                np.maximum.reduceat(
                    column_to_numpy(heartbeats, "received_at"), first_idx
                )
            ),
            "first_seen": timestamps[first_idx],
            "last_seen": timestamps[last_idx],
            "gauge_kwh": column_to_numpy(heartbeats, "gauge_kwh")[last_idx],
            **{
                name: heartbeats[name].take(last_idx)
                for name in ("vehicle_id", "snapshot_id", "area_id")
            },
        }


def _update_session_state(
    key: tuple[int], frames: Iterable[pd.DataFrame], state: GroupState, limit: int
) -> Iterator[pd.DataFrame]:
    """Merge a vehicle's new sessions into its state and emit the expired ones. Called on new data or a timeout."""

    def get_timeout_ms(session: ActivitySession) -> int:
        return (
            _ceil_to_ms(session.last_seen + limit + to_micros(ALLOWED_DELAY))
            - _ALLOWED_DELAY_MS
        )

    watermark = state.getCurrentWatermarkMs()
    sessions = (
        [ActivitySession(*session) for session in state.get[0]] if state.exists else []
    )
    for pdf in frames:
        incoming = [ActivitySession(**session) for session in pdf["spell"].tolist()]
        # An incoming session can already be expired only if the feed violated arrival order.
        sessions = _merge_sessions(
            [
                *sessions,
                *[
                    session
                    for session in incoming
                    if get_timeout_ms(session) >= watermark
                ],
            ],
            limit,
        )

    expired = [session for session in sessions if get_timeout_ms(session) < watermark]
    if pending := sessions[len(expired) :]:
        state.update(([tuple(session) for session in pending],))
        state.setTimeoutTimestamp(get_timeout_ms(pending[0]))
    elif state.exists:
        state.remove()
    if expired:
        yield pd.DataFrame(
            [(*key, *session) for session in expired],
            columns=["vehicle_id", *ActivitySession._fields],
        )


def _merge_sessions(
    sessions: list[ActivitySession], limit: int
) -> list[ActivitySession]:
    """Merge sessions that overlap or are at most ``limit`` apart, and return them in time order."""
    merged: list[ActivitySession] = []
    for session in sorted(sessions):
        if merged and session.first_seen - merged[-1].last_seen <= limit:
            latest = max(
                merged[-1], session, key=lambda s: (s.last_seen, s.snapshot_id)
            )
            merged[-1] = latest._replace(first_seen=merged[-1].first_seen)
        else:
            merged.append(session)
    return merged


def _ceil_to_ms(micros: np.ndarray | int) -> np.ndarray | int:
    """Convert microseconds to milliseconds, rounding up."""
    return -(-micros // to_micros(MILLISECOND))
