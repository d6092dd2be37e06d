"""Backward as-of joins: match each timestamp to the latest measurement at or before it."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lead,
    least,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
)

from gridlens.functions.clock import SECOND, to_micros, slot_index
from gridlens.operators.cleaning import keep_last
from gridlens.operators.joins import join_skewed


def asof_join(
    events: DataFrame,
    measurements: DataFrame,
    keys: Sequence[str],
    event_id_col: str,
    tolerance: timedelta,
    name: str,
) -> DataFrame:
    """Join each event to its series' latest measurement at most ``tolerance`` earlier, as struct column ``name``.

    Measurements must be unique per key and ``ts``. Timestamps are bucketed by the tolerance, so a
    measurement can match in its own bucket and the next, until it is superseded. Each event joins only
    its own bucket, which avoids sorting the events by time.
    """
    payload = struct(*[column for column in measurements.columns if column not in keys])
    bucket = slot_index("ts", max(tolerance, SECOND))
    candidate_buckets = explode(array(bucket, bucket + 1)).alias("_bucket")
    bucketed = measurements.select(
        *keys, payload.alias(name), unix_micros("ts").alias("_from"), candidate_buckets
    )
    superseded_at = lead("_from").over(
        Window.partitionBy(*keys, "_bucket").orderBy("_from")
    )
    intervals = bucketed.withColumn(
        "_through", least(superseded_at - 1, col("_from") + to_micros(tolerance))
    )
    in_interval = unix_micros("ts").between(col("_from"), col("_through"))
    joined = join_skewed(
        events.withColumn("_bucket", bucket),
        intervals,
        [*keys, "_bucket"],
        event_id_col,
        "left",
        in_interval,
    )
    return joined.select(*events.columns, name)


def latest_per_tick(
    measurements: DataFrame, keys: Sequence[str], step: timedelta, tolerance: timedelta
) -> DataFrame:
    """Return each series' latest measurement at most ``tolerance`` before each grid timestamp ``tick_ts``.

    This turns an as-of join against regular ticks into an equi-join, and filters out measurements
    that cannot match any tick at scan time.
    """
    if tolerance >= step:
        raise ValueError("The tolerance must be shorter than the step between ticks.")
    micros_to_tick = pmod(-unix_micros("ts"), to_micros(step))
    candidates = measurements.filter(micros_to_tick <= to_micros(tolerance))
    aligned = candidates.withColumn(
        "tick_ts", timestamp_micros(unix_micros("ts") + micros_to_tick)
    )
    return keep_last(aligned, [*keys, "tick_ts"], ["ts"])
