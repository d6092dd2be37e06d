"""UTC time bucketing and calendar fields.

All values are derived from epoch microseconds, so results are independent of the session time zone.
A *slot* is a fixed-width time bucket, indexed by the number of whole steps since the Unix epoch.
"""

from datetime import timedelta
from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    coalesce,
    convert_timezone,
    create_map,
    date_from_unix_date,
    dayofmonth,
    expr,
    find_in_set,
    last_day,
    lit,
    month,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    try_reflect,
    unix_date,
    unix_micros,
    weekofyear,
    when,
)

from gridlens.functions.numbers import ColumnOrName, as_column, one_hot

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
ISO_WEEKS = 53

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# IANA zone names that the JVM only recognizes under an alias.
_ZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "HST": "Etc/GMT+10",
    "MST": "Etc/GMT+7",
    "ROC": "Asia/Taipei",
}


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    value = as_column(value)
    return call_function("div", value - pmod(value, divisor), lit(divisor))


def slot_index(ts: ColumnOrName, step: timedelta) -> Column:
    """Return the index of the slot containing a timestamp."""
    return floor_div(unix_micros(ts), to_micros(step))


def slot_start(slot: ColumnOrName, step: timedelta) -> Column:
    """Return the start timestamp of a slot."""
    return timestamp_micros(as_column(slot).cast("long") * to_micros(step))


def slot_offset_micros(ts: ColumnOrName, step: timedelta) -> Column:
    """Return the microseconds since the start of the slot; zero on a slot boundary."""
    return pmod(unix_micros(ts), to_micros(step))


def floor_time(ts: ColumnOrName, step: timedelta) -> Column:
    """Round a timestamp down to the start of its slot."""
    return timestamp_micros(unix_micros(ts) - slot_offset_micros(ts, step))


def shift_time(ts: ColumnOrName, n_steps: Column | int, step: timedelta) -> Column:
    """Shift a timestamp by ``n_steps * step``."""
    return timestamp_micros(
        unix_micros(ts) + lit(n_steps).cast("long") * to_micros(step)
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(slot_index(ts, DAY).cast("int"))


def first_of_month(ts: ColumnOrName) -> Column:
    """Return the first date of a timestamp's UTC month."""
    return trunc(utc_date(ts), "month")


def utc_hour(ts: ColumnOrName) -> Column:
    """Return the UTC hour of day, 0 to 23."""
    return (slot_offset_micros(ts, DAY) / to_micros(HOUR)).cast("int")


def utc_midnight(date: ColumnOrName) -> Column:
    """Return the timestamp of 00:00 UTC on a date."""
    return slot_start(unix_date(date), DAY)


def utc_month(ts: ColumnOrName) -> Column:
    """Return the UTC month, 1 to 12."""
    return month(utc_date(ts))


def iso_week(ts: ColumnOrName) -> Column:
    """Return the ISO week in UTC, 1 to 53."""
    return weekofyear(utc_date(ts))


def week_onehot(ts: ColumnOrName) -> Column:
    """One-hot encode a timestamp's ISO week, with week 1 at index 0."""
    return one_hot(iso_week(ts) - 1, ISO_WEEKS)


def month_bounds(date: ColumnOrName) -> tuple[Column, Column]:
    """Return the first and last second of the UTC month containing a date."""
    month_start = trunc(date, "month")
    return utc_midnight(month_start), shift_time(
        utc_midnight(add_months(month_start, 1)), -1, SECOND
    )


def slots_in_month(date: ColumnOrName, step: timedelta) -> Column:
    """Return the number of slots in the month containing a date."""
    return dayofmonth(last_day(date)).cast("long") * (DAY // step)


def utc_wall_time(ts: ColumnOrName) -> Column:
    """Convert a timestamp to UTC wall-clock time, as a ``TIMESTAMP_NTZ``."""
    return timestamp_add("MICROSECOND", unix_micros(ts), expr(_NTZ_EPOCH))


def wall_seconds(wall_time: ColumnOrName) -> Column:
    """Return the whole seconds from 1970-01-01 00:00 to a ``TIMESTAMP_NTZ`` value."""
    return (as_column(wall_time) - expr(_NTZ_EPOCH)).cast("long")


def wall_to_instant(wall_time: ColumnOrName, zone: ColumnOrName) -> Column:
    """Convert a wall-clock time in ``zone`` to a timestamp with second precision.

    Ambiguous times (DST overlap) resolve to the earlier instant. Nonexistent times (DST gap) use the
    offset before the transition.
    """
    return timestamp_seconds(
        wall_seconds(convert_timezone(as_column(zone), lit("UTC"), wall_time))
    )


def normalize_zone(name: ColumnOrName) -> Column:
    """Normalize a time zone name for :func:`wall_to_instant`. Null defaults to UTC; non-IANA names become null."""
    name = coalesce(name, lit("UTC"))
    aliases = create_map(
        *[lit(zone) for pair in _ZONE_ALIASES.items() for zone in pair]
    )
    resolved = try_reflect(
        lit("java.time.ZoneId"), lit("of"), coalesce(aliases[name], name)
    )
    return when(find_in_set(name, lit(_iana_zone_names())) > 0, resolved)


@cache
def _iana_zone_names() -> str:
    return ",".join(sorted(available_timezones()))
