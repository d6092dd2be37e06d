"""Numeric helpers. Throughout the library, a missing value is a SQL null and never a NaN."""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    call_function,
    col,
    concat,
    greatest,
    least,
    lit,
    pmod,
    rint,
    when,
    xxhash64,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Resolve a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite, propagating nulls. NaN is excluded because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    value = as_column(value)
    return when((value > 0) & (value < math.inf), value)


def bounded_mean(value: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Return the group or window mean, clamped to [min, max] so that constant input has no rounding error."""
    mean, low, high = (
        agg(value) if over is None else agg(value).over(over)
        for agg in (avg, F.min, F.max)
    )
    return least(greatest(mean, low), high)


def hash_sample_predicate(n: int, *columns: ColumnOrName) -> Column:
    """Return a predicate that samples about one row in ``n``. Hashing keeps it stable across retries and reruns."""
    return pmod(xxhash64(*columns), max(n, 1)) == 0


def one_hot(index: Column, size: int) -> Column:
    """Return a one-hot array of length ``size`` with 1.0 at the zero-based ``index``."""
    zero = lit(0.0)
    return concat(
        array_repeat(zero, index), array(lit(1.0)), array_repeat(zero, size - 1 - index)
    )


def round_to_tenth(value: ColumnOrName) -> Column:
    """Round to one decimal in floating point, avoiding the decimal arithmetic of ``round``. Normalize -0.0 to 0.0."""
    return rint(as_column(value) * 10) / 10 + 0.0


def format_plain(value: ColumnOrName) -> Column:
    """Format a number as a string that round-trips exactly, without scientific notation."""
    value = as_column(value)
    fixed_point = call_function("format_number", value, lit("0.0" + "#" * 330))
    return when(F.abs(value).between(0.001, 1e6), value.cast("string")).otherwise(
        fixed_point
    )


def format_fixed(value: ColumnOrName, decimals: int) -> Column:
    """Format a number with a fixed number of decimals, rounding half to even like C's ``%.Nf``."""
    pattern = "0." + "0" * decimals if decimals else "0"
    return call_function("format_number", as_column(value), lit(pattern))
