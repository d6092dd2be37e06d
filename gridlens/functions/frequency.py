"""Grid frequency deviation from nominal, and tolerance band checks."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import when

from gridlens.functions.numbers import ColumnOrName, as_column

DEFAULT_NOMINAL_HZ = 50.0
BAND_HZ = 0.2
READING_STEP = timedelta(seconds=10)


def to_deviation_mhz(
    hz: ColumnOrName = "frequency_hz", nominal: ColumnOrName = "nominal_hz"
) -> Column:
    """Return the deviation from nominal in mHz, which makes 50 Hz and 60 Hz grids comparable."""
    return (as_column(hz) - as_column(nominal)) * 1000


def to_hz(
    mhz: ColumnOrName = "deviation_mhz", nominal: ColumnOrName = "nominal_hz"
) -> Column:
    """Convert a deviation in mHz to a frequency in Hz. Inverse of :func:`to_deviation_mhz`."""
    return as_column(mhz) / 1000 + as_column(nominal)


def band_side(
    hz: ColumnOrName = "frequency_hz",
    nominal: ColumnOrName = "nominal_hz",
    band: float = BAND_HZ,
) -> Column:
    """Label readings strictly outside the band as ``low`` or ``high``. In-band and missing readings return null."""
    hz, nominal = as_column(hz), as_column(nominal)
    return when(hz < nominal - band, "low").when(hz > nominal + band, "high")


def clip_to_band(
    hz: ColumnOrName = "frequency_hz",
    nominal: ColumnOrName = "nominal_hz",
    band: float = BAND_HZ,
) -> Column:
    """Clip a reading to the tolerance band. Nulls are preserved, whereas ``least`` would skip them."""
    hz, nominal = as_column(hz), as_column(nominal)
    low, high = nominal - band, nominal + band
    return when(hz < low, low).when(hz > high, high).otherwise(hz)
