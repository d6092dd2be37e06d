"""Registry mapping job names to job functions."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gridlens.plans import fleet, frequency, market, prices, stations
from gridlens.plans.intake import land_files

JOBS: dict[str, Callable[..., DataFrame]] = {
    "land_files": land_files,
    **{
        name: getattr(module, name)
        for module in (frequency, prices, market, fleet, stations)
        for name in module.__all__
    },
}
