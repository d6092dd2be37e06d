"""Helpers for month-partitioned tables and month range filters."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, year

from gridlens.functions.clock import utc_date, utc_midnight

MONTH_PARTITION_COLUMNS = ("ts_year", "ts_month")


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of UTC months in YYYY-MM format. Its filters support predicate pushdown."""

    first_month: str = "0001-01"
    last_month: str = "9999-12"

    def holds_date(self, column: str) -> Column:
        """Return whether a date column falls within the range."""
        start, end = self._bounds()
        return (col(column) >= start) & (col(column) < end)

    def holds_instant(self, column: str) -> Column:
        """Return whether a timestamp column falls within the range."""
        start, end = map(utc_midnight, self._bounds())
        return (col(column) >= start) & (col(column) < end)

    def _bounds(self) -> tuple[Column, Column]:
        first, last = (
            lit(f"{month}-01").cast("date")
            for month in (self.first_month, self.last_month)
        )
        return first, add_months(last, 1)


ALL_MONTHS = MonthRange()


def with_month(df: DataFrame) -> DataFrame:
    """Add the UTC year and month of ``ts`` as partition columns."""
    return df.withColumns(
        {"ts_year": year(utc_date("ts")), "ts_month": F.month(utc_date("ts"))}
    )


def scan_months(df: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Filter to an inclusive range of YYYY-MM months. Partition pruning skips the files of other months."""
    start, end = (
        datetime.strptime(month, "%Y-%m") for month in (first_month, last_month)
    )
    month_index = col("ts_year") * 12 + col("ts_month")
    return df.filter(
        month_index.between(start.year * 12 + start.month, end.year * 12 + end.month)
    )
