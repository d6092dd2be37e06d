"""Pre-aggregated frequency summaries per area and month, which can be merged to query any range of months."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridlens.functions.clock import first_of_month
from gridlens.operators.summaries import describe_merged, describe_ranges, summarise
from gridlens.runtime import output_folder
from gridlens.sources.catalog import AREA, first_readings, load
from gridlens.sources.months import ALL_MONTHS, MonthRange
from gridlens.sources.table import Table

AREA_MONTH = ["area_id", "month"]


class SummaryStore:
    """Manages the ``month_summaries`` table, partitioned by month. Each monthly summary is at most 50 kB."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = Table(
            spark, f"{folder}/month_summaries", key=AREA_MONTH, partition_by=["month"]
        )

    def load(self, readings: DataFrame) -> None:
        """Upsert a summary for each area and month in ``readings``, which must contain complete months.

        Other months are not rewritten. If a month has no usable readings left, its summary is deleted.
        """
        deduplicated = first_readings(readings).withColumn(
            "month", first_of_month("ts")
        )
        self.table.upsert(
            summarise(deduplicated, AREA_MONTH, "frequency_hz"), remove=col("n") == 0
        )

    def read(self, months: MonthRange) -> DataFrame:
        """Read the summaries for ``months``, pruning all other partitions."""
        return self.table.read().filter(months.holds_date("month"))


def frequency_range_summaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: MonthRange = ALL_MONTHS,
) -> DataFrame:
    """Store a summary per area and month, then merge them into statistics for every month range of each area.

    Only readings in ``months`` are read, and only their summaries in the table ``month_summaries`` are replaced.
    The result covers all stored months. Quartiles are actual readings with a rank error of at most 0.5 percent.
    """
    summary_store = SummaryStore(spark, output_folder(spark, output_dir))
    summary_store.load(
        load(spark, data_dir, "frequency_readings").filter(months.holds_instant("ts"))
    )
    return describe_ranges(summary_store.read(ALL_MONTHS), AREA, "month", suffix="hz")


def frequency_range_lookup(
    spark: SparkSession, data_dir: str, months: MonthRange = ALL_MONTHS
) -> DataFrame:
    """Compute frequency statistics per area for one range of months, using only the stored summaries.

    ``data_dir`` is the output folder of ``frequency_range_summaries``.
    """
    return describe_merged(
        SummaryStore(spark, data_dir).read(months), AREA, suffix="hz"
    )
