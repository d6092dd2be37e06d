"""Tables optimized for repeated joins: partitioned by month, with one sorted file per bucket of the join key.

Two tables with the same key and bucket count join without a shuffle. Spark reads bucketing metadata only
from its catalog, so each session registers the table from a stored partition manifest. No metastore is
needed, and a month is replaced by pointing the manifest at new files::

    <table>/load-5f2c9e1a/month=2022-09-01/part-...._00007.parquet
    <table>/months/
"""

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, lit
from pyspark.sql.types import StructType

from gridlens.functions.clock import first_of_month
from gridlens.sources.storage import Folder
from gridlens.sources.table import Table


class BucketedTable:
    """A table bucketed by ``key`` and partitioned by a ``month`` column derived from ``ts``.

    ``schema`` must include ``ts``. Use a high-cardinality key, such as area and timestamp, to avoid skew.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        # Use an absolute URI, as the catalog resolves relative paths against the warehouse directory.
        self.path = unquote(Folder(spark, path).uri)
        self._months = Table(spark, f"{self.path}/months", key=["month"])

    def load(self, df: DataFrame, n_buckets: int) -> None:
        """Add or overwrite the month partitions present in ``df``. A non-empty table keeps its bucket count."""
        existing_partition = (
            self._months.read().first() if self._months.latest() else None
        )
        n_buckets = existing_partition.n_buckets if existing_partition else n_buckets
        folder = f"load-{uuid.uuid4().hex[:8]}"
        name = _catalog_name(f"{self.path}/{folder}")
        rows = df.to(StructType.fromDDL(self.schema)).withColumn(
            "month", first_of_month("ts")
        )
        # Repartitioning and bucketing use the same hash, so each task writes one file per month.
        writer = (
            rows.repartition(n_buckets, *self.key)
            .write.bucketBy(n_buckets, self.key)
            .sortBy(self.key)
        )
        writer.saveAsTable(
            name, "parquet", partitionBy="month", path=f"{self.path}/{folder}"
        )

        month_counts = (
            self.spark.table(name).groupBy("month").agg(count("*").alias("n_rows"))
        )
        self._months.upsert(
            month_counts.withColumns(
                {"folder": lit(folder), "n_buckets": lit(n_buckets)}
            )
        )
        # The table is external, so dropping it does not delete its files.
        self.spark.sql(f"DROP TABLE {name}")

    def months(self) -> DataFrame:
        """Return each stored ``month`` and its row count, ``n_rows``."""
        return self._months.read().select("month", "n_rows")

    def read(self) -> DataFrame:
        """Read the current snapshot through the catalog, so the planner can use its partitioning and bucketing."""
        months = self._months.read().collect()
        key = ", ".join(self.key)
        name = _catalog_name(f"{self.path}/{self._months.latest().folder}")
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {name} ({self.schema}, month date) USING parquet PARTITIONED BY (month)
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {months[0].n_buckets if months else 1} BUCKETS
            LOCATION {_quote_sql_string(self.path)}""")
        if months:
            paths = {
                row.month: f"{self.path}/{row.folder}/month={row.month}"
                for row in months
            }
            partition_specs = " ".join(
                f"PARTITION (month = '{month}') LOCATION {_quote_sql_string(path)}"
                for month, path in paths.items()
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")
        return self.spark.table(name)

    def read_during(self, months: DataFrame) -> DataFrame:
        """Read the rows whose ``month`` appears in ``months``, using dynamic partition pruning.

        Pruning requires a filter in the plan of ``months``. Spark then evaluates it first and scans only the
        matching partitions. The broadcast stays small because it has at most one row per calendar month.
        """
        return self.read().join(
            broadcast(months.select("month").distinct()), "month", "left_semi"
        )


def _catalog_name(path: str) -> str:
    return f"gridlens_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
