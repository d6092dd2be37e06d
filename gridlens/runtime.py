"""Spark session setup and helpers for shared storage, task sizing and parallelism."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
TASK_ROWS_SETTING = "spark.gridlens.taskRows"
DEFAULT_TASK_ROWS = 65_536
MAX_CONCURRENT_JOBS = 4
# Grouping and deduplication are cheap per row, so their target rows per task is multiplied by this factor.
GROUPING_FACTOR = 8


def build_session(name: str, settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from ``settings`` or spark-submit."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Unlike legacy INT96, this encoding has statistics that allow predicate pushdown on timestamps.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Recording a Python call site for every column expression triples the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return (
        SparkSession.builder.appName(name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions fall back to a temporary folder if unset."""
    context = spark.sparkContext
    if not (spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()):
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="gridlens-"))
    return (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    ).rstrip("/")


def enable_checkpoints(spark: SparkSession) -> None:
    """Default the checkpoint directory to the shared folder, in case that was configured after session startup."""
    folder = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)


def output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return ``chosen`` if given, otherwise a unique output path under the shared folder."""
    return (
        chosen.rstrip("/")
        if chosen
        else f"{shared_folder(spark)}/gridlens-results/{uuid.uuid4().hex}"
    )


def scratch_folder(spark: SparkSession) -> str:
    """Return the folder for this application's intermediate results. It can be deleted once the application ends."""
    return f"{shared_folder(spark)}/gridlens-scratch/{spark.sparkContext.applicationId}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch folder."""
    return f"{scratch_folder(spark)}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to the scratch folder and read it back, so it is computed once and survives executor loss.

    Parquet gives the planner the actual data size. A checkpoint would keep the size estimate from
    before any ``explode``, which could cause a large DataFrame to be broadcast.
    """
    path = scratch_path(df.sparkSession)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_rows(spark: SparkSession) -> int:
    """Return the target row count per task, above which a series is split across tasks."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *by: str | Column, finer: int = 1) -> DataFrame:
    """Repartition to ``finer`` times the shuffle partition count, by hash of ``by`` or round-robin if omitted.

    Adaptive query execution (AQE) sizes partitions by bytes, so it would coalesce partitions whose rows
    are small but expensive to process. An explicit partition count prevents this.
    """
    return df.repartition(finer * shuffle_partitions(df.sparkSession), *by)


def repartition_by_size(df: DataFrame, *by: str) -> DataFrame:
    """Hash-partition on ``by`` to bound the rows per task before a high-cardinality aggregation.

    Otherwise Spark partially aggregates each file split in a hash table many times the size of the split.
    This triggers a count, so ``df`` should be materialized or cheap to compute. Streaming and small
    DataFrames are returned unchanged.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    n_tasks = math.ceil(df.count() / (GROUPING_FACTOR * task_rows(spark)))
    return (
        df.repartition(max(n_tasks, spark.sparkContext.defaultParallelism), *by)
        if n_tasks > 2
        else df
    )


def partition_multiplier(df: DataFrame, stride: int = 1) -> int:
    """Return the ``finer`` multiplier for :func:`spread` that bounds the number of rows each task sorts.

    Triggers a count of ``df``, which holds either all rows to repartition or a one-in-``stride`` sample.
    """
    spark = df.sparkSession
    return max(
        math.ceil(
            df.count()
            * stride
            / (GROUPING_FACTOR * task_rows(spark) * shuffle_partitions(spark))
        ),
        1,
    )


def map_concurrently(
    function: Callable[[Any], Any], arguments: Iterable[Any]
) -> list[Any]:
    """Map ``function`` over ``arguments`` in a thread pool, overlapping its Spark jobs to reduce idle time."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return list(pool.map(function, arguments))
