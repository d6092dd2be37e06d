"""Shared test helpers for building small tables and comparing results."""

import json
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridlens.plans.definitions import sql_definitions
from gridlens.sources.catalog import SCHEMAS
from gridlens.sources.storage import Folder
from gridlens.sources.table import Table

START = datetime(2022, 9, 1, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def get_sample_dir(name: str) -> str:
    """Return the path of the named sample data directory."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(rows: Iterable[Sequence[Any]], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_tables(folder: Path, **tables: Iterable[Sequence[Any]]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        parquet.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorting by non-double columns first because they compare exactly."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    is_exact = ["double" not in str(field.type) for field in table.schema]
    column_order = sorted(
        range(table.num_columns), key=lambda index: not is_exact[index]
    )
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in column_order
        ],
    )


def is_close(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            is_close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(
    df: DataFrame, expected: Sequence[Sequence[Any]], tolerance: float = 1e-8
) -> None:
    """Assert that ``df`` matches the expected rows, which must be in :func:`collect_sorted_rows` order."""
    actual = collect_sorted_rows(df)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert is_close(
            actual_row, expected_row, tolerance
        ), f"{df.columns}: got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match a DuckDB query, and return the row count."""
    expected = run_sql(sql, data_dir)

    def get_column_types(schema: pa.Schema) -> list[tuple[str, str]]:
        return [
            (field.name, str(getattr(field.type, "value_type", field.type)))
            for field in schema
        ]

    assert get_column_types(to_arrow_schema(df.schema)) == get_column_types(
        expected.schema
    )
    assert_rows(df, collect_sorted_rows(expected))
    return expected.num_rows


def read_output_table(spark: SparkSession, folder: Path, name: str) -> DataFrame:
    """Read a table from a job's output folder."""
    return Table(spark, str(folder / name)).read()


def run_sql_definition(name: str, data_dir: str) -> pd.DataFrame:
    """Run one of the library's SQL definitions and return a pandas DataFrame."""
    return run_sql(sql_definitions()[name], data_dir).to_pandas()


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame with UTC timestamps, sorted by ``sort_cols``."""
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def rms(errors: Any) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def copy_with_replaced_columns(
    source: str, folder: Path, table: str, replacements: str
) -> str:
    """Copy one table from ``source`` to ``folder``, replacing columns with the given SQL expressions."""
    folder.mkdir(parents=True)
    updated_table = run_sql(f"SELECT * REPLACE ({replacements}) FROM {table}", source)
    parquet.write_table(updated_table, folder / f"{table}.parquet")
    return str(folder)


def copy_with_filters(source: str, folder: Path, **predicates: str) -> str:
    """Copy all tables from ``source`` to ``folder``, filtering each named table by its SQL predicate."""
    folder.mkdir(parents=True)
    for table in SCHEMAS:
        filtered_table = run_sql(
            f"FROM {table} WHERE {predicates.get(table, 'true')}", source
        )
        parquet.write_table(filtered_table, folder / f"{table}.parquet")
    return str(folder)


@contextmanager
def logged_events(spark: SparkSession, folder: Path) -> Iterator[list[dict[str, Any]]]:
    """Capture Spark event log entries. The yielded list is populated only after the block exits."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_args = (
        "events",
        sc.applicationAttemptId(),
        jvm.java.net.URI(folder.as_uri()),
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        *listener_args, conf, sc.hadoopConfiguration()
    )
    listener.start()
    sc.addSparkListener(listener)
    events: list[dict[str, Any]] = []
    try:
        yield events
        sc.listenerBus().waitUntilEmpty(60_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (folder / "events").read_text().splitlines())


def get_output_row_accumulator_ids(
    events: Sequence[dict[str, Any]], node_name: str
) -> set[int]:
    """Return the IDs of the accumulators that count output rows for plan nodes named ``node_name``."""
    nodes = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    accumulator_ids = set()
    while nodes:
        node = nodes.pop()
        nodes += node["children"]
        if node["nodeName"] == node_name:
            accumulator_ids |= {
                metric["accumulatorId"]
                for metric in node["metrics"]
                if metric["name"] == "number of output rows"
            }
    return accumulator_ids


def get_max_broadcast_rows(events: Sequence[dict[str, Any]]) -> int:
    """Return the row count of the largest broadcast exchange in an event log."""
    accumulator_ids = get_output_row_accumulator_ids(events, "BroadcastExchange")
    updates = [update for event in events for update in event.get("accumUpdates", [])]
    return max(
        (
            n_rows
            for accumulator_id, n_rows in updates
            if accumulator_id in accumulator_ids
        ),
        default=0,
    )


def get_max_groups_per_task(events: Sequence[dict[str, Any]]) -> int:
    """Return the maximum number of groups in any single task's hash aggregation in an event log."""
    accumulator_ids = get_output_row_accumulator_ids(events, "HashAggregate")
    updates = [
        update
        for event in events
        if "Task Metrics" in event
        for update in event["Task Info"]["Accumulables"]
    ]
    return max(
        (
            int(update["Update"])
            for update in updates
            if update["ID"] in accumulator_ids
        ),
        default=0,
    )


def get_peak_task_memory(events: Sequence[dict[str, Any]]) -> int:
    """Return the highest peak execution memory (sorts, aggregations and joins) of any task, in bytes."""
    return max(
        event["Task Metrics"]["Peak Execution Memory"]
        for event in events
        if "Task Metrics" in event
    )


@contextmanager
def shuffle_reads(
    spark: SparkSession, folder: Path, measure: str
) -> Iterator[dict[int, list[int]]]:
    """Capture a per-task shuffle read metric by stage. The yielded dict is populated only after the block exits."""
    reads_by_stage: dict[int, list[int]] = {}
    with logged_events(spark, folder) as events:
        yield reads_by_stage
    for event in events:
        if metrics := event.get("Task Metrics"):
            reads_by_stage.setdefault(event["Stage ID"], []).append(
                metrics["Shuffle Read Metrics"][measure]
            )


@contextmanager
def crash_before_commit(table: str, version: int) -> Iterator[None]:
    """Inject and expect a failure after a table's data files are written but before its commit record is."""
    original_create_text = Folder.create_text

    def create_text_or_fail(
        folder: Folder, name: str, text: str, draft_name: str
    ) -> None:
        if (
            folder.uri.endswith(f"/{table}/_commits")
            and int(name.removesuffix(".json")) == version
        ):
            raise OSError("simulated crash")
        original_create_text(folder, name, text, draft_name)

    with mock.patch.object(Folder, "create_text", create_text_or_fail), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield
