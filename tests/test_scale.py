"""Scalability tests that check query plans and the distribution of rows across partitions."""

from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_seconds

from gridlens import runtime
from gridlens.operators.profiling import head
from gridlens.plans.prices.series import CUTOFF
from gridlens.plans.registry import JOBS
from tests.support import at, write_tables

NUM_ROWS = 8000


@pytest.fixture(scope="module")
def one_key_dir(tmp_path_factory):
    """Write tables skewed to a single area, vehicle or place. All of the vehicle's events have the same timestamp."""
    return write_tables(
        tmp_path_factory.mktemp("one_key"),
        frequency_readings=[
            (n, 1, at(seconds=10 * n), 50.0, 50.0, at()) for n in range(NUM_ROWS)
        ],
        spot_prices=[
            (n, 1, CUTOFF - timedelta(minutes=15 * n), float(n))
            for n in range(NUM_ROWS)
        ],
        market_hours=[(n, 1, at(hours=n), 1.0, 2.0, 3.0) for n in range(NUM_ROWS)],
        vehicles=[(1, 1, 60.0, 400.0, 0.5, False, False, None)],
        battery_events=[(n, 1, at(), (-1.0) ** n, 1.0, at()) for n in range(NUM_ROWS)],
        places=[(1, "Here", 1.0, 2.0)],
        search_requests=[
            (n, at(), "here" if n % 2 else "nowhere") for n in range(NUM_ROWS)
        ],
        stations=[(n, "US", ("Depot", None, 1.0, 2.0)) for n in range(NUM_ROWS)],
    )


@pytest.fixture
def as_on_large_data(spark, limit_tasks):
    """Simulate large data by limiting task size and disabling automatic broadcast joins and partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    limit_tasks(128)
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def plan_of(spark, one_key_dir, capsys):
    def explain(job_name):
        JOBS[job_name](spark, one_key_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("as_on_large_data")
@pytest.mark.parametrize(
    "name",
    [
        "frequency_head",
        "frequency_impute_mean",
        "price_split_scale",
        "price_regular_grid",
        "price_training_windows",
        "battery_ledger",
        "battery_sessions",
        "battery_event_frequency",
    ],
)
def test_skewed_key_is_distributed_across_partitions(spark, one_key_dir, name):
    partition_ids = (
        JOBS[name](spark, one_key_dir)
        .withColumn("task", spark_partition_id())
        .toArrow()["task"]
    )
    assert max(partition_ids.value_counts().field("counts").to_pylist()) < 0.4 * len(
        partition_ids
    )


@pytest.mark.usefixtures("as_on_large_data")
def test_event_frequency_join_scans_each_input_once_for_skewed_area(
    spark, one_key_dir, capsys
):
    result_df = JOBS["battery_event_frequency"](spark, one_key_dir)
    result_df.collect()
    result_df.explain()
    scans = [
        line
        for line in capsys.readouterr().out.partition("Initial Plan")[0].splitlines()
        if "FileScan" in line
    ]
    assert (
        sum("event_id" in scan for scan in scans)
        == sum("reading_id" in scan for scan in scans)
        == 1
    )


def test_head_prunes_series_before_sorting(spark):
    hourly_df = spark.range(24 * 100).select(
        lit(1).alias("area_id"), timestamp_seconds(col("id") * 3600).alias("ts")
    )
    head_df = head(hourly_df, ["area_id"], 30)
    assert (
        head_df.count() == 30
        and spark.read.parquet(*head_df.inputFiles()).count() == 48
    )


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<area_id:bigint,ts:timestamp>" in plan_of(
        "frequency_gap_report"
    )
    assert "EqualTo(file_kind,frequency_raw)" in plan_of("frequency_file_audit")
    assert "LessThanOrEqual(ts," in plan_of("price_recursive_forecast")


@pytest.mark.parametrize(
    "name", ["frequency_impute_mean", "price_training_windows", "price_autocorrelation"]
)
def test_series_and_statistics_share_one_scan(spark, one_key_dir, capsys, name):
    result_df = JOBS[name](spark, one_key_dir)
    result_df.collect()
    result_df.explain()
    assert capsys.readouterr().out.partition("Initial Plan")[0].count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    ["place_station_coverage", "request_geocode_free_text", "battery_event_frequency"],
)
def test_lookups_avoid_cross_joins_and_row_wise_python_udfs(
    spark, odd_dir, capsys, name
):
    JOBS[name](spark, odd_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


def test_intermediate_results_are_materialized_in_shared_folder(spark):
    files = runtime.materialize(spark.range(3)).inputFiles()
    assert files and all(
        runtime.scratch_folder(spark).removeprefix("file:") in path for path in files
    )
    assert runtime.scratch_folder(spark).startswith(runtime.shared_folder(spark))
    assert not runtime.output_folder(spark, None).startswith(
        runtime.scratch_folder(spark)
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
