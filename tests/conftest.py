from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from gridlens.runtime import TASK_ROWS_SETTING, build_session
from tests.odd_tables import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide the shared SparkSession. Autouse because even parsing a schema requires an active session."""
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A half-hour offset and DST transitions expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def limit_tasks(spark: SparkSession) -> Iterator[Callable[[int], None]]:
    """Let a test lower the rows-per-task limit so that small series exercise the code paths for long ones."""
    yield lambda max_rows: spark.conf.set(TASK_ROWS_SETTING, str(max_rows))
    spark.conf.unset(TASK_ROWS_SETTING)


@pytest.fixture
def small_pieces(spark: SparkSession) -> Iterator[None]:
    """Shrink Arrow batches and disable coalescing so groups span batches and partitions. Also disable auto-broadcast."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
