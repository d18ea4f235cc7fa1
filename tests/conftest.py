import os
import time
from pathlib import Path

import hypothesis
import pytest

from tillbook.operators import joins
from tillbook.session import build_session, temporary_settings
from tillbook.sources import folders
from tillbook.sources.tables import Warehouse

# Every example triggers Spark jobs, so use a few examples with many rows each.
hypothesis.settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[hypothesis.Phase.generate],
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # PySpark converts timestamps using the Python process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs run faster with only the JVM's C1 JIT compiler enabled.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Retry failed tasks once to mimic cluster behaviour.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory that contains the extracts for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def shuffled_joins(spark, monkeypatch):
    """Simulate large tables by disabling broadcast joins and lowering the hot-key salting threshold."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffle":
        request.getfixturevalue("shuffled_joins")


@pytest.fixture(params=["arrow", "hadoop"])
def either_client(request, monkeypatch):
    """Run a test once with the Arrow filesystem client and once with the Hadoop fallback."""
    if request.param == "hadoop":
        monkeypatch.setattr(folders, "arrow_uri", lambda folder: None)


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing so that shuffle partition sizes can be compared."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
