import os
from pathlib import Path

import pytest

from marginbook.loads.fact_load import load_fact
from marginbook.operators import sizes
from marginbook.plans.clock import REPORTING_CLOCK
from marginbook.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import configured, make_large_sources, write_tables

# Test jobs are too short to benefit from the optimising JIT compiler.
_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:MetaspaceSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": f"{_JVM_OPTIONS} -Xms2g -Xmn400m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("local[*]", spark_conf) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the size thresholds so the library treats every table as large."""
    monkeypatch.setattr(sizes, "SMALL_FILE_BYTES", 1)
    monkeypatch.setattr(sizes, "LARGE_FILE_BYTES", 1)


@pytest.fixture
def beyond_broadcast(spark, monkeypatch):
    """Make both the library and Spark treat all but the smallest tables as too large to broadcast."""
    monkeypatch.setattr(sizes, "SMALL_FILE_BYTES", 4096)
    monkeypatch.setattr(sizes, "BROADCAST_MEMORY_BYTES", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["small", "large", "beyond broadcast"])
def at_any_size(request, monkeypatch):
    """Run a test once for each size-dependent execution strategy."""
    if request.param != "small":
        request.getfixturevalue("as_if_large")
    if request.param == "beyond broadcast":
        monkeypatch.setattr(sizes, "BROADCAST_MEMORY_BYTES", 0)


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def many_sources(spark, tmp_path_factory):
    return make_large_sources(spark, tmp_path_factory.mktemp("many"))


@pytest.fixture(scope="session")
def many_facts(many_sources, tmp_path_factory):
    return load_fact(
        many_sources, str(tmp_path_factory.mktemp("many-facts")), REPORTING_CLOCK
    ).table
