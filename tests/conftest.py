from __future__ import annotations

import os
import uuid

import pytest

from lakeloom.context import RunContext
from lakeloom.jobs.datasets import QUARTER_CLOSE
from lakeloom.lake.layout import Lake
from lakeloom.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        # These settings only reduce the startup overhead of small jobs.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
        "spark.sql.ui.explainMode": "simple",
    }
    # With only the C1 JIT compiler, the code cache defaults to 48 MB, too small for thousands of generated classes.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    os.environ.setdefault(
        "JAVA_TOOL_OPTIONS", f"-Dderby.system.home={base_dir} {jvm_options}"
    )
    session = build_session("tests", "local[8,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(
        spark,
        str(tmp_path / "lake"),
        RunContext("test", "run-1", QUARTER_CLOSE),
        f"t{uuid.uuid4().hex[:8]}_",
    )


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample folders sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
