import os
import sys
from pathlib import Path

import pytest

from stocktide.session import build_session
from stocktide.sources.lake import Lake
from tests.awkward import make_edge_case_tables
from tests.support import write_exports

# Hadoop spawns a process for each file it writes, and thousands of small query plans fill the default JVM code cache.
FAST_JVM_OPTIONS = (
    "-Djdk.lang.Process.launchMechanism=VFORK -XX:ReservedCodeCacheSize=512m"
    if sys.platform == "linux"
    else ""
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={base_dir / 'derby.log'} {FAST_JVM_OPTIONS}",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
    }
    return build_session("tests", spark_conf)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, tmp_path / "lake")
