from __future__ import annotations

import pytest

from recgraph import build_session
from recgraph.folders import Folder
from tests.samples import generate_dirty_tables, make_example_tables
from tests.support import get_sample_data_dir, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # Thousands of tiny queries each generate code, which would fill the default JVM code
        # cache and is too short-lived to benefit from full JIT optimization.
        "spark.driver.extraJavaOptions": (
            "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC -XX:TieredStopAtLevel=1"
        ),
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    with build_session("local[8]", spark_conf) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def collections(tmp_path_factory) -> dict[str, str]:
    """Return the paths of the sample, deliberately dirty and empty datasets."""
    return {
        "sample": get_sample_data_dir("sf0.01"),
        "messy": write_sources(
            tmp_path_factory.mktemp("messy"), **generate_dirty_tables(seed=1)
        ),
        "empty": write_sources(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def messy(collections) -> str:
    return collections["messy"]


@pytest.fixture(scope="session")
def example(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("example"), **make_example_tables())


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))
