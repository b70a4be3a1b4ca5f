"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark import cloudpickle

import tests
from rulescope.operators.joins import BROADCAST_LIMIT_SETTING
from rulescope.plans.build import build_all
from rulescope.session import get_session
from rulescope.sources.inputs import Inputs
from rulescope.storage.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import write_inputs

cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session that retries a failed task and has no UTF-8 locale, as on many clusters."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-Dfile.encoding=US-ASCII -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
    }
    session = get_session("local[3,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the generated tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """A directory of small edge-case input tables with ties, duplicates and malformed values."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def built(spark, awkward, tmp_path_factory) -> Warehouse:
    """A warehouse built from the edge-case inputs. Tests must not modify it."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    build_all(Inputs(spark, awkward), warehouse)
    return warehouse


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def no_broadcasts(spark):
    """Treat every size-checked table as too large to broadcast."""
    spark.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_LIMIT_SETTING)
