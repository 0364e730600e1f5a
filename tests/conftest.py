"""Shared pytest fixtures."""

import os
import threading
from pathlib import Path

import pytest

from tests import awkward_shop, patterned_shop
from tests.support import NO_BROADCAST_CONFIG, write_tables
from tillwise.session import create_session
from tillwise.sources.folders import Folder

# Without its native library, Hadoop starts a process for every local file that it writes, checksum files included.
FAST_LOCAL_FS_CONFIG = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# Simulated executor losses back off exponentially from one second, so stages can finish even on a slow machine.
BACKOFF_FACTOR = 1.5


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with DST, since results must not depend on the session time zone."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = create_session(
        "local[*]", {**config, **FAST_LOCAL_FS_CONFIG, "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_shop.tables())


@pytest.fixture(scope="session")
def patterned_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("patterned"), **patterned_shop.tables())


@pytest.fixture(scope="session")
def no_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request) -> str:
    """Return the data directory selected by ``support.parametrize_shops``."""
    return request.getfixturevalue(f"{request.param}_data")


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def nothing_broadcast(spark):
    for key, value in NO_BROADCAST_CONFIG.items():
        spark.conf.set(key, value)
    yield
    for key in NO_BROADCAST_CONFIG:
        spark.conf.unset(key)


@pytest.fixture
def losses(spark):
    """Simulate repeated executor loss by unregistering all shuffle output and evicting all cached partitions."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()
    evictions = []

    def simulate_executor_loss() -> None:
        while not stop_event.wait(BACKOFF_FACTOR ** len(evictions)):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            cached_rdd_ids = list(spark._jsc.getPersistentRDDs())
            for rdd_id in cached_rdd_ids:
                spark_env.blockManager().master().removeRdd(rdd_id, False)
            evictions.append(cached_rdd_ids)

    thread = threading.Thread(target=simulate_executor_loss)
    thread.start()
    yield evictions
    stop_event.set()
    thread.join()
