import pytest

from studytide.session import build_session
from studytide.sources.dataset import Dataset
from studytide.sources.table import Table
from studytide.sources.warehouse import Warehouse
from tests import odd_tables
from tests.comparing import data_folder

# Tests run many tiny jobs, so tune for startup time rather than peak throughput.
TEST_SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.buffer.pageSize": "1m",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def shared_session():
    session = build_session("local[4]", TEST_SPARK_SETTINGS)
    yield session
    session.stop()


@pytest.fixture(scope="module")
def spark(shared_session):
    """Return a session in a time zone far from UTC, to expose time-zone-dependent behaviour."""
    shared_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return shared_session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small test datasets still exercise partition boundaries."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def given_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"),
        {name: [] for name in odd_tables.build_edge_case_tables()},
    )


@pytest.fixture(scope="module")
def given(spark, given_dir):
    return Dataset(spark, given_dir)


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "tables"))


@pytest.fixture
def stop_once(monkeypatch):
    """Simulate an interrupted job: ``stop_once("alerts")`` makes the next write to that table fail."""
    original_write = Table._write
    tables_to_fail = set()

    def write_or_fail(table, *args):
        name = table.path.rpartition("/")[2]
        if name in tables_to_fail:
            tables_to_fail.remove(name)
            raise InterruptedError(f"stopped before writing {name}")
        original_write(table, *args)

    monkeypatch.setattr(Table, "_write", write_or_fail)
    return tables_to_fail.add
