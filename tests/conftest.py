from __future__ import annotations

import os
from contextlib import ExitStack
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowprose.session import get_session, setting
from tests import odd_rows
from tests.helpers import connect

# The optimising JIT compiler does not pay off on tiny inputs, and Hadoop spawns a process per local file it creates.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-Djdk.lang.Process.launchMechanism=vfork",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
        "spark.sql.session.timeZone": "Asia/Jakarta",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory) -> str:
    """Return a directory of the sf0.001 tables with edge-case rows added."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for name, rows in odd_rows.TABLES.items():
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([pa.Table.from_pylist(rows, table.schema), table]),
            tables_dir / f"{name}.parquet",
        )
    return str(tables_dir)


@pytest.fixture(scope="session")
def larger_data_dir(data_root) -> str:
    """Return a directory of tables with enough rows to test quotas and statistics."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect(data_dir)


@pytest.fixture
def spark_settings(spark):
    """Yield a function that overrides session config until the test ends."""
    with ExitStack() as stack:

        def override_conf(conf):
            for key, value in conf.items():
                stack.enter_context(setting(spark, key, value))

        yield override_conf
