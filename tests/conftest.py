"""Shared pytest fixtures: the Spark session and the input data directories."""

import pytest

from gaugeline.session import build_session
from gaugeline.sinks.output import JobOutput
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import find_sample_folder, write_tables
from tests.support.servers import RecordingTransport
from tests.support.sessions import FORCED_SKEW_CONF, session_settings

# The test data is too small to justify the overhead of the optimising JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseSerialGC -Xmn384m -XX:ReservedCodeCacheSize=512m"
)

# Every scan and write broadcasts the Hadoop configuration, mostly defaults for unused services.
UNUSED_HADOOP_SETTINGS = (
    r"^(yarn|mapreduce|ipc|ha|dfs|fs\.(s3a|azure|viewfs)|hadoop\.security)\."
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The data spans a DST transition in this time zone, which exposes any dependence on the zone.
    options = {
        "spark.sql.session.timeZone": "Europe/Amsterdam",
        "spark.sql.shuffle.partitions": 8,
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.codegen.cache.maxEntries": 5_000,
        "spark.default.parallelism": 2,
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": False,
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("gaugeline tests", "local[*,2]", options)
    session.sparkContext.setLogLevel("ERROR")
    # Hadoop does not finish loading its defaults until the first write.
    session.range(1).write.parquet(str(tmp_path_factory.mktemp("first") / "write"))
    hadoop_conf = session.sparkContext._jsc.hadoopConfiguration()
    for key in list(hadoop_conf.getValByRegex(UNUSED_HADOOP_SETTINGS)):
        hadoop_conf.unset(key)
    return session


@pytest.fixture
def forced_skew(spark):
    with session_settings(spark, FORCED_SKEW_CONF):
        yield


@pytest.fixture
def out(spark, tmp_path):
    return JobOutput(spark, str(tmp_path / "out"))


@pytest.fixture
def server(tmp_path):
    return RecordingTransport(tmp_path / "server")


@pytest.fixture(scope="session")
def sample_folder():
    return find_sample_folder() or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
