import os

import pytest

from tests.odd_feed import build_feed
from tests.rows import at, append_table_file
from tests.stand_ins import make_fake_document_store, make_fake_message_source
from tickfold.session import build_session
from tickfold.sinks.index import SearchIndex


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in UTC+05:30 to catch results that depend on the session time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    # Use only the C1 JIT compiler, which works best for thousands of tiny jobs.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
    )
    session = build_session(
        "tickfold-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.default.parallelism": "3",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing the generated sample feed tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_feed():
    """Build a small feed of invalid records and edge cases, keyed by table name."""
    return build_feed(seed=7)


@pytest.fixture(scope="session")
def odd_dir(odd_feed, tmp_path_factory):
    """Write the edge-case feed to a temporary directory and return its path."""
    feed_dir = str(tmp_path_factory.mktemp("odd"))
    for name, rows in odd_feed.items():
        append_table_file(feed_dir, name, rows)
    return feed_dir


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    """Parametrize a test over the edge-case and sample data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def stand_in(spark):
    """Register a fake connector with a Kafka source and a file sink, and return its name."""
    connector = make_fake_message_source(at())
    spark.dataSource.register(connector)
    return connector.name()


@pytest.fixture
def search_index(spark, tmp_path):
    """Create an empty search index backed by a fake connector."""
    connector = make_fake_document_store()
    spark.dataSource.register(connector)
    (tmp_path / "search").mkdir()
    options = {"folder": str(tmp_path / "search")}
    return SearchIndex("http://search", options=options, connector=connector.name())
