from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.session import session_builder
from shelfcast.sources.retail import RetailData
from tests.small_chain import SmallChain, write_small_chain

# The tests run many tiny jobs, all too short to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
# Just under the JVM heap region size: a page of exactly 2 MB would occupy two regions.
PAGE_SIZE = "2000k"


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.buffer.pageSize", PAGE_SIZE)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def chain(tmp_path_factory) -> SmallChain:
    return write_small_chain(tmp_path_factory.mktemp("chain"))


@pytest.fixture(scope="session")
def data(spark, chain) -> RetailData:
    return RetailData.read(spark, chain.folder)


@pytest.fixture(scope="module")
def folder(chain) -> str:
    """Return the input data directory for a test module's queries."""
    return chain.folder


@pytest.fixture(scope="module")
def started(spark, folder, request):
    """Submit the queries in the ``runs`` markers of the module's selected tests and yield their futures.

    Queries run concurrently because a single query on tables this small leaves most cores idle.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    queries = [
        query
        for test in tests
        for mark in test.iter_markers("runs")
        for query in mark.args
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        query: pool.submit(lambda query: query(spark, folder).toArrow(), query)
        for query in dict.fromkeys(queries)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def results(started, request):
    """Return the result of each query in the test's ``runs`` marker as an Arrow table."""
    return [
        started[query].result()
        for query in request.node.get_closest_marker("runs").args
    ]


@pytest.fixture
def result(results):
    """Return the result of the test's single query as a pandas DataFrame."""
    (arrow_table,) = results
    return arrow_table.to_pandas()


@pytest.fixture
def checkpointed_plans(monkeypatch, capsys):
    """Provide a helper that patches a module's ``checkpoint`` and returns a getter for the captured query plans."""

    def capture_plans(module):
        original_checkpoint = module.checkpoint
        monkeypatch.setattr(
            module, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
        )
        return lambda: capsys.readouterr().out

    return capture_plans
