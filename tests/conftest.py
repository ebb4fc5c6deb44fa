import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone with daylight saving, to expose any reliance on UTC."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        # The data is tiny, so these settings trade throughput for less overhead per job.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.default.parallelism", "2")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


class QueryResult(NamedTuple):
    frame: DataFrame
    rows: pa.Table
    tables: str


@pytest.fixture(scope="module")
def running_queries(request, spark) -> Iterator[dict]:
    """Submit the ``query`` of each selected test in the module. Small jobs mostly wait, so they run concurrently."""

    def run_query(query: Callable, scale: str) -> QueryResult:
        df = query(spark, get_data_dir(scale))
        return QueryResult(df, df.toArrow(), get_data_dir(scale))

    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "outcome" in test.fixturenames
    ]
    query_keys = dict.fromkeys(
        (test.callspec.params["query"], test.callspec.params["scale"]) for test in tests
    )
    pool = ThreadPoolExecutor(5)
    yield {key: pool.submit(run_query, *key) for key in query_keys}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(running_queries, query, scale) -> QueryResult:
    """Return the result of the test's ``query`` on the dataset selected by ``scale``."""
    return running_queries[query, scale].result()


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
