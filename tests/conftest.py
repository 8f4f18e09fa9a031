import os

import pandas as pd
import pyarrow as pa
import pytest

from conclave import build_session
from conclave.runtime.workspace import run_concurrently


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR that queries run on",
    )


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Test runs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("tests", "local[*]", **spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def folder(request) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{request.config.getoption('--tables')}"


@pytest.fixture(scope="session")
def query_results(request, spark, folder) -> dict:
    """Run the selected tests' queries once, concurrently, and map each query to its result or exception."""

    def run_query(query):
        try:
            return query(spark, folder).toArrow()
        except Exception as error:
            return error

    queries = list(
        dict.fromkeys(
            mark.args[0]
            for item in request.session.items
            for mark in item.iter_markers("query")
        )
    )
    return dict(zip(queries, run_concurrently(spark, run_query, queries)))


@pytest.fixture
def table(request, query_results) -> pa.Table:
    outcome = query_results[request.node.get_closest_marker("query").args[0]]
    if isinstance(outcome, Exception):
        raise outcome
    return outcome


@pytest.fixture
def result(table) -> pd.DataFrame:
    """Return the query result as a pandas DataFrame, sorted by ``row_id`` if that column exists."""
    return (
        table.sort_by("row_id") if "row_id" in table.column_names else table
    ).to_pandas()
