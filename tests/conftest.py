"""Shared fixtures for the Spark session and the test data directories."""

import inspect
import os
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import JobRun, read_rows, write_table
from tillworks.operators import joins
from tillworks.session import build_session
from tillworks.sources import schemas

TABLES = [
    table for table in vars(schemas).values() if isinstance(table, schemas.TableSpec)
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny jobs, which don't benefit from the C2 JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="module")
def started_runs(request, spark, tmp_path_factory):
    """Run the jobs of a module's selected tests concurrently, as serial runs leave cores idle."""

    def run_job(job, data_dir: str, output_dir: Path, options: dict) -> JobRun:
        if "output_dir" in inspect.signature(job).parameters:
            options = {**options, "output_dir": str(output_dir)}
        result = job(spark, data_dir, **options)
        return JobRun(data_dir, output_dir, result, result.toArrow())

    with ThreadPoolExecutor(4) as pool:
        futures = {}
        for test in request.session.items:
            marker = test.get_closest_marker("job")
            if marker and test.module is request.module:
                job, data_fixture = marker.args
                data_dir, output_dir = request.getfixturevalue(
                    data_fixture
                ), tmp_path_factory.mktemp("output")
                futures[test] = pool.submit(
                    run_job, job, data_dir, output_dir, marker.kwargs
                )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_runs) -> JobRun:
    """Return the result of the job that the test declares with ``mark_job_run``."""
    return started_runs[request.node].result()


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs exercise the large-data code paths."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def shuffled_joins(spark, many_partitions, monkeypatch):
    """Join small tables like large ones: disable auto-broadcast and salt skewed keys."""
    monkeypatch.setattr(joins, "_FEWEST_ROWS_PER_PART", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return a data directory in which every table is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        write_table(data_dir, table, [])
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward(small, tmp_path_factory) -> str:
    """Return a copy of the small dataset with injected nulls, duplicate rows and hot keys.

    One customer and one order each account for about a third of the sales lines.
    """
    data_dir = tmp_path_factory.mktemp("awkward")
    rng = random.Random(7)
    hot_keys = {
        schemas.SALES.name: ("userid", "orderid"),
        schemas.RAW_DETAILS.name: ("orderid",),
    }
    unmodified_tables = (schemas.UPLOADS, schemas.DAMAGED_LINES, schemas.METRIC_REPORTS)
    for table in TABLES:
        rows = read_rows(small, table)
        hot_values = {
            key: rows[len(rows) // 2][key] for key in hot_keys.get(table.name, ())
        }
        for row in rows if table not in unmodified_tables else ():
            row.update(
                {
                    key: value
                    for key, value in hot_values.items()
                    if rng.random() < 1 / 3
                }
            )
            row.update({name: None for name in list(row)[2:] if rng.random() < 0.04})
        if table not in (*unmodified_tables, schemas.SCORING_REQUESTS):
            rows += rng.sample(rows, len(rows) // 20)
        write_table(data_dir, table, rows)
    return str(data_dir)
