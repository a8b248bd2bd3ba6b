import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_market import write_edge_case_market_data
from tickloom.session import (
    REPLAY_MIN_BATCHES,
    SLICE_ROWS,
    build_session,
    session_options,
)

pytest.register_assert_rewrite("tests.compare")

# On small test inputs, the optimising JIT compiler and parallel GC cost more than they save.
_TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -Xms1g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone far from UTC with daylight saving to verify results are time zone independent.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.extraJavaOptions": _TEST_JVM_OPTIONS,
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("odd_market")
    write_edge_case_market_data(output_dir)
    return str(output_dir)


@pytest.fixture(params=["recorded", "odd"])
def data_dir(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Run a test on recorded data with defaults, and on edge-case data via large-input code paths."""
    if request.param == "recorded":
        yield str(request.getfixturevalue("data_root") / "sf0.001")
    else:
        with session_options(
            spark, {SLICE_ROWS.key: "50", REPLAY_MIN_BATCHES.key: "3"}
        ):
            yield request.getfixturevalue("odd_dir")


@pytest.fixture(params=[SLICE_ROWS.default, 3], ids=["whole", "sliced"])
def slicing(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with the default slice size, then with each series split into many slices."""
    with session_options(spark, {SLICE_ROWS.key: str(request.param)}):
        yield
