from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tickloom.llm.hot_keys import HOT_KEY_ROWS
from tickloom.session import session_options


@pytest.fixture(params=[HOT_KEY_ROWS.default, 1], ids=["plain", "salted"])
def salting(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with the default hot-key threshold, then with every repeated key treated as hot."""
    with session_options(spark, {HOT_KEY_ROWS.key: str(request.param)}):
        yield
