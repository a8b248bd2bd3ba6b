"""Check that every query runs successfully on empty input tables."""

import pytest

from tests.samples import write
from tickloom.catalogue import QUERIES
from tickloom.schemas import RECORDING_SCHEMAS


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty")
    for name, schema in RECORDING_SCHEMAS.items():
        write(directory / f"{name}.parquet", [], schema)
    return str(directory)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    rows = QUERIES[name](spark, empty_dir).collect()
    assert len(rows) == (24 if name == "signal_threshold_sweep" else 0)
