"""Check that each query with reference SQL returns the same columns, types and rows as that SQL."""

import pytest

from tests.compare import assert_tables_equal, run_sql
from tickloom.catalogue import QUERIES, get_reference_sql


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(get_reference_sql(QUERIES[name]), data_dir)
    assert expected.num_rows > 0
    assert_tables_equal(QUERIES[name](spark, data_dir).toArrow(), expected)
