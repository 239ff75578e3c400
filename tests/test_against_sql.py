"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from landfall.catalog import all_queries
from landfall.specs import load_specs
from tests.comparing import assert_matches_sql

QUERIES, SPECS = all_queries(), load_specs()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_handles_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if name in SPECS:
        assert_matches_sql(result, empty_dir, SPECS[name])
    else:
        assert result.collect() == []
