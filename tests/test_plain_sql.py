"""Tests that every query with reference SQL returns the same result as that SQL."""

from __future__ import annotations

import pytest

from skytally.catalog import QUERIES
from skytally.plain_sql import load_query_sql
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if load_query_sql(query)]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), load_query_sql(QUERIES[name]), data_dir
    )
