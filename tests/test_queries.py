"""Tests that each named query with a SQL equivalent matches DuckDB's result for that SQL."""

from __future__ import annotations

import pytest

from opslens.plans.expected import expected_sql, list_sql_queries
from opslens.plans.index import named_queries
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import assert_matches_sql, checked_ahead

QUERIES = named_queries()

CASES = [
    (tables, name) for tables in ("sample", "awkward") for name in list_sql_queries()
]
CASES += [("empty", name) for name in QUERIES]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, tmp_path_factory):
    data_dirs = {
        "sample": sample_dir,
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_tables(tmp_path_factory.mktemp("empty")),
    }

    def assert_query_result(tables: str, name: str) -> None:
        result = QUERIES[name](spark.newSession(), data_dirs[tables])
        if tables == "empty":
            assert result.collect() == []
        else:
            assert_matches_sql(result, data_dirs[tables], expected_sql(name))

    with checked_ahead(request, assert_query_result) as outcomes:
        yield outcomes


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
