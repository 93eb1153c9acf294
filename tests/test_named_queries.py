"""Test every named query that has a SQL equivalent against DuckDB."""

import pytest

from starcast.plans import catalog
from tests.builders import LARGE_SCALE_SETTINGS, run_queries_concurrently, settings

QUERIES = catalog.get_named_queries()
SQL_QUERY_NAMES = [name for name in QUERIES if catalog.has_sql(name)]


@pytest.fixture(scope="module")
def on_shared_tables(spark, data_dir):
    return run_queries_concurrently(spark, SQL_QUERY_NAMES, data_dir)


@pytest.fixture(scope="module")
def on_dirty_tables(spark, awkward_dir):
    with settings(spark, LARGE_SCALE_SETTINGS):
        return run_queries_concurrently(spark, SQL_QUERY_NAMES, awkward_dir)


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
