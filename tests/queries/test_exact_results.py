"""Compare each query that has reference SQL against the result of running that SQL in DuckDB on the same files."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tablepulse.cli import get_builtin_queries
from tests.compare import assert_matches_sql

QUERIES = get_builtin_queries()


def get_reference_sql(name):
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def comparisons(spark, data_dir, side_by_side):
    return side_by_side(
        lambda name: assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, get_reference_sql(name)
        )
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
