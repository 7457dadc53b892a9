"""Compare every registered query that has a SQL equivalent against DuckDB.

The edge-case tables run in a session with SKEW_SETTINGS, so the hot-key and large-join code paths are
checked against the same reference SQL as the default paths.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from recordlake.queries.registry import all_queries, sql_for
from tests.awkward_tables import write_edge_case_tables
from tests.builders import SKEW_SETTINGS, session_with
from tests.comparison import assert_matches_sql

QUERIES = {name: query for name, query in all_queries().items() if sql_for(query)}


@pytest.fixture(scope="module")
def comparisons(request, spark, small_tables, tmp_path_factory):
    """Run the selected comparisons concurrently, since job scheduling dominates query time on small tables."""
    scenarios = {
        "small": (small_tables, {}),
        "awkward": (
            write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
            SKEW_SETTINGS,
        ),
    }

    def compare(tables: str, name: str) -> None:
        data_dir, settings = scenarios[tables]
        query = QUERIES[name]
        assert_matches_sql(
            query(session_with(spark, settings), data_dir), sql_for(query), data_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["tables"], case["name"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small", "awkward"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in all_queries().values())
