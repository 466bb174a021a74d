"""Every query with a reference SQL statement returns exactly the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playtally.registry import discover_queries
from playtally.statements import has_statement, build_statement
from tests.comparing import assert_matches_sql

QUERIES = discover_queries()
SQL_QUERY_NAMES = [name for name in QUERIES if has_statement(name)]
# Results are empty exactly when the inputs are, with two exceptions: the migration logs its runs
# even for empty input, and the edge-case rounds only have sessions after the quadrants' date range.
EXPECT_EMPTY_OVERRIDES = {
    ("churn_schema_migration", "empty_dir"): False,
    ("level_quadrants", "awkward_dir"): True,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since query planning dominates on small tables."""

    def compare(name, data_dir):
        return assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, build_statement(name)
        )

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    data_dirs = {tables: request.getfixturevalue(tables) for _, tables in cases}
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(compare, name, data_dirs[tables])
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


def test_only_sketch_model_and_file_expiry_queries_lack_reference_sql():
    queries_without_sql = QUERIES.keys() - {*SQL_QUERY_NAMES, "expire_superseded_files"}
    modules = {QUERIES[name].__module__ for name in queries_without_sql}
    assert modules == {
        "playtally.plans.sketches.queries",
        "playtally.plans.models.queries",
    }


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(comparisons, name, tables):
    row_count = comparisons[name, tables].result()
    assert (row_count == 0) == EXPECT_EMPTY_OVERRIDES.get(
        (name, tables), tables == "empty_dir"
    )
