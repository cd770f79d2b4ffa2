"""Run every named query on sample, edge-case and empty tables.

Queries with a reference `.sql` file alongside them are compared against its result. The other
queries have dedicated tests and are only smoke-tested here.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymill.plans.registry import discover_queries, sql_files
from tests.support import assert_results_equal, run_reference_query, write_tables

# DuckDB fits these regressions in floating point; all other doubles must match exactly.
TOLERANCES = {"usage_trends": 1e-8}


def check(spark, data_dir, name, has_rows):
    result_df = discover_queries()[name](spark, data_dir)
    if name not in sql_files():
        assert bool(result_df.toArrow().num_rows) == has_rows
        return
    expected = run_reference_query(data_dir, name)
    assert expected.num_rows > 0 or not has_rows
    assert_results_equal(result_df, expected, TOLERANCES.get(name, 0.0))


@pytest.fixture(scope="module")
def checks(request, spark, strained_spark, data_root, awkward_dir, tmp_path_factory):
    """Run the selected checks concurrently, since a single small query leaves most cores idle."""
    inputs_by_dataset = {
        "sample": (spark, str(data_root / "sf0.01")),
        "awkward": (strained_spark, awkward_dir),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }
    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["tables"], case["name"]): pool.submit(
            check,
            *inputs_by_dataset[case["tables"]],
            case["name"],
            has_rows=case["tables"] != "empty"
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", discover_queries())
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query(checks, tables, name):
    checks[tables, name].result()
