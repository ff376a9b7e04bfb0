"""Compare every plan that has an exact result with its reference SQL, on realistic and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from stepwell.plans import get_all_plans
from stepwell.plans.sql import list_sql_plans, render_sql
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since running them sequentially would leave most cores idle."""
    plans = get_all_plans()

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(plans[name](spark, data_dir), render_sql(name), data_dir)

    # Start the callback server up front. The first streaming query would start it lazily, which is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["folder"]): pool.submit(
                compare, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_plans())
@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_plan_matches_reference_sql(comparisons, folder, name):
    comparisons[name, folder].result()


@pytest.mark.parametrize(
    "other", [[], [("a", 1.0)] * 2, [("a", 1.000001)], [("a", None)], [("b", 1.0)]]
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 1.0)], other)
