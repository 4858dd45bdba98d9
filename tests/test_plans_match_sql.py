from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, run_sql
from tillstream.plans.catalog import all_plans
from tillstream.plans.sql import list_sql_plans, load_plan_sql


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected plans and their reference SQL concurrently up front, as one small job leaves most cores idle."""

    def run_plan_and_sql(name: str, data_dir: str) -> tuple[pa.Table, pa.Table]:
        return all_plans()[name](spark, data_dir).toArrow(), run_sql(
            data_dir, load_plan_sql(name)
        )

    cases = [
        test.callspec.params
        for test in request.session.items
        if "outcomes" in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                run_plan_and_sql, case["name"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["typical_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("name", list_sql_plans())
def test_plan_matches_reference_sql(outcomes, name, data):
    assert_same_rows(*outcomes[name, data].result())


@pytest.mark.parametrize("name", list_sql_plans())
def test_reference_sql_returns_rows_for_edge_case_data(awkward_data, name):
    assert run_sql(awkward_data, load_plan_sql(name)).num_rows > 0


@pytest.mark.parametrize(
    "values", [[1, 2], [1, 2, 2, 2], [1, 1, 2], [1, 2, None], [1.0, 2.0, 2.0]]
)
def test_assert_same_rows_detects_mismatch(values):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"n": values}), pa.table({"n": [2, 1, 2]}))
