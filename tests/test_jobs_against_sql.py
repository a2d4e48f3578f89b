"""Compare every job expressible in SQL with its reference query, on typical and edge-case extracts."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import salesmart
from salesmart.cli import jobs
from salesmart.sql import load_query
from tests.support import assert_matches_sql

JOBS_WITH_SQL = {
    path.stem for path in Path(salesmart.__file__).parent.glob("*/sql/*.sql")
}
# These jobs involve XML parsing, multi-step loads, approximate aggregations or ML models.
# Other modules test them against brute-force implementations or their error bounds.
JOBS_WITHOUT_SQL = {
    "quarantine_retry",
    "staging_all_tables_run",
    "check_text_formats",
    "sales_by_income_band",
    "approx_distinct_customers",
    "approx_order_value_quantiles",
    "customer_segments",
    "late_shipment_model",
    "territory_order_forecast",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, medium_extracts, awkward_extracts):
    """Run the selected comparisons concurrently. On data this small, a single job leaves most cores idle."""
    folders = {"ordinary": medium_extracts, "awkward": awkward_extracts}

    def compare(name, extracts):
        assert_matches_sql(
            jobs()[name](spark, folders[extracts]), folders[extracts], load_query(name)
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["extracts"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("extracts", ["ordinary", "awkward"])
@pytest.mark.parametrize("name", sorted(JOBS_WITH_SQL & set(jobs())))
def test_job_matches_sql(comparisons, name, extracts):
    comparisons[name, extracts].result()
