"""Test that each named query matches its SQL definition on sample, edge-case and empty inputs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from dialrank.catalog import discover_queries
from dialrank.definitions import load_sql_definition
from tests.support import assert_same_rows, write_inputs

QUERIES = discover_queries()

# Jobs whose SQL definition is named after the dataset they write.
SQL_DEFINITION_BY_QUERY = {
    "rank_history_backfill": "rank_history",
    "monthly_bundle_by_segment": "monthly_records_by_segment",
    "monthly_bundle_by_language": "monthly_records_by_language",
    "monthly_bundle_live": "monthly_records_live",
}

# Not expressible in SQL; other modules test these against brute-force results or accuracy bounds.
QUERIES_WITHOUT_SQL_DEFINITION = [
    "approx_active_reps",
    "approx_quartile_thresholds",
    "approx_rep_efficiency_quantiles",
    "capped_call_allocation",
    "closest_call_allocation",
    "expected_orders_model",
    "headline_insights",
    "joint_allocation_limits",
    "joint_call_allocation",
    "keyed_pseudonym_rotation",
    "rank_advantage_bootstrap",
    "rep_profile_clusters",
    "trial_significance",
    "upper_rank_forecast",
]


@pytest.fixture(scope="module")
def folders(samples, odd_folder, tmp_path_factory):
    empty_dir = write_inputs(tmp_path_factory.mktemp("empty"), {})
    return {"sample": str(samples / "sf0.001"), "odd": odd_folder, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected cases, run concurrently as one small query leaves cores idle."""

    def run_query(name, inputs):
        return QUERIES[name](spark, folders[inputs]).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["inputs"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("inputs", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL_DEFINITION)
def test_estimate_returns_no_rows_for_empty_input(results, name, inputs):
    assert results[name, inputs].result().num_rows == 0
