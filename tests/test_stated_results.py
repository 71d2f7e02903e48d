"""Tests that every query with a reference SQL file matches its output on both typical and edge-case tables.

The edge-case tables use the plans a cluster would run: broadcasting is disabled, and hot keys are detected and salted.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rentfold import queries
from rentfold.expected import stated_results
from rentfold.operators import joins
from rentfold.runtime import clone_session
from tests.support.results import assert_matches_reference

QUERIES_WITH_REFERENCE_SQL = [
    name for name in queries.QUERIES if name in stated_results()
]


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    """Yield futures for the selected test cases. Planning dominates small queries, so they run concurrently."""
    no_broadcast_session = clone_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )

    def run_query(name, data_dir):
        return getattr(queries, name)(
            no_broadcast_session if data_dir == odd_dir else spark, data_dir
        ).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_args = [
        (case["name"], request.getfixturevalue(case["data_dir"])) for case in cases
    ]
    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        # With so few rows, detecting any hot key requires a full sample and a low skew threshold.
        monkeypatch.setattr(joins, "SAMPLED_SHARE", 1.0)
        monkeypatch.setattr(joins, "fair_share", lambda _: 0.005)
        yield {args: pool.submit(run_query, *args) for args in query_args}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(results, name, data_dir):
    result = results[name, data_dir].result()
    assert_matches_reference(result, name, data_dir)
