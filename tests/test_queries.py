"""Compare each query that has a SQL equivalent against its reference SQL.

Each query runs on the sample dataset with default settings, and on the edge-case dataset with
broadcast joins disabled, which exercises the query plans used for large datasets.
"""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, run_duckdb_sql
from wattline.operators.lookup import BROADCAST_LIMIT_SETTING
from wattline.registry import get_all_queries, get_plain_sql

EXACT_QUERIES = [name for name in get_all_queries() if get_plain_sql(name)]


@pytest.fixture(scope="module")
def results(request, spark, data_root, awkward):
    """Map selected cases to (actual, expected) futures, run concurrently as small jobs mostly wait."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    setups = {
        "sample": (spark, str(data_root / "sf0.01")),
        "awkward": (no_broadcast_session, awkward),
    }

    def run_case(name: str, delivery: str):
        session, data_dir = setups[delivery]
        return get_all_queries()[name](session, data_dir).toArrow(), run_duckdb_sql(
            data_dir, get_plain_sql(name)
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["delivery"])
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_case, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("delivery", ["sample", "awkward"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_its_sql(results, name, delivery):
    actual, expected = results.pop((name, delivery)).result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    for name, query in get_all_queries().items():
        assert query.__doc__
        assert f"| `{name}` |" in query_docs
