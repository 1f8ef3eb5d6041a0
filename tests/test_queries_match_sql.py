"""Compare every deterministic query with its reference SQL on realistic, edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.compare import assert_matches_sql
from watchloom.cli import discover_queries

QUERIES = discover_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(query.__module__.replace(".queries", ".sql")),
            name.upper(),
            None,
        )
    )
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Yield futures for the selected comparisons on one dataset, keyed by query name.

    Comparisons run concurrently because a single one would leave most cores idle.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    session = spark.newSession()
    if request.param == "awkward":
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def compare(name):
        assert_matches_sql(QUERIES[name](session, data_dir), STATEMENTS[name], data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case["name"]: pool.submit(compare, case["name"])
        for case in cases
        if case["comparisons"] == request.param
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()
