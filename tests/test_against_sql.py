"""Test that every report and stream with a SQL definition matches that SQL's result exactly."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from offblock.catalog import REPORTS, STREAMS
from offblock.sql_definitions import get_definition, has_definition
from tests.helpers import assert_matches_sql

QUERIES = {
    name: query for name, query in (REPORTS | STREAMS).items() if has_definition(name)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, medium_dir, awkward_dir, empty_dir):
    """Run the selected comparisons in a thread pool, since each one leaves most cores idle."""
    data_dirs = {"sample": medium_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare(name, data):
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[data]), get_definition(name), data_dirs[data]
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {(case["name"], case["data"]): pool.submit(compare, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["awkward", "sample", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_result_matches_sql_definition(comparisons, name, data):
    comparisons[name, data].result()
