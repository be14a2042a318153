"""Smoke tests for named queries without a SQL definition, on edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from threading import Lock

import pytest

from playlog.cli import get_named_queries
from playlog.plans.definitions import list_definition_names, load_definition
from tests import awkward
from tests.support import data_folder, write_inputs

QUERIES = get_named_queries()
CATALOG_QUERIES = {"dashboard_catalog", "hourly_refresh", "publish_models"}
UNDEFINED_QUERIES = sorted(set(QUERIES) - set(list_definition_names()))


@pytest.fixture(scope="module")
def folder_of(tmp_path_factory):
    synthetic_dirs = {
        "awkward": write_inputs(tmp_path_factory.mktemp("awkward"), **awkward.tables()),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }
    return lambda dataset: synthetic_dirs.get(dataset) or data_folder("sf0.01")


@pytest.fixture(scope="module")
def results(request, spark, folder_of):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    catalog_lock = Lock()

    def run_query(name, tables):
        with catalog_lock if name in CATALOG_QUERIES else nullcontext():
            return QUERIES[name](spark, folder_of(tables)).toArrow()

    tests = [test for test in request.session.items if test.module is request.module]
    selected_cases = [test.callspec.params for test in tests]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", UNDEFINED_QUERIES)
def test_query_without_definition_returns_rows_only_for_nonempty_input(
    results, name, tables
):
    assert (results[name, tables].result().num_rows > 0) == (tables == "awkward")
