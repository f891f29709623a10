"""Compare catalog queries with their brute-force reference implementations."""

import importlib

import pytest

from tests.brute_force.world import ReferenceContext
from tests.odd_rows import CSV_HEADER
from tests.support import assert_same_rows, run_queries, write_tables
from threatsift.plans.catalog import QUERIES

# The approximate query returns a subset of the exact pairs, which test_estimates.py verifies.
EXACT_QUERIES = [name for name in QUERIES if name != "similar_message_pairs_approx"]


def brute_force(name, context):
    module_name = QUERIES[name].__module__.rpartition(".")[2]
    return list(
        getattr(importlib.import_module(f"tests.brute_force.{module_name}"), name)(
            context
        )
    )


@pytest.fixture(scope="module")
def empty_world(tmp_path_factory):
    header_only = [dict(file_id=1, file_name="batch.csv", content=CSV_HEADER)]
    return ReferenceContext(
        write_tables(tmp_path_factory.mktemp("empty"), batch_files=header_only)
    )


@pytest.fixture(scope="module")
def empty_results(spark, empty_world):
    return run_queries(spark, empty_world.folder, EXACT_QUERIES)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_reference_on_edge_cases(name, results, world):
    expected = brute_force(name, world)
    assert expected, "the comparison would be vacuous"
    assert_same_rows(results(name), expected)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_reference_on_empty_tables(name, empty_results, empty_world):
    assert_same_rows(empty_results(name), brute_force(name, empty_world))
