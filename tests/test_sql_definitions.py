"""Test that each query with a SQL definition returns exactly the same rows as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from perkmill.queries.definitions import SQL_FOLDER, load_sql_definition
from perkmill.queries.registry import discover_queries
from tests.support import assert_matches_sql, data_folder

QUERIES_WITH_SQL = [
    name for name in discover_queries() if (SQL_FOLDER / f"{name}.sql").exists()
]
MAIN_JOBS = [
    "rank_articles",
    "conform_schema",
    "label_restaurants_by_terms",
    "deal_catalog",
]
# These queries return too few rows on the edge-case dataset for a meaningful comparison.
SPARSE_QUERIES = [
    "incremental_scan",
    "match_unlisted_brands",
    "suggest_label_terms",
    "best_deals_per_city",
]


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(
        discover_queries()[name](spark, data_dir), load_sql_definition(name), data_dir
    )


@pytest.fixture(scope="module")
def awkward_checks(spark, awkward_dir, request):
    """Run the selected comparisons concurrently, since no single one saturates the CPU cores."""
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        query_names = (item.callspec.params["name"] for item in selected_tests)
        return {
            name: pool.submit(assert_query_matches_sql, spark, name, awkward_dir)
            for name in query_names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(awkward_checks, name):
    awkward_checks[name].result()


@pytest.mark.parametrize("name", MAIN_JOBS + SPARSE_QUERIES)
def test_matches_sql_on_realistic_data(spark, name):
    assert_query_matches_sql(spark, name, data_folder("sf0.01"))


@pytest.mark.parametrize(
    "name",
    ["rank_then_load", "deal_catalog", "dining_districts", "brand_groups"],
)
def test_matches_sql_on_empty_logs(spark, empty_dir, name):
    assert_query_matches_sql(spark, name, empty_dir)
