"""Compare each query that has an exact result with its SQL or brute-force reference, on typical and edge-case data."""

import re
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from gleanery.plans.directory import named_queries
from gleanery.plans.sql import load_duckdb_statements
from tests.naive import analysis, documents, ingestion
from tests.support import (
    assert_same_rows,
    query_duckdb,
    make_event_reader,
    collect_rows,
)

QUERIES = named_queries()
STATEMENTS = load_duckdb_statements()
STATEMENTS["indexed_search"] = STATEMENTS["search_documents"]
REFERENCE_IMPLEMENTATIONS = vars(ingestion) | vars(documents) | vars(analysis)
EXACT_QUERIES = [
    name for name in QUERIES if name in STATEMENTS or name in REFERENCE_IMPLEMENTATIONS
]
# Matches a cross join, a row-at-a-time Python UDF, or an unpartitioned window.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"Cartesian|NestedLoopJoin|BatchEvalPython|windowspecdefinition\((specified|\S+ (ASC|DESC))"
)


@pytest.fixture(scope="module")
def folders(data_dir, odd_dir):
    return {"ordinary": data_dir, "odd": odd_dir}


@pytest.fixture(scope="module")
def events_of_all_queries(spark):
    return make_event_reader(spark)


@pytest.fixture(scope="module")
def results(spark, folders, request, events_of_all_queries):
    """Run the selected cases concurrently, because queries on small tables spend most of their time waiting."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_result"
    ]

    def run_query(name, tables):
        return collect_rows(QUERIES[name](spark, folders[tables]))

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "odd"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_result(results, folders, name, tables):
    input_dir = folders[tables]
    expected = (
        query_duckdb(STATEMENTS[name], input_dir)
        if name in STATEMENTS
        else list(REFERENCE_IMPLEMENTATIONS[name](input_dir))
    )
    assert expected
    assert_same_rows(results[name, tables].result(), expected)


def test_queries_have_no_unscalable_physical_plans(results, events_of_all_queries):
    wait(results.values())
    plans = filter(
        None,
        (event.get("physicalPlanDescription") for event in events_of_all_queries()),
    )
    matches = [UNSCALABLE_PLAN_PATTERN.search(plan) for plan in plans]
    assert len(matches) >= len(results)
    assert [
        match.string[max(0, match.start() - 200) : match.end() + 200]
        for match in filter(None, matches)
    ] == []


def test_every_sql_statement_has_a_matching_query():
    assert set(STATEMENTS) <= set(QUERIES)
