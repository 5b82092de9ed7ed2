"""Test every query against its reference SQL statement and documented schema."""

import pytest

from tests.compare import assert_same_rows, run_sql_statement
from tests.documented import DOCUMENTED_SCHEMAS, assert_matches_documented_schema
from tests.rows import append_table_file
from tests.side_by_side import started_cases
from tickfold.catalog import find_queries
from tickfold.schemas import TABLES
from tickfold.statements import find_statement_files

QUERIES = find_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & find_statement_files().keys())


def run_queries(request, spark, data_dir):
    with started_cases(
        request, lambda name: QUERIES[name](spark, data_dir).toArrow()
    ) as results:
        yield results


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    yield from run_queries(request, spark, odd_dir)


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    yield from run_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    empty_dir = str(tmp_path_factory.mktemp("empty"))
    for table in TABLES:
        append_table_file(empty_dir, table, [])
    yield from run_queries(request, spark, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_edge_cases(name, odd_results, odd_dir):
    expected = run_sql_statement(name, odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(odd_results[name].result(), expected)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() | DOCUMENTED_SCHEMAS.keys()))
def test_query_matches_documented_schema_and_key(name, odd_results):
    assert_matches_documented_schema(name, odd_results[name].result())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_sample_data(name, sample_results, sample_dir):
    assert_same_rows(sample_results[name].result(), run_sql_statement(name, sample_dir))


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_returns_no_rows_for_empty_tables(name, empty_results):
    assert empty_results[name].result().num_rows == 0
