"""Test catalog queries against independent reference SQL on sample, edge-case and empty tables."""

from functools import partial

import pytest

from daybook import crosscheck
from daybook.catalog import QUERIES, writes_tables
from daybook.frames import run_concurrently
from tests.support import assert_matches_statement, assert_same_rows, collect_rows

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if crosscheck.get_query_sql(query)
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(
    spark, sample_tables, odd_tables, empty_tables, name
):
    compare = partial(assert_matches_statement, spark, QUERIES[name])
    folders = sample_tables, odd_tables, empty_tables
    run_concurrently(spark, *(partial(compare, folder) for folder in folders))


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_handles_empty_tables(spark, empty_tables, name):
    expected_count = 7 * 24 if name == "hourly_traffic_forecast" else 0
    assert len(QUERIES[name](spark, empty_tables).collect()) == expected_count


@pytest.mark.parametrize("name", list(filter(writes_tables, QUERIES)))
def test_rerun_on_same_warehouse_is_idempotent(spark, odd_tables, warehouse, name):
    first, second = (
        collect_rows(QUERIES[name](spark, odd_tables, warehouse.root)) for _ in range(2)
    )
    assert_same_rows(second, first)
