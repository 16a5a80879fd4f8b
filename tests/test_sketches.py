"""Test sketch-based estimates against exact results."""

import bisect
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from daybook.analytics import queries, sketches
from daybook.datasets import CLICKSTREAM, TRANSACTIONS
from daybook.quality.queries import approx_column_cardinality
from tests.support import collect_rows, query_duckdb_rows


@pytest.fixture(params=["larger_tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_counts(counts):
    return pytest.approx(counts, rel=0.05, abs=3)


def assert_heavy_hitters(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        value for value, n in exact_counts.items() if n >= 0.002 * total
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert exact_counts[value] >= 0.001 * total
        assert abs(estimate - exact_counts[value]) <= 0.001 * total


def test_approx_active_users_is_within_tolerance(spark, folder, warehouse):
    exact_sql = """
        SELECT grain, date_trunc(grain, click_time)::DATE, count(DISTINCT user_id)
        FROM clicks, unnest(['day', 'week', 'month']) AS grains(grain)
        WHERE user_id IS NOT NULL AND click_time IS NOT NULL GROUP BY ALL
    """
    estimates = collect_rows(queries.approx_active_users(spark, folder, warehouse.root))
    assert {row[:2]: row[2] for row in estimates} == approx_counts(
        {row[:2]: row[2] for row in query_duckdb_rows(folder, exact_sql)}
    )


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark):
    user_days_df = spark.range(500_000).selectExpr(
        "id AS user_id", "DATE '2024-03-01' AS day"
    )
    sketches_df = sketches.build_daily_user_sketches(user_days_df)
    assert len(sketches_df.first().users) < 20_000
    assert [
        row.approx_users
        for row in sketches.estimate_active_users(sketches_df).collect()
    ] == approx_counts([500_000] * 3)


def test_approx_column_cardinality_is_within_tolerance(spark, folder):
    exact_sql = " UNION ALL ".join(
        f"SELECT '{dataset.name}', ingest_date, '{column}', count({column}),"
        f" count(DISTINCT {column}) FROM {view} GROUP BY ALL"
        for dataset, view in (
            (CLICKSTREAM, "click_values"),
            (TRANSACTIONS, "transaction_values"),
        )
        for column in dataset.columns
    )
    estimates = collect_rows(approx_column_cardinality(spark, folder))
    expected = query_duckdb_rows(folder, exact_sql)
    assert [row[:4] for row in estimates] == [row[:4] for row in expected]
    assert [row[4] for row in estimates] == approx_counts([row[4] for row in expected])


def test_approx_usd_quantiles_are_within_rank_tolerance(spark, folder):
    amounts = defaultdict(list)
    amounts_sql = "SELECT upper(currency), amount_in_usd FROM converted WHERE amount_in_usd NOT NULL"
    for currency, value in sorted(query_duckdb_rows(folder, amounts_sql)):
        amounts[currency].append(value)
    estimates = collect_rows(queries.approx_usd_quantiles(spark, folder))
    assert [row[:3] for row in estimates] == [
        (currency, pct, len(group))
        for currency, group in amounts.items()
        for pct in (50, 90, 99)
    ]
    for currency, pct, n_rows, value in estimates:
        min_rank = amounts[currency].index(value) + 1
        max_rank = bisect.bisect(amounts[currency], value)
        tolerance = 0.001 * n_rows + 1
        assert min_rank - tolerance <= pct / 100 * n_rows <= max_rank + tolerance


def test_approx_heavy_hitters_are_within_tolerance(spark, folder):
    heavy_hitters = collect_rows(queries.approx_heavy_hitters(spark, folder))
    page_expr = "regexp_extract(page_url, '^[^?#]*')"
    for name, key in {
        "user_id": "user_id::TEXT",
        "session_id": "session_id",
        "page": page_expr,
    }.items():
        exact_sql = f"SELECT {key}, count(*) FROM click_values WHERE {key} IS NOT NULL GROUP BY 1"
        estimates = {
            value: n_rows
            for key_name, value, n_rows in heavy_hitters
            if key_name == name
        }
        assert_heavy_hitters(estimates, dict(query_duckdb_rows(folder, exact_sql)))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    value = F.when(bucket < 333, -1).when(bucket < 335, -2).otherwise(F.col("id"))
    df = spark.range(400_000).select(value.cast("string").alias("value"))
    result_df = sketches.find_heavy_hitters(df, {"value": F.col("value")})
    exact_counts = dict(
        zip(*df.groupBy("value").count().toArrow().to_pydict().values())
    )
    assert_heavy_hitters(
        dict(collect_rows(result_df, "key_value", "approx_rows")), exact_counts
    )
