"""Tests for model quality on holdout data and for holdout leakage into the models."""

import random
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.datasets import CLICKSTREAM
from daybook.frames import create_local_df
from daybook.models import currencies, purchases, queries, traffic
from daybook.sources.tables import RawTables
from tests.support import (
    assert_same_rows,
    parse_utc_timestamp,
    click,
    day,
    make_payment_row,
    make_rates_response,
    collect_rows,
    query_duckdb_rows,
    write_tables,
)

SESSIONS_SQL = """
    SELECT session_id, bool_or(page = '/thanks') FROM clicks
    WHERE session_id IS NOT NULL AND click_time IS NOT NULL AND page IS NOT NULL
    GROUP BY 1 HAVING min(click_time) >= '{cutoff}'
"""
PAGE_SHARES_SQL = """
    SELECT user_id, avg((page = '/search')::INT), avg(starts_with(page, '/category/')::INT),
           avg(starts_with(page, '/product/')::INT),
           avg((page IN ('/cart', '/checkout', '/thanks'))::INT),
           avg((page = '/account' OR starts_with(page, '/help/'))::INT)
    FROM clicks WHERE user_id IS NOT NULL AND page IS NOT NULL GROUP BY 1
"""
UNTRAINED_PAYMENTS_SQL = """
    SELECT transaction_id,
           if(upper(currency) IN ('USD', 'EUR', 'GBP', 'INR', 'JPY'), upper(currency), NULL) AS code
    FROM newest
    WHERE if(code IS NULL, regexp_full_match(currency, '[A-Za-z]{{3}}') IS NOT TRUE,
             ingest_date >= '{cutoff}')
"""


def test_purchase_model_meets_auc_and_calibration_thresholds(spark, larger_tables):
    predictions = collect_rows(queries.session_purchase_model(spark, larger_tables))
    expected = query_duckdb_rows(
        larger_tables, SESSIONS_SQL.format(cutoff=date(2024, 3, 25))
    )
    assert [row[:2] for row in predictions] == expected
    _, purchased, probability = map(np.array, zip(*predictions))
    margins = probability[purchased, None] - probability[~purchased]
    assert (np.sign(margins).mean() + 1) / 2 >= 0.68
    assert probability.mean() == pytest.approx(purchased.mean(), abs=0.06)


def test_purchase_predictions_use_only_first_clicks_of_scored_sessions(
    spark, odd_tables
):
    clicks_df = RawTables(spark, odd_tables).values(CLICKSTREAM)
    clicks_df = clicks_df.withColumn(
        "session_id", F.concat("session_id", F.dayofyear("click_time"))
    )
    predictions = collect_rows(purchases.predict_purchases(clicks_df, day(3)))
    later_clicks = [
        (1, row[0], "/thanks", datetime(2262, 2, 1, tzinfo=UTC), day(9))
        for row in predictions
    ]
    extended_df = clicks_df.union(
        create_local_df(spark, later_clicks, clicks_df.schema.toNullable().toDDL())
    )
    new_predictions = collect_rows(purchases.predict_purchases(extended_df, day(3)))
    assert all(purchased for _, purchased, _ in new_predictions)
    assert len({row[2] for row in predictions}) > 1 and all(
        0 < row[2] < 1 for row in predictions
    )
    assert [row[2] for row in new_predictions] == pytest.approx(
        [row[2] for row in predictions]
    )


def test_user_segments_explain_page_share_variance(spark, larger_tables):
    users = collect_rows(queries.user_segments(spark, larger_tables))
    assert_same_rows(
        [row[:-1] for row in users], query_duckdb_rows(larger_tables, PAGE_SHARES_SQL)
    )
    shares = np.array([row[1:-1] for row in users])
    segments = np.array([row[-1] for row in users])

    def sum_squared_deviations(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(segments) == {0, 1, 2, 3}
    assert sum(
        sum_squared_deviations(shares[segments == n]) for n in range(4)
    ) <= 0.6 * sum_squared_deviations(shares)


def test_fewer_users_than_segments(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, clickstream_raw=[click(1), click(2), click(None)]
    )
    assert collect_rows(
        queries.user_segments(spark, tables_dir), "user_id", "segment"
    ) == [(1, 0), (2, 0)]


def test_currency_suggestions_meet_accuracy_threshold(spark, larger_tables):
    suggestions = collect_rows(queries.currency_repair_model(spark, larger_tables))
    expected = query_duckdb_rows(
        larger_tables, UNTRAINED_PAYMENTS_SQL.format(cutoff=date(2024, 3, 25))
    )
    assert [row[:2] for row in suggestions] == expected
    assert (
        np.mean([label == prediction for _, label, prediction in suggestions if label])
        >= 0.75
    )


def test_holdout_currencies_do_not_influence_suggestions(
    spark, odd_tables, either_join
):
    transactions_df = RawTables(spark, odd_tables).current_transactions()
    is_holdout_usd = (F.col("ingest_date") >= day(4)) & (F.upper("currency") == "USD")
    relabeled_df = transactions_df.withColumn(
        "currency", F.when(is_holdout_usd, "INR").otherwise(F.col("currency"))
    )
    before, after = (
        collect_rows(currencies.suggest_currencies(df, day(4)))
        for df in (transactions_df, relabeled_df)
    )
    expected = query_duckdb_rows(
        odd_tables, UNTRAINED_PAYMENTS_SQL.format(cutoff=day(4))
    )
    assert [row[:2] for row in before] == expected
    assert [row[2] for row in before] == [row[2] for row in after]
    assert None not in [row[2] for row in before]


def test_forecast_outperforms_previous_week_mean_baseline(spark, larger_tables):
    hourly_sql = (
        "SELECT date_trunc('hour', click_time), count(*) FROM clicks GROUP BY 1"
    )
    counts = dict(query_duckdb_rows(larger_tables, hourly_sql))
    hours = [parse_utc_timestamp("2024-04-01") + timedelta(hours=n) for n in range(168)]
    forecast_rows = collect_rows(queries.hourly_traffic_forecast(spark, larger_tables))
    assert [row[:2] for row in forecast_rows] == [
        (hour, counts.get(hour, 0)) for hour in hours
    ]
    _, actual, forecast = map(np.array, zip(*forecast_rows))
    baseline = np.mean([counts.get(hour - timedelta(days=7), 0) for hour in hours])
    assert np.abs(actual - forecast).mean() <= 0.75 * np.abs(actual - baseline).mean()


def test_forecast_week_does_not_leak_into_training(spark, odd_tables):
    clicks_df = RawTables(spark, odd_tables).clicks()
    history_df = clicks_df.filter(f"click_time < '{day(4)}'")
    history_only_forecast, full_data_forecast = (
        collect_rows(traffic.forecast_week(df, day(4)), "hour_start", "forecast_clicks")
        for df in (history_df, clicks_df)
    )
    assert_same_rows(full_data_forecast, history_only_forecast)
    assert (
        min(forecast for _, forecast in history_only_forecast)
        == 0
        < max(forecast for _, forecast in history_only_forecast)
    )


def test_payments_deviating_from_user_history_have_highest_anomaly_scores(
    spark, tmp_path
):
    rng, payments, clicks = random.Random(1), [], []

    def add_payment(user_id, amount_factor=1, currency="EUR", hour=18, with_click=True):
        txn_time = parse_utc_timestamp("2024-03-01") + timedelta(
            days=len(payments), hours=hour
        )
        amount = str(amount_factor * 10 * (user_id + 1) * rng.lognormvariate(0, 0.2))
        payments.append(
            make_payment_row(len(payments), user_id, amount, currency, str(txn_time))
        )
        if with_click:
            clicks.append(click(user_id, time=str(txn_time - timedelta(minutes=5))))

    add_payment(0, amount_factor=100)
    add_payment(1, currency="USD")
    add_payment(2, hour=3)
    add_payment(3, with_click=False)
    add_payment(4, amount_factor=-1)
    for index in range(600):
        add_payment(index % 10)
    rates = [(1, day(1), 200, make_rates_response(USD=1, EUR=1))]
    tables_dir = write_tables(
        tmp_path,
        transactions_raw=payments,
        clickstream_raw=clicks,
        rate_responses=rates,
    )
    scored_rows = queries.transaction_anomaly_model(spark, tables_dir).collect()
    top_anomalies = sorted(scored_rows, key=lambda row: -row.anomaly_score)[:4]
    reasons = {row.transaction_id: row.main_reason for row in top_anomalies}
    assert reasons == {0: "amount", 1: "currency", 2: "hour", 3: "browsing"}
    assert top_anomalies[0].is_anomalous
    assert len(scored_rows) == len(payments) - 1


def test_every_valid_payment_gets_a_finite_score(spark, odd_tables):
    valid_payments_sql = """
        SELECT transaction_id FROM newest
        WHERE user_id IS NOT NULL AND txn_time IS NOT NULL AND amount_in_usd IS NOT NULL
          AND amount > 0 AND upper(currency) IN ('USD', 'EUR', 'GBP', 'INR', 'JPY')
    """
    scored_df = queries.transaction_anomaly_model(spark, odd_tables)
    ids, scores = zip(*collect_rows(scored_df, "transaction_id", "anomaly_score"))
    assert list(zip(ids)) == query_duckdb_rows(odd_tables, valid_payments_sql)
    assert np.isfinite(scores).all()
