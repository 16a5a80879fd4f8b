"""Data skew tests for jobs that sort by key: one hot key has half of all rows within a few minutes."""

import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from itertools import pairwise

import pytest

from daybook.analytics.sessions import clicks_before, funnel
from daybook.frames import create_local_df
from daybook.quality.payments import double_charges
from tests.support import assert_same_rows, measured, collect_rows

CLICK_SCHEMA = "user_id long, session_id string, page_url string, click_time timestamp"
PAYMENT_SCHEMA = "transaction_id long, user_id long, amount double, currency string, txn_time timestamp"
FUNNEL_STAGES = ("/product/1", "/cart", "/checkout", "/thanks")
N_ROWS = 4000


def make_timestamp(offset_seconds):
    return datetime(2024, 3, 1, 10, tzinfo=UTC) + timedelta(seconds=offset_seconds)


def get_skewed_user_id(row_index):
    """Return a user ID, assigning every even row to the hot key (user 0)."""
    return row_index % 2 * (row_index % 400)


@pytest.fixture
def spread_rows(spark):
    """Yield a runner that returns a job's rows and asserts each task read under `N_ROWS / 4` shuffle rows."""

    def run(job, *input_dfs):
        with measured(spark) as metrics:
            rows = collect_rows(job(*input_dfs))
        assert 0 < metrics.most_rows_fetched < N_ROWS / 4
        return rows

    spark.conf.set("spark.sql.adaptive.enabled", False)
    spark.conf.set("spark.sql.shuffle.partitions", 16)
    yield run
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    spark.conf.set("spark.sql.adaptive.enabled", True)


@pytest.mark.parametrize("n_seconds", [1, 1100])
def test_double_charges_pairs_consecutive_charges_under_skew(
    spark, spread_rows, n_seconds
):
    rng = random.Random(1)
    charges_by_user = defaultdict(list)
    rows = [
        (n, get_skewed_user_id(n), 5.0, "EUR", make_timestamp(rng.randrange(n_seconds)))
        for n in range(N_ROWS)
    ]
    for txn_id, user_id, *_, txn_time in rows:
        charges_by_user[user_id].append((txn_time, txn_id))
    expected = [
        (txn_id, prev_id, user_id, 5.0, "EUR", (txn_time - prev_time).total_seconds())
        for user_id, charges in charges_by_user.items()
        for (prev_time, prev_id), (txn_time, txn_id) in pairwise(sorted(charges))
        if txn_time - prev_time <= timedelta(seconds=60)
    ]
    assert_same_rows(
        spread_rows(double_charges, create_local_df(spark, rows, PAYMENT_SCHEMA)),
        expected,
    )


@pytest.mark.parametrize("n_seconds", [1, 1800])
def test_counts_clicks_before_each_payment_under_skew(spark, spread_rows, n_seconds):
    rng, expected = random.Random(2), []
    clicks = [
        (get_skewed_user_id(n), str(n), "/", make_timestamp(rng.randrange(n_seconds)))
        for n in range(N_ROWS)
    ]
    payments = [
        (n, get_skewed_user_id(n), 5.0, "EUR", make_timestamp(n * 50 - 100))
        for n in range(80)
    ]
    for txn_id, user_id, *_, txn_time in payments:
        window_start = txn_time - timedelta(minutes=30)
        click_times = [
            time
            for click_user_id, *_, time in clicks
            if click_user_id == user_id and window_start <= time <= txn_time
        ]
        if click_times:
            txn_time, first_click_time = (
                time.replace(tzinfo=None) for time in (txn_time, min(click_times))
            )
            expected.append(
                (txn_id, user_id, txn_time, len(click_times), first_click_time)
            )
    input_dfs = create_local_df(spark, payments, PAYMENT_SCHEMA), create_local_df(
        spark, clicks, CLICK_SCHEMA
    )
    assert_same_rows(spread_rows(clicks_before, *input_dfs), expected)


@pytest.mark.parametrize(("phases", "reached"), [("0123", 4), ("3210", 1), ("0213", 2)])
def test_funnel_enforces_stage_order_under_skew(spark, spread_rows, phases, reached):
    def get_page_url(row_index):
        return FUNNEL_STAGES[
            (
                0
                if get_skewed_user_id(row_index)
                else int(phases[row_index * len(phases) // N_ROWS])
            )
        ]

    clicks = [
        (1, str(get_skewed_user_id(n)), get_page_url(n), make_timestamp(n / 10))
        for n in range(N_ROWS)
    ]
    [(_, *counts)] = spread_rows(funnel, create_local_df(spark, clicks, CLICK_SCHEMA))
    assert counts == [201, 201, *(int(reached >= stage) for stage in (2, 3, 4))]
