"""Test streaming jobs with out-of-order edge-case rows and failures before a batch is committed."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from daybook.catalog import STREAMING_JOBS
from daybook.datasets import CLICKSTREAM, TRANSACTIONS
from daybook.rates.book import ExchangeRates
from daybook.sinks.versioned_table import VersionedTable
from daybook.sources.tables import RawTables
from daybook.streaming import browsing
from daybook.streaming.arrivals import read_file_stream
from daybook.streaming.browsing import ClicksBeforePayments, HourlyPageViews, Visits
from daybook.streaming.loads import StreamingLoad
from daybook.streaming.monitor import ValidationMonitor
from tests import odd_rows
from tests.support import (
    assert_same_rows,
    parse_utc_timestamp,
    click,
    day,
    make_payment_row,
    make_rate_book,
    make_rates_response,
    collect_rows,
    query_duckdb_rows,
    write_table,
    write_text,
)

EXPECTED = {
    "load-clickstream": "SELECT * FROM daily_clicks",
    "load-transactions": "SELECT * FROM converted",
    "upsert-transactions": """
        SELECT * FROM newest JOIN (
            SELECT transaction_id, min(ingest_date) FROM transactions_raw GROUP BY 1
        ) USING (transaction_id)
    """,
    "monitor-transactions": """
        SELECT ingest_date, count(*), count(*) FILTER (null_values),
               count(*) FILTER (non_positive_amount), count(*) FILTER (invalid_currency),
               if(passed, 'passed', 'failed')
        FROM checked JOIN verdicts USING (ingest_date) GROUP BY ALL
    """,
    "hourly-page-views": """
        SELECT date_trunc('hour', click_time), page, count(*)
        FROM clicks WHERE click_time IS NOT NULL AND page IS NOT NULL GROUP BY ALL
    """,
    "visits": """
        SELECT user_id, min(click_time), max(click_time), count(*)
        FROM visit_clicks GROUP BY user_id, visit_no
    """,
    "clicks-before-payments": """
        SELECT transaction_id, user_id, txn_time, count(*), min(click_time)
        FROM (SELECT DISTINCT transaction_id, user_id, txn_time FROM transaction_values)
        JOIN clicks USING (user_id)
        WHERE transaction_id IS NOT NULL
          AND click_time BETWEEN txn_time - INTERVAL 30 MINUTE AND txn_time
        GROUP BY ALL
    """,
}


def process_available_files(job, landing_dir):
    """Process all available landing files, one file per dataset in each micro-batch."""
    spark = job.warehouse.spark
    streams = [
        read_file_stream(spark, f"{landing_dir}/{dataset.name}", dataset, 1)
        for dataset in job.inputs
    ]
    job.start(*streams).awaitTermination()


def write_landing_file(landing_dir, dataset, rows):
    file_index = len(list(landing_dir.glob(f"{dataset}/*")))
    write_table(landing_dir / dataset / f"{file_index}.parquet", f"{dataset}_raw", rows)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_job_handles_out_of_order_rows_and_batch_replay(
    spark, warehouse, odd_tables, tmp_path, name
):
    def create_job():
        return STREAMING_JOBS[name](warehouse, RawTables(spark, odd_tables).rates())

    failing_job = create_job()
    for dataset in failing_job.inputs:
        rows = odd_rows.TABLES[f"{dataset.name}_raw"]
        shuffled = random.Random(name).sample(rows, len(rows))
        for start in range(3):
            write_landing_file(tmp_path, dataset.name, shuffled[start::3])

    def fail_before_checkpoint_commit(
        batch_df, batch_id, original_handle=failing_job.handle
    ):
        original_handle(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped for the test")

    failing_job.handle = fail_before_checkpoint_commit
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        process_available_files(failing_job, tmp_path)
    assert not failing_job.read().isEmpty()
    process_available_files(create_job(), tmp_path)

    assert_same_rows(
        collect_rows(create_job().read()), query_duckdb_rows(odd_tables, EXPECTED[name])
    )
    if name == "monitor-transactions":
        failed_dates = query_duckdb_rows(
            odd_tables, "SELECT ingest_date FROM verdicts WHERE NOT passed"
        )
        assert collect_rows(warehouse.alert_log.read(), "run_date") == failed_dates


def test_clicks_stored_before_failed_commit_are_counted_on_restart(
    warehouse, tmp_path, monkeypatch
):
    def fail_commit(*args, **kwargs):
        raise RuntimeError("stopped for the test")

    write_landing_file(tmp_path, "clickstream", [click(1), click(2)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "commit", fail_commit)
        process_available_files(HourlyPageViews(warehouse), tmp_path)
    process_available_files(HourlyPageViews(warehouse), tmp_path)
    assert collect_rows(HourlyPageViews(warehouse).read(), "n_clicks") == [(2,)]


def test_files_are_ingested_regardless_of_modification_time(warehouse, tmp_path):
    job = StreamingLoad(warehouse, CLICKSTREAM)
    write_landing_file(tmp_path, "clickstream", [click(1)])
    process_available_files(job, tmp_path)
    write_landing_file(tmp_path, "clickstream", [click(2)])
    os.utime(tmp_path / "clickstream" / "1.parquet", (1e9, 1e9))
    process_available_files(job, tmp_path)
    assert collect_rows(job.read(), "user_id") == [(1,), (2,)]


def test_monitor_alerts_when_delivery_starts_failing_validation(
    spark, warehouse, tmp_path, either_join
):
    monitor = ValidationMonitor(warehouse, make_rate_book(spark, 1))
    for currency, n_alerts in (("EUR", 0), ("JPY", 1)):
        write_landing_file(
            tmp_path, "transactions", [make_payment_row(currency=currency)]
        )
        process_available_files(monitor, tmp_path)
        assert warehouse.alert_log.read().count() == n_alerts
    assert collect_rows(monitor.read(), "n_rows", "n_null_values", "verdict") == [
        (2, 1, "failed")
    ]


def test_late_click_merges_short_visit_with_multi_day_visit(warehouse, tmp_path):
    times = [
        f"2024-03-0{d} {h:02}:{m}0:00" for d in "2345" for h in range(24) for m in "03"
    ]
    write_landing_file(
        tmp_path,
        "clickstream",
        [click(time=time) for time in ["2024-03-01 23:00:00", *times]],
    )
    process_available_files(Visits(warehouse), tmp_path)
    assert collect_rows(Visits(warehouse).read(), "n_clicks") == [(1,), (192,)]

    write_landing_file(
        tmp_path, "clickstream", [click(time="2024-03-01 23:30:00", on=99)]
    )
    write_landing_file(tmp_path, "clickstream", [click(time=None)])
    process_available_files(Visits(warehouse), tmp_path)
    merged_visit = (
        1,
        parse_utc_timestamp("2024-03-01 23:00"),
        parse_utc_timestamp("2024-03-05 23:30"),
        194,
    )
    assert collect_rows(Visits(warehouse).read()) == [merged_visit]


def test_late_click_matches_payment_across_midnight(warehouse, tmp_path):
    (tmp_path / "clickstream").mkdir()
    write_landing_file(
        tmp_path, "transactions", [make_payment_row(time="2024-03-02 00:10:00")]
    )
    process_available_files(ClicksBeforePayments(warehouse), tmp_path)
    assert ClicksBeforePayments(warehouse).read().isEmpty()

    times = ["2024-03-01 23:39:59.999999", "2024-03-01 23:40:00"]
    write_landing_file(tmp_path, "clickstream", [click(time=time) for time in times])
    process_available_files(ClicksBeforePayments(warehouse), tmp_path)
    expected_row = (
        1,
        1,
        parse_utc_timestamp("2024-03-02 00:10"),
        1,
        parse_utc_timestamp("2024-03-01 23:40"),
    )
    assert collect_rows(ClicksBeforePayments(warehouse).read()) == [expected_row]


def test_late_rows_are_matched_without_reprocessing_the_whole_day(
    warehouse, tmp_path, monkeypatch
):
    times = [f"2024-03-01 {hour:02}:40:00" for hour in range(0, 24, 3)]
    write_landing_file(tmp_path, "clickstream", [click(time=time) for time in times])
    write_landing_file(
        tmp_path,
        "transactions",
        [make_payment_row(n, time=time) for n, time in enumerate(times)],
    )
    process_available_files(ClicksBeforePayments(warehouse), tmp_path)
    input_counts = []
    original_clicks_before = browsing.clicks_before

    def spy_clicks_before(payments_df, clicks_df, lookback):
        input_counts.append((payments_df.count(), clicks_df.count()))
        return original_clicks_before(payments_df, clicks_df, lookback)

    monkeypatch.setattr(browsing, "clicks_before", spy_clicks_before)
    write_landing_file(
        tmp_path, "clickstream", [click(time="2024-03-01 00:20:00", on=9)]
    )
    write_landing_file(
        tmp_path,
        "transactions",
        [make_payment_row(8, time="2024-03-01 13:05:00", on=9)],
    )
    process_available_files(ClicksBeforePayments(warehouse), tmp_path)
    matches = collect_rows(
        ClicksBeforePayments(warehouse).read(), "transaction_id", "n_clicks"
    )
    assert matches == [(0, 2), *((n, 1) for n in range(1, 9))]
    assert input_counts == [(3, 3)]


def test_running_stream_uses_rates_archived_after_startup(spark, warehouse, tmp_path):
    archive = warehouse.rate_archive

    def write_rate_and_payment(day_number, rate):
        write_text(
            Path(archive.path, str(day(day_number)), "rates.json"),
            make_rates_response(EUR=rate),
        )
        row = make_payment_row(day_number, currency="EUR", on=day_number)
        write_table(tmp_path / "next.parquet", "transactions_raw", [row])
        os.renames(tmp_path / "next.parquet", tmp_path / "in" / f"{day_number}.parquet")

    write_rate_and_payment(1, 0.5)
    job = StreamingLoad(
        warehouse, TRANSACTIONS, ExchangeRates.following(archive.responses)
    )
    query = job.start(
        read_file_stream(spark, f"{tmp_path}/in", TRANSACTIONS), every="1 second"
    )
    try:
        query.processAllAvailable()
        write_rate_and_payment(2, 0.25)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(job.read(), "transaction_id", "amount_in_usd") == [
        (1, 20),
        (2, 40),
    ]
