import itertools

import pytest

from daybook.datasets import CLICKSTREAM, TRANSACTIONS
from daybook.frames import create_local_df
from daybook.plans import daily
from daybook.quality.runs import audit_loads, summarize_daily_completion
from daybook.rates.book import ExchangeRates
from daybook.sinks.logs import RunLog
from daybook.sinks.warehouse import Warehouse
from daybook.sources.deliveries import CsvDeliverySource
from daybook.sources.logs import parse_alerts
from daybook.sources.responses import RESPONSES_SCHEMA
from tests.support import day, get_file_mtimes, make_rate_book, collect_rows, write_text

DAYS = [day(day_number) for day_number in range(1, 6)]
OK = daily.SUCCEEDED
FAILED = daily.FAILED
SKIPPED = daily.UPSTREAM_FAILED


def deliver_payments(root, day_number, amount):
    text = f"Transaction ID,User ID,Amount,Currency,Txn Time\n1,1,{amount},EUR,2024-03-01\n"
    write_text(
        root / "inbox" / "transactions" / f"ingest_date={day(day_number)}" / "t.csv",
        text,
    )


@pytest.fixture
def inbox(spark, tmp_path):
    """Day 2 has an invalid payment, day 3 no rates, day 4 no payments and day 5 no clicks."""
    for day_number in (1, 2, 3, 4):
        partition_dir = (
            tmp_path / "inbox" / "clickstream" / f"ingest_date={day(day_number)}"
        )
        write_text(
            partition_dir / "c.csv",
            "user_id,session_id,page_url,click_time\n1,s,/,\n1,s,/,NA\n",
        )
    for day_number, amount in ((1, 5), (2, -5), (3, 5), (5, 5)):
        deliver_payments(tmp_path, day_number, amount)
    return CsvDeliverySource(spark, str(tmp_path / "inbox"))


@pytest.fixture(scope="module")
def rates(spark):
    return make_rate_book(spark, 1, 2, 4, 5)


def group_states_by_day(states):
    return [
        [state.state for state in day_states]
        for day_states in itertools.batched(states, 4)
    ]


def test_sequential_run_skips_days_without_rates_and_does_not_validate(
    warehouse, inbox, rates
):
    run = daily.run_sequentially(warehouse, inbox, rates, DAYS)
    assert run.dates_without_rates == [day(3)]
    assert warehouse.loaded(CLICKSTREAM).days() == [day(1), day(2), day(4)]
    stored_rows = collect_rows(
        warehouse.loaded(TRANSACTIONS).read(), "ingest_date", "amount_in_usd"
    )
    assert stored_rows == [(day(1), 10), (day(2), -10), (day(5), 10)]
    assert warehouse.rate_archive.summary().count() == 4
    assert (
        collect_rows(warehouse.run_log.read(), "validation_status")
        == [("success",)] * 6
    )


def test_validated_run_writes_data_alerts_and_completion_markers_per_day(
    warehouse, inbox, rates
):
    states = daily.run_with_validation(warehouse, inbox, rates, DAYS)
    assert group_states_by_day(states) == [
        [OK, OK, OK, OK],
        [OK, OK, FAILED, SKIPPED],
        [FAILED, SKIPPED, SKIPPED, SKIPPED],
        [OK, OK, FAILED, SKIPPED],
        [OK, OK, OK, OK],
    ]
    assert warehouse.loaded(CLICKSTREAM).days() == [day(1), day(2), day(4)]
    assert (
        warehouse.loaded(TRANSACTIONS).days()
        == warehouse.completions.days()
        == [day(1), day(5)]
    )

    alerts_df = parse_alerts(warehouse.alert_log.read(), ["segment", "run_date"])
    expected = [
        (day(2), "process_transactions", "validation"),
        (day(3), "fetch_currency_api", "no rates"),
        (day(4), "process_transactions", "missing input"),
    ]
    assert collect_rows(alerts_df, "run_date", "task", "error_text") == expected
    assert daily.find_failures(inbox, rates, DAYS) == expected


def test_failed_rerun_removes_completion_marker_and_keeps_data(
    warehouse, inbox, rates, tmp_path
):
    daily.run_with_validation(warehouse, inbox, rates, [day(1)])
    deliver_payments(tmp_path, 1, 0)
    daily.run_with_validation(warehouse, inbox, rates, [day(1)])
    assert warehouse.completions.read().isEmpty()
    assert collect_rows(warehouse.loaded(TRANSACTIONS).read(), "amount") == [(5,)]
    assert collect_rows(summarize_daily_completion(warehouse.run_log.read())) == [
        (day(1), "PASS", "FAIL", False)
    ]


def test_unreadable_file_fails_only_its_own_task(warehouse, inbox, rates, tmp_path):
    # Synthetic corrupt file: it has a .gz extension but is not compressed.
    write_text(
        tmp_path / "inbox" / "clickstream" / f"ingest_date={day(5)}" / "c.csv.gz",
        "broken",
    )
    states = daily.run_with_validation(warehouse, inbox, rates, [day(1), day(5)])
    assert group_states_by_day(states) == [[OK, OK, OK, OK], [OK, FAILED, OK, SKIPPED]]
    assert collect_rows(warehouse.alert_log.read(), "run_date") == [(day(5),)]


@pytest.mark.parametrize("finished_steps", [1, 3])
def test_restart_matches_uninterrupted_run(
    spark, warehouse, inbox, rates, finished_steps
):
    class InterruptingRunLog(RunLog):
        steps = itertools.count()

        def append(self, entries):
            if next(self.steps) == finished_steps:
                raise KeyboardInterrupt
            super().append(entries)

    interrupted_warehouse = Warehouse(spark, warehouse.root)
    interrupted_warehouse.run_log = InterruptingRunLog(spark, warehouse.run_log.path)
    with pytest.raises(KeyboardInterrupt):
        daily.load_pending(
            interrupted_warehouse, inbox, rates, None, bytes_per_step=150
        )
    assert audit_loads(warehouse).filter("log_rows = 0").count() == 2
    first_partition_path = f"{warehouse.loaded(CLICKSTREAM).path}/ingest_date={day(1)}"
    mtimes_before = get_file_mtimes(first_partition_path)

    assert (
        len(daily.load_pending(warehouse, inbox, rates, None)) == 8 - 2 * finished_steps
    )
    assert (
        collect_rows(audit_loads(warehouse), "rows_out", "rows_stored", "log_rows")
        == [(1, 1, 1)] * 8
    )
    assert get_file_mtimes(first_partition_path) == mtimes_before
    assert daily.load_pending(warehouse, inbox, rates, None) == []


def test_rejected_day_is_not_loaded_until_input_is_fixed(
    warehouse, inbox, rates, tmp_path
):
    daily.run_with_validation(warehouse, inbox, rates, [day(1), day(2)])
    click_mtimes = get_file_mtimes(warehouse.loaded(CLICKSTREAM).path)
    states = daily.resume_with_validation(warehouse, inbox, rates)
    assert [state.run_date for state in states if state.state == FAILED] == DAYS[1:4]
    assert (
        warehouse.loaded(TRANSACTIONS).days()
        == warehouse.completions.days()
        == [day(1), day(5)]
    )
    results = daily.load_pending(warehouse, inbox, rates)
    assert [result.run_date for result in results if result.failure] == [day(2)]

    deliver_payments(tmp_path, 2, 5)
    assert (
        group_states_by_day(daily.resume_with_validation(warehouse, inbox, rates))[0]
        == [OK] * 4
    )
    assert day(2) in warehouse.completions.days()
    assert (
        click_mtimes.items()
        <= get_file_mtimes(warehouse.loaded(CLICKSTREAM).path).items()
    )


def test_load_is_attempted_once_per_dataset_during_outage(
    warehouse, inbox, rates, monkeypatch
):
    attempts = []

    def failing_load(*args, **kwargs):
        attempts.append(args)
        raise ConnectionError("made up for the test")

    monkeypatch.setattr(daily, "load", failing_load)
    states = daily.run_with_validation(
        warehouse, inbox, rates, [day(1), day(2), day(4), day(5)]
    )
    assert (len(attempts), group_states_by_day(states)) == (
        2,
        [[OK, FAILED, FAILED, SKIPPED]] * 4,
    )


def test_every_rejected_response_is_logged(spark, warehouse, caplog):
    responses = [(n, day(1), 500, "{}") for n in range(1200)]
    daily.quarantine_responses(
        warehouse, ExchangeRates(create_local_df(spark, responses, RESPONSES_SCHEMA))
    )
    assert caplog.text.count("rejected (http_error)") == 1200
