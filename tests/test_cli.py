"""End-to-end CLI tests using a few small input files."""

from pathlib import Path

import pytest

from daybook import catalog
from daybook.cli import main
from daybook.datasets import CLICKSTREAM, TRANSACTIONS
from daybook.plans.merges import ClickHistory, CurrentTransactions
from daybook.sinks.warehouse import Warehouse
from daybook.streaming.browsing import HourlyPageViews
from tests.support import (
    parse_utc_timestamp,
    click,
    day,
    get_file_mtimes,
    make_rates_response,
    collect_rows,
    write_table,
    write_text,
)

CLICKS_CSV = "User ID,Session ID,Page URL,Click Time\n1,s,/,2024-03-01 10:00:00\n2,,/,\n2,NA,/,\n"
PAYMENTS_CSV = "Transaction ID,User ID,Amount,Currency,Txn Time\n1,1,5,eur,2024-03-01T10:00:00+01:00\n"


@pytest.fixture
def daybook(spark, tmp_path, warehouse):
    """Write two days of input and return a CLI runner for the warehouse. Day 2 has a negative amount."""
    for day_number, payments_csv in (
        (1, PAYMENTS_CSV),
        (2, f"{PAYMENTS_CSV}2,1,-5,USD,2024-03-02\n"),
    ):
        write_text(
            tmp_path / f"in/clickstream/ingest_date={day(day_number)}/c.csv", CLICKS_CSV
        )
        write_text(
            tmp_path / f"in/transactions/ingest_date={day(day_number)}/t.csv",
            payments_csv,
        )
        write_text(
            tmp_path / f"rates/{day(day_number)}/rates.json",
            make_rates_response(USD=1, EUR=0.5),
        )

    def run(command):
        args = [arg.format(tmp=tmp_path) for arg in command.split()]
        return main([*args, "--warehouse", warehouse.root])

    return run


def read_folder_text(folder):
    return "".join(path.read_text() for path in sorted(get_file_mtimes(folder)))


def test_daily_run_from_ingestion_to_export(daybook, tmp_path):
    input_args = "--inbox {tmp}/in --rate-archive {tmp}/rates"
    assert daybook(f"run {input_args} --date 2024-03-01") == 0
    assert daybook(f"run {input_args} --date 2024-03-02") == 1
    assert daybook(f"resume {input_args}") == 1
    assert daybook("status --date 2024-03-01") == 0
    assert daybook("status --date 2024-03-01 --until 2024-03-02") == 1
    assert (
        daybook(
            "export transactions --date 2024-03-01 --until 2024-03-02 --to {tmp}/out"
        )
        == 0
    )
    assert read_folder_text(tmp_path / "out") == (
        "transaction_id,user_id,amount,currency,txn_time,amount_in_usd,validation_status\n"
        "1,1,5.0,eur,2024-03-01 09:00:00+00:00,10.0,passed\n"
    )


def test_commands_default_to_warehouse_rate_archive(daybook, warehouse, tmp_path):
    responses = [(n, day(n), 200, make_rates_response(USD=1, EUR=0.25)) for n in (1, 2)]
    write_table(tmp_path / "responses.parquet", "rate_responses", responses)
    assert daybook("archive-rates --responses {tmp}/responses.parquet") == 0
    assert daybook("run --inbox {tmp}/in --date 2024-03-02 --no-validation") == 0
    assert daybook("resume --inbox {tmp}/in") == 0
    assert collect_rows(warehouse.loaded(TRANSACTIONS).read(), "amount_in_usd") == [
        (-5,),
        (20,),
        (20,),
    ]
    assert warehouse.run_log.read().count() == 4


@pytest.mark.parametrize(
    ("options", "status", "n_rows"),
    [
        ("", 1, 0),
        ("--invalid load", 0, 2),
        ("--invalid quarantine", 0, 1),
        ("--invalid quarantine --currencies USD", 0, 0),
    ],
)
def test_load_applies_invalid_transaction_policy(
    daybook, warehouse, options, status, n_rows
):
    input_args = "--input {tmp}/in/transactions/ingest_date=2024-03-02 --rate-archive {tmp}/rates"
    assert (
        daybook(f"load transactions {input_args} --date 2024-03-02 {options}") == status
    )
    assert warehouse.loaded(TRANSACTIONS).read().count() == n_rows


def test_load_fails_on_missing_file(daybook):
    assert daybook("load clickstream --input {tmp}/absent.csv") == 1


def test_load_supports_string_ids_and_non_iso_timestamps(daybook, warehouse, tmp_path):
    write_text(tmp_path / "c.csv", "user_id,click_time\nU007,02/25/2024 9:30 PM\n")
    assert daybook("load clickstream --input {tmp}/c.csv --text-ids --guess-times") == 0
    loaded_df = warehouse.loaded(CLICKSTREAM.as_text("bigint")).read()
    assert collect_rows(loaded_df, "user_id", "click_time") == [
        ("U007", parse_utc_timestamp("2024-02-25 21:30"))
    ]


def test_run_merge_and_export_support_string_ids_and_non_iso_timestamps(
    daybook, warehouse, tmp_path
):
    payments_csv = PAYMENTS_CSV.replace(
        "1,1,5,eur,2024-03-01T10:00:00+01:00", "T1,007,5,eur,3/1/24 9:00"
    )
    write_text(tmp_path / f"in/transactions/ingest_date={day(1)}/t.csv", payments_csv)
    input_args = (
        "--inbox {tmp}/in --rate-archive {tmp}/rates --date 2024-03-01 --guess-times"
    )
    assert daybook(f"run {input_args} --text-ids --format csv") == 0
    assert daybook(f"merge transactions {input_args}") == 0
    assert daybook("export transactions --date 2024-03-01 --to {tmp}/out") == 0
    expected_record = "T1,007,5.0,eur,2024-03-01 09:00:00+00:00,10.0,passed\n"
    assert read_folder_text(tmp_path / "out") == read_folder_text(
        warehouse.path("processed/transactions")
    )
    assert read_folder_text(tmp_path / "out").endswith(expected_record)
    merged_df = CurrentTransactions(
        Warehouse(warehouse.spark, warehouse.root)
    ).table.read()
    assert collect_rows(merged_df, "transaction_id", "user_id") == [("T1", "007")]
    with pytest.raises(SystemExit):
        daybook(f"run {input_args} --format parquet")


def test_merge_deduplicates_transactions_and_clicks(daybook, warehouse):
    input_args = "--inbox {tmp}/in --rate-archive {tmp}/rates --date 2024-03-01 --until 2024-03-02"
    assert (
        daybook(f"merge transactions {input_args}")
        == daybook(f"merge clickstream {input_args}")
        == 0
    )
    assert daybook("compact") == 0
    current_df = CurrentTransactions(warehouse).table.read()
    assert collect_rows(current_df, "transaction_id", "amount_in_usd") == [
        (1, 10),
        (2, -5),
    ]
    assert ClickHistory(warehouse).table.read().count() == 2


def test_stream_resumes_from_checkpoint(daybook, warehouse, tmp_path):
    for user_id in (1, 2):
        path = tmp_path / "landing" / "clickstream" / f"{user_id}.parquet"
        write_table(path, "clickstream_raw", [click(1), click(user_id)])
        assert daybook("stream hourly-page-views --landing {tmp}/landing") == 0
    assert collect_rows(HourlyPageViews(warehouse).read()) == [
        (parse_utc_timestamp("2024-03-01 10:00"), "/", 2)
    ]


def test_imports_and_exports_text_logs(daybook, tmp_path):
    header = "dataset,rows_in,rows_out,validation_status,timestamp\n"
    alerts = "2024-01-01 00:00:01 | made up for the test\n\n  second line\n"
    write_text(
        tmp_path / "runs.csv", f"{header}clickstream,5,4,success,2024-01-01T00:00:01\n"
    )
    write_text(tmp_path / "alerts.log", alerts)
    assert (
        daybook("import-logs --run-log {tmp}/runs.csv --alerts {tmp}/alerts.log") == 0
    )
    assert daybook("export-logs --to {tmp}/out") == 0
    exported = read_folder_text(tmp_path / "out" / "run_log")
    assert exported == f"{header}clickstream,5,4,PASS,2024-01-01 00:00:01+00:00\n"
    assert read_folder_text(tmp_path / "out" / "alerts") == alerts


def test_profile_prints_column_statistics(spark, tmp_path, capsys):
    assert (
        main(
            [
                "profile",
                "clickstream",
                "--input",
                write_text(tmp_path / "c.csv", CLICKS_CSV),
            ]
        )
        == 0
    )
    output = capsys.readouterr().out.replace(" ", "")
    assert "|session_id|3|2|1|1|" in output
    assert "c.csv\tuser_id\tinteger\t3\t0\t1\n" in output


def test_query_accepts_parameters_and_writes_full_result(spark, odd_tables, tmp_path):
    command = [
        "query",
        "rate_point_lookup",
        "--tables",
        odd_tables,
        "--to",
        f"{tmp_path}/out",
    ]
    with pytest.raises(SystemExit):
        main([*command, "--set", "currency=EUR"])
    assert main([*command, "--set", "code=EUR"]) == 0
    expected_df = catalog.QUERIES["rate_point_lookup"](spark, odd_tables, code="EUR")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out")) == collect_rows(
        expected_df
    )


def test_queries_read_tables_written_by_keep_raw(daybook, spark, tmp_path):
    path_args = ["--inbox", f"{tmp_path}/in", "--tables", f"{tmp_path}/raw"]
    for date_args in (["2024-03-01", "--until", "2024-03-02"], ["2024-03-02"]):
        assert main(["keep-raw", *path_args, "--date", *date_args]) == 0
    counts_df = catalog.QUERIES["row_count_reconciliation"](spark, f"{tmp_path}/raw")
    assert collect_rows(counts_df, "rows_in", "respelled_repeats") == [
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
    ]


def test_every_query_is_listed_and_documented(capsys):
    assert main(["list"]) == 0
    output = capsys.readouterr().out
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [line.split(":")[0] for line in output.splitlines()] == list(catalog.QUERIES)
    assert [name for name in catalog.QUERIES if f"`{name}`" not in docs_text] == []


def test_rejects_end_date_before_start_date(daybook):
    with pytest.raises(SystemExit):
        daybook("status --date 2024-03-02 --until 2024-03-01")
