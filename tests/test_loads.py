from functools import partial

import pytest
from pyspark.sql import functions as F

from daybook.datasets import CLICKSTREAM, TRANSACTIONS
from daybook.plans.loads import (
    DeliveriesRejectedError,
    run_with_read_fallback,
    load,
    load_good_rows,
    load_validated,
)
from daybook.quality.validation import LENIENT_RULES, ValidationRules
from daybook.sinks.warehouse import MixedConventions, Warehouse
from daybook.sources.deliveries import CsvDeliverySource, read_delivery
from tests import odd_rows
from tests.support import (
    click,
    day,
    get_file_mtimes,
    measured,
    make_payment_row,
    make_rate_book,
    create_raw_clicks_df,
    create_raw_payments_df,
    collect_rows,
    write_text,
)


@pytest.fixture(scope="module")
def rates(spark):
    return make_rate_book(spark, 1)


def read_run_log(warehouse):
    return collect_rows(
        warehouse.run_log.read(), "run_date", "rows_in", "rows_out", "validation_status"
    )


def alerts(warehouse):
    lines = collect_rows(warehouse.alert_log.read(), "run_date", "line_text")
    return [(date, text.split(" | ")[1]) for date, text in lines]


def test_load_deduplicates_within_each_day_after_parsing(spark, warehouse):
    raw_df = create_raw_clicks_df(
        spark,
        click(time="2024-03-01 10:00:00"),
        click(time="2024-03-01T11:00:00+01:00"),
        click(time="junk", url="NA"),
        click(time="other junk", url=None),
        click(time="2024-03-01 10:00:00", on=2),
    )
    load(warehouse, CLICKSTREAM, raw_df)
    assert read_run_log(warehouse) == [
        (day(1), 4, 2, "success"),
        (day(2), 1, 1, "success"),
    ]
    assert warehouse.loaded(CLICKSTREAM).days() == [day(1), day(2)]


def test_rerun_overwrites_only_its_own_partition(spark, warehouse):
    table = warehouse.loaded(CLICKSTREAM)
    load(
        warehouse,
        CLICKSTREAM,
        create_raw_clicks_df(spark, click(1), click(2), click(3, on=2)),
    )
    other_partition_mtimes = get_file_mtimes(f"{table.path}/ingest_date={day(2)}")
    for _ in range(2):
        load(warehouse, CLICKSTREAM, create_raw_clicks_df(spark, click(4)))
    assert collect_rows(table.read(), "user_id", "ingest_date") == [
        (3, day(2)),
        (4, day(1)),
    ]
    assert (
        get_file_mtimes(f"{table.path}/ingest_date={day(2)}") == other_partition_mtimes
    )
    assert len(read_run_log(warehouse)) == 4


def test_missing_input_is_reported_and_writes_nothing(spark, warehouse, caplog):
    (result,) = load(
        warehouse, CLICKSTREAM, create_raw_clicks_df(spark), expected=[day(1)]
    )
    assert result.failure == "missing input"
    assert "clickstream of 2024-03-01: the input is missing or empty" in caplog.text
    assert not get_file_mtimes(warehouse.root)


def test_currencies_without_rates_are_reported_in_sorted_order(
    spark, warehouse, rates, caplog
):
    codes = ["zar", "eur", None, "AED", " USD"]
    load(
        warehouse,
        TRANSACTIONS,
        create_raw_payments_df(spark, *(make_payment_row(currency=c) for c in codes)),
        rates,
    )
    findings = warehouse.findings("transactions")
    assert (
        f"2024-03-01: 3 values from ' USD' to 'ZAR', listed in {findings.path}"
        in caplog.text
    )
    assert [row.value for row in findings.read().collect()] == [" USD", "AED", "ZAR"]
    usd_by_currency = dict(
        collect_rows(warehouse.loaded(TRANSACTIONS).read(), "currency", "amount_in_usd")
    )
    assert usd_by_currency == dict.fromkeys(codes) | {"eur": 20.0}


def test_conversion_is_skipped_without_currency_column(spark, warehouse, rates, caplog):
    load(
        warehouse,
        TRANSACTIONS,
        create_raw_payments_df(spark, make_payment_row()).drop("currency"),
        rates,
    )
    assert "nothing is converted" in caplog.text
    assert collect_rows(
        warehouse.loaded(TRANSACTIONS).read(), "amount", "amount_in_usd"
    ) == [(10, None)]


def test_validated_load_publishes_valid_days_and_raises_for_rejected_days(
    spark, warehouse, rates
):
    load_validated(
        warehouse, create_raw_payments_df(spark, make_payment_row(7, on=2)), rates
    )
    raw_df = create_raw_payments_df(
        spark,
        make_payment_row(1),
        make_payment_row(1),
        make_payment_row(2, on=2),
        make_payment_row(3, amount="0", on=2),
    )
    with pytest.raises(DeliveriesRejectedError) as exc_info:
        load_validated(warehouse, raw_df, rates, expected=[day(1), day(2), day(3)])

    assert [result.run_date for result in exc_info.value.refused] == [day(2), day(3)]
    stored_df = warehouse.loaded(TRANSACTIONS, validated=True).read()
    assert collect_rows(stored_df, "transaction_id", "validation_status") == [
        (1, "passed"),
        (7, "passed"),
    ]
    assert read_run_log(warehouse) == [
        (day(1), 2, 1, "PASS"),
        (day(2), 1, 1, "PASS"),
        (day(2), 2, 0, "FAIL"),
        (day(3), 0, 0, "FAIL"),
    ]
    assert alerts(warehouse) == [
        (day(2), "DAG=daily_etl, Task=process_transactions failed: validation"),
        (day(3), "DAG=daily_etl, Task=process_transactions failed: missing input"),
    ]


@pytest.mark.parametrize(
    ("rules", "issues"),
    [
        (
            ValidationRules(),
            [
                "2 row(s) with nulls in user_id, amount_in_usd, note",
                "1 row(s) with no accepted currency but the value 'cad'",
            ],
        ),
        (
            ValidationRules(["USD", "cad"], ["user_id"]),
            ["1 row(s) with nulls in user_id"],
        ),
        (LENIENT_RULES, []),
    ],
)
def test_validation_rules_are_configurable(spark, warehouse, rates, rules, issues):
    raw_df = create_raw_payments_df(
        spark, make_payment_row(user=None), make_payment_row(currency="cad")
    )
    raw_df = raw_df.withColumn("note", F.lit("N/A"))
    (result,) = load(warehouse, TRANSACTIONS, raw_df, rates, rules)
    assert list(result.issues) == issues
    assert result.status == ("FAIL" if issues else "PASS")


def test_record_with_extra_fields_fails_delivery_validation(
    spark, warehouse, rates, tmp_path
):
    text = "transaction_id,amount,currency\n1,5,USD\n2,12,50,EUR\n"
    raw_df = read_delivery(
        spark, write_text(tmp_path / "t.csv", text), TRANSACTIONS, day(1)
    )
    (result,) = load(warehouse, TRANSACTIONS, raw_df, rates, LENIENT_RULES)
    assert result.failure == "validation"
    quarantined_df = warehouse.unfit_records("transactions").read()
    assert collect_rows(quarantined_df, "fields") == [(["2", "12", "50", "EUR"],)]


def test_rerun_overwrites_partition_in_table_and_quarantine(spark, warehouse, rates):
    def load_and_collect(*payments):
        load_good_rows(
            warehouse, TRANSACTIONS, create_raw_payments_df(spark, *payments), rates
        )
        return (
            collect_rows(warehouse.loaded(TRANSACTIONS).read(), "transaction_id"),
            collect_rows(
                warehouse.rejected_rows(TRANSACTIONS).read(),
                "transaction_id",
                "reasons",
            ),
        )

    assert load_and_collect(make_payment_row(1), make_payment_row(2, amount="-1")) == (
        [(1,)],
        [(2, "non_positive_amount")],
    )
    assert load_and_collect(make_payment_row(2)) == ([(2,)], [])
    assert load_and_collect(make_payment_row(3, currency=None)) == (
        [],
        [(3, "null_values,invalid_currency")],
    )


def test_unknown_currencies_are_recorded_in_full_until_input_is_fixed(
    spark, warehouse, rates, caplog
):
    codes = [f"{'X' * 100}{n:05}" for n in range(12_289)]
    load(
        warehouse,
        TRANSACTIONS,
        create_raw_payments_df(spark, *(make_payment_row(currency=c) for c in codes)),
        rates,
    )
    assert "12289 values" in caplog.text
    assert collect_rows(warehouse.findings("transactions").read(), "value") == list(
        zip(codes)
    )
    load(
        warehouse,
        TRANSACTIONS,
        create_raw_payments_df(spark, make_payment_row()),
        rates,
    )
    assert warehouse.findings("transactions").read().isEmpty()


def test_rules_apply_only_to_columns_present_in_each_delivery(
    spark, warehouse, rates, tmp_path
):
    texts = [
        "amount\n5\n",
        "amount,currency,note\n5,USD,x\n",
        "amount,currency\n5,\n",
        "amount\n0",
    ]
    for day_number, text in enumerate(texts):
        write_text(
            tmp_path / "transactions" / f"ingest_date={day(day_number)}" / "t.csv", text
        )
    raw_df = CsvDeliverySource(spark, str(tmp_path)).delivered(TRANSACTIONS)
    results = load(warehouse, TRANSACTIONS, raw_df, rates, ValidationRules())
    assert [result.status for result in results] == ["PASS", "PASS", "FAIL", "FAIL"]
    assert collect_rows(warehouse.loaded(TRANSACTIONS).read(), "amount_in_usd") == [
        (None,),
        (5,),
    ]


def test_non_integer_ids_are_quarantined_and_counted(spark, warehouse, tmp_path):
    path = write_text(
        tmp_path / "c.csv", "user_id,page_url\nu1,/\nu2,/\n7.0,/\n7,/\nNA,/\n"
    )
    (result,) = load(
        warehouse, CLICKSTREAM, read_delivery(spark, path, CLICKSTREAM, day(1))
    )
    assert (result.rows_in, result.rows_out) == (5, 2)
    assert result.issues == ("3 record(s) with an id that isn't a whole number",)
    quarantined_rows = collect_rows(
        warehouse.unfit_records("clickstream").read(), "fields", "reason"
    )
    assert quarantined_rows == [
        ([user_id, "/"], "bad_id") for user_id in ("7.0", "u1", "u2")
    ]


def test_warehouse_rejects_mismatched_id_type_or_file_format(spark, warehouse):
    load(warehouse, CLICKSTREAM, create_raw_clicks_df(spark, click()))
    mtimes_before = get_file_mtimes(warehouse.root)
    raw_df = create_raw_clicks_df(spark, click(on=2))
    with pytest.raises(MixedConventions):
        load(
            warehouse,
            CLICKSTREAM.as_text("bigint"),
            raw_df.withColumn("user_id", F.lit("u")),
        )
    for conflicting_options in ({"id_type": "string"}, {"file_format": "csv"}):
        with pytest.raises(MixedConventions):
            Warehouse(spark, warehouse.root, **conflicting_options)
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_csv_and_parquet_warehouses_return_same_rows(spark, warehouse, tmp_path):
    timestamps = ["1678-01-01T00:00:00.000001+18:00", "2261-12-31 23:59:59-18:00"]
    clicks = [
        click(-1, url, url, timestamp)
        for url in odd_rows.EDGE_CASE_URLS
        for timestamp in timestamps
    ]
    csv_warehouse = Warehouse(spark, str(tmp_path / "csv"), file_format="csv")
    for target in (warehouse, csv_warehouse):
        load(
            target,
            CLICKSTREAM,
            create_raw_clicks_df(spark, *clicks, click(None, None, None, None, on=2)),
        )
    table = Warehouse(spark, csv_warehouse.root).loaded(CLICKSTREAM)
    assert {path.suffix for path in get_file_mtimes(table.path)} == {".csv"}
    assert collect_rows(table.read()) == collect_rows(
        warehouse.loaded(CLICKSTREAM).read()
    )


def load_files(warehouse, input_dir):
    read_fn = partial(
        read_delivery, warehouse.spark, str(input_dir), CLICKSTREAM, day(1)
    )
    return run_with_read_fallback(partial(load, warehouse, CLICKSTREAM), read_fn)[0]


def test_simple_csv_files_are_read_once_with_constant_job_count(
    spark, warehouse, tmp_path
):
    text = "user_id,promo_2024\n" + f'1,"{"x" * 200}"\n' * 2000
    metrics = {}
    for n_files in (3, 40):
        for index in range(n_files):
            write_text(tmp_path / str(n_files) / f"{index}.csv", text)
        with measured(spark) as metrics[n_files]:
            assert (
                load_files(warehouse, tmp_path / str(n_files)).rows_in == 2000 * n_files
            )
    assert metrics[40].jobs == metrics[3].jobs
    assert 1 <= metrics[40].bytes_read / (40 * len(text)) < 1.1


@pytest.mark.parametrize(
    "record, n_rows", [('"open', 4), ('"a\nb"', 4), ("page_url", 4), ("", 3)]
)
def test_read_falls_back_when_fast_path_assumptions_fail(
    warehouse, tmp_path, record, n_rows
):
    write_text(tmp_path / "in" / "c.csv", f"page_url\n{record}\n/1\n/2\n/3\n")
    result = load_files(warehouse, tmp_path / "in")
    assert (result.rows_in, result.rows_out) == (n_rows, n_rows)
