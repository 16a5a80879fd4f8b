"""Check the CSV upload jobs against expected results from Python's built-in CSV reader."""

import re
from collections import defaultdict, namedtuple

import pytest

from daybook.datasets import ACCEPTED_CURRENCIES, CLICKSTREAM, DATASETS, TRANSACTIONS
from daybook.frames import date_range, create_local_df
from daybook.functions.names import standardize_names
from daybook.plans import queries as jobs
from daybook.plans import uploads
from daybook.plans.upload_merges import UploadedTransactions
from daybook.quality import queries as quality
from daybook.sources.tables import SCHEMAS
from tests import plain
from tests.support import (
    assert_same_rows,
    day,
    make_rate_book,
    collect_rows,
    query_duckdb_rows,
    make_usd_converter,
)

File = namedtuple("File", "id dataset date header names records rows")


@pytest.fixture(scope="module", params=["sample_tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def files(folder):
    parsed = []
    for file_id, dataset, date, _, text in query_duckdb_rows(
        folder, "SELECT * FROM csv_files"
    ):
        header, *records = plain.records(text) or [[]]
        names = standardize_names(header)
        rows = [
            dict(zip(names, fields)) for fields in records if len(fields) <= len(names)
        ]
        parsed.append(File(file_id, dataset, date, header, names, records, rows))
    return parsed


def cleaned(files, dataset):
    """Deduplicate parsed rows on all columns per date; return the dataset's columns and the date."""
    parsers = {"amount": plain.amount, dataset.time_column: plain.instant}
    distinct_rows = set()
    for file in files:
        for row in file.rows if file.dataset == dataset.name else []:
            values = (
                (name, parsers.get(name, plain.text)(text))
                for name, text in row.items()
            )
            distinct_rows.add(
                (frozenset(item for item in values if item[1] is not None), file.date)
            )
    return [
        (*map(dict(values).get, dataset.columns), date)
        for values, date in distinct_rows
    ]


def create_uploads_df(spark, dataset, *csv_texts):
    rows = [
        (file_id, dataset.name, day(1), "shop.csv", text)
        for file_id, text in enumerate(csv_texts)
    ]
    return create_local_df(spark, rows, SCHEMAS["csv_files"])


def test_headers_are_standardized(spark, folder, files):
    expected = [
        (file.id, position, *names)
        for file in files
        for position, names in enumerate(zip(file.header, file.names), 1)
    ]
    assert_same_rows(
        collect_rows(quality.csv_header_standardize(spark, folder)), expected
    )


def test_ragged_records_are_reported_and_overlong_records_quarantined(
    spark, folder, files, warehouse
):
    ragged = [
        (file, record_no, fields)
        for file in files
        for record_no, fields in enumerate(file.records, 1)
        if len(fields) != len(file.header)
    ]
    overlong = [
        (record_no, fields)
        for file, record_no, fields in ragged
        if len(fields) > len(file.header)
    ]
    reported = collect_rows(jobs.csv_ragged_records(spark, folder, warehouse.root))
    assert_same_rows(
        [row[:4] for row in reported],
        [
            (file.id, record_no, len(fields), len(file.header))
            for file, record_no, fields in ragged
        ],
    )
    assert all(
        outcome == ("padded", "quarantined")[n_fields > n_cols]
        for *_, n_fields, n_cols, outcome in reported
    )
    quarantined_df = warehouse.unfit_records("uploads").read()
    assert collect_rows(quarantined_df, "record_no", "fields") == sorted(overlong)


def test_schema_profile(spark, folder, files):
    columns = defaultdict(list)
    for file in files:
        for name in file.names:
            columns[file.dataset, file.date, name].append(
                [row.get(name) for row in file.rows]
            )
    expected = []
    for key, values_by_file in columns.items():
        values = [
            text
            for raw_values in values_by_file
            for text in raw_values
            if plain.text(text)
        ]
        type_matches = {
            "empty": not values,
            "integer": all(re.fullmatch("[+-]?[0-9]{1,18}", text) for text in values),
            "number": all(plain.amount(text) is not None for text in values),
            "text": True,
        }
        inferred_type = next(name for name in type_matches if type_matches[name])
        expected.append(
            (
                *key,
                len(values_by_file),
                sum(map(len, values_by_file)),
                len(values),
                inferred_type,
            )
        )
    assert_same_rows(collect_rows(quality.csv_schema_profile(spark, folder)), expected)


def test_missing_and_empty_inputs_are_logged_as_failed(spark, folder, files, warehouse):
    dates = date_range(
        min(file.date for file in files), max(file.date for file in files)
    )
    expected = []
    for key in ((dataset, date) for dataset in DATASETS for date in dates):
        record_counts = [
            len(file.records) for file in files if (file.dataset, file.date) == key
        ]
        state = (
            "present" if any(record_counts) else "empty" if record_counts else "missing"
        )
        expected.append((*key, len(record_counts), sum(record_counts), state))
    assert_same_rows(
        collect_rows(jobs.input_guards(spark, folder, warehouse.root)), expected
    )
    assert_same_rows(
        collect_rows(warehouse.run_log.read().drop("logged_at")),
        [
            (f"uploaded_{name}", 0, 0, "FAIL", date)
            for name, date, _, n_records, _ in expected
            if not n_records
        ],
    )


def test_clickstream_files_load(spark, folder, files):
    loaded_df = jobs.clickstream_files_load(spark, folder)
    assert_same_rows(collect_rows(loaded_df), cleaned(files, CLICKSTREAM))


def test_transactions_files_load(spark, folder, files):
    expected, to_usd = [], make_usd_converter(folder)
    for *ids, amount, currency, time, date in cleaned(files, TRANSACTIONS):
        expected.append(
            (*ids, amount, currency, time, to_usd(amount, currency, date), date)
        )
    assert_same_rows(
        collect_rows(jobs.transactions_files_load(spark, folder)), expected
    )


def test_extra_columns_are_stored_and_malformed_records_quarantined(spark, warehouse):
    csv_texts = "user_id,Note\nu1,a\nu1,b\nu1,a,lost?", "note,user_id\na,u1"
    (result,) = uploads.load_uploaded_clicks(
        warehouse, create_uploads_df(spark, CLICKSTREAM, *csv_texts)
    )
    stored_df = warehouse.loaded(uploads.UPLOADED_CLICKSTREAM).read_all_columns()
    assert collect_rows(stored_df, "user_id", "note") == [("u1", "a"), ("u1", "b")]
    quarantined_df = warehouse.unfit_records(result.dataset).read()
    assert collect_rows(quarantined_df) == [
        ("0:shop.csv", 3, ["u1", "a", "lost?"], "overlong", 1, day(1))
    ]
    assert collect_rows(warehouse.run_log.read(), "rows_in", "rows_out") == [(4, 2)]
    assert warehouse.loaded(CLICKSTREAM).days() == []


def test_many_extra_columns_are_stored_regardless_of_order(spark, warehouse):
    names = [f"extra_{n}" for n in range(103)]
    csv_texts = (
        f"{','.join(header)}\n{','.join(header)}" for header in (names, names[::-1])
    )
    uploads.load_uploaded_clicks(
        warehouse, create_uploads_df(spark, CLICKSTREAM, *csv_texts)
    )
    stored_df = warehouse.loaded(uploads.UPLOADED_CLICKSTREAM).read_all_columns()
    assert collect_rows(stored_df, *names) == [tuple(names)]


def test_files_missing_currency_conversion_columns_are_logged(spark, warehouse, caplog):
    uploads_df = create_uploads_df(
        spark, TRANSACTIONS, "amount,currency\n1,eur", "Amount (USD),currency\n1,eur"
    )
    uploads.load_uploaded_transactions(warehouse, uploads_df, make_rate_book(spark, 1))
    stored_df = warehouse.loaded(uploads.UPLOADED_TRANSACTIONS).read()
    assert collect_rows(stored_df, "amount_in_usd") == [(None,), (2.0,)]
    assert "lack an amount or a currency: the value '1:shop.csv'" in caplog.text


def parse_fields(names, fields):
    parsers = {"amount": plain.amount, "txn_time": plain.instant}
    padded = dict.fromkeys(names) | dict(zip(names, fields))
    return {name: parsers.get(name, plain.text)(text) for name, text in padded.items()}


def test_each_file_is_validated_against_its_own_schema(spark, folder, files, warehouse):
    expected, to_usd = [], make_usd_converter(folder)
    for file in (file for file in files if file.dataset == TRANSACTIONS.name):
        distinct_rows = {
            tuple(parse_fields(file.names, row.values()).items()) for row in file.rows
        }
        rows = list(map(dict, distinct_rows))
        for row in rows if {"amount", "currency"} <= set(file.names) else []:
            row["in usd"] = to_usd(row["amount"], row["currency"], file.date)
        n_non_positive = sum(
            row.get("amount") is not None and row["amount"] <= 0 for row in rows
        )
        n_invalid_currency = sum(
            (r.get("currency") or "").upper() not in ACCEPTED_CURRENCIES for r in rows
        )
        violation_counts = (
            len(file.records) - len(file.rows),
            sum(None in row.values() for row in rows),
            n_non_positive if "amount" in file.names else None,
            n_invalid_currency if "currency" in file.names else None,
        )
        outcome = (
            ("PASS", len(rows)) if rows and not any(violation_counts) else ("FAIL", 0)
        )
        expected.append((file.id, len(file.records), *violation_counts, *outcome))
    assert_same_rows(
        collect_rows(jobs.uploads_validation_gate(spark, folder, warehouse.root)),
        expected,
    )
    logged = collect_rows(
        warehouse.run_log.read(), "rows_in", "validation_status", "rows_out"
    )
    assert_same_rows(logged, [(row[1], *row[-2:]) for row in expected])
    assert warehouse.alert_log.read().count() == sum("FAIL" in row for row in expected)
    quarantined_df = warehouse.unfit_records(uploads.VALIDATED_TRANSACTIONS.name).read()
    assert quarantined_df.count() == sum(row[2] for row in expected)


def test_merge_assigns_one_status_per_record_regardless_of_upload_order(
    spark, folder, files, warehouse
):
    expected, versions_by_id = [], defaultdict(list)
    for file in (file for file in files if file.dataset == TRANSACTIONS.name):
        for record_no, fields in enumerate(file.records, 1):
            fits_header = len(fields) <= len(file.names)
            row = {
                n: v
                for n, v in parse_fields(file.names, fields).items()
                if fits_header and v is not None
            }
            ledger_entry = (file.id, record_no, *map(row.get, TRANSACTIONS.columns))
            sort_key = [
                (n in row, row.get(n))
                for n in ("txn_time", "amount", "currency", "user_id")
            ]
            if "transaction_id" in row:
                versions_by_id[row["transaction_id"]].append(
                    (file.date, sort_key, ledger_entry, row)
                )
            else:
                expected.append((*ledger_entry, "no_id" if fits_header else "overlong"))
    n_rejected = len(expected)
    for *older_versions, (_, _, latest_entry, current_row) in map(
        sorted, versions_by_id.values()
    ):
        expected.append((*latest_entry, "current"))
        for _, _, ledger_entry, row in older_versions:
            expected.append(
                (*ledger_entry, "repeat" if row == current_row else "superseded")
            )
    assert_same_rows(collect_rows(jobs.uploads_merge_ledger(spark, folder)), expected)

    target = UploadedTransactions(warehouse)
    uploads_df = spark.read.parquet(f"{folder}/csv_files.parquet")
    for predicate in ("file_id % 2 = 1", "true"):
        target.merge(uploads_df.filter(predicate))
    assert_same_rows(collect_rows(target.ledger()), expected)
    assert (target.current.read().count(), target.set_aside.read().count()) == (
        len(versions_by_id),
        n_rejected,
    )


def test_file_exploration_report_uses_inferred_types(spark, folder, files):
    parsers = {
        "empty": lambda text: None,
        "integer": lambda text: (
            int(text) if re.fullmatch(r"[+-]?[0-9]{1,18}", text) else None
        ),
        "number": plain.amount,
        "text": str,
    }
    expected = []
    for file in files:
        inferred_types, columns = [], []
        for name in file.names:
            texts = [plain.text(row.get(name)) for row in file.rows]
            for dtype, parse in parsers.items():
                values = [text and parse(text) for text in texts]
                if values.count(None) == texts.count(None):
                    break
            inferred_types.append(dtype)
            columns.append(values)
        n_duplicates = len(file.rows) - len(set(zip(*columns)))
        for name, dtype, values in zip(file.names, inferred_types, columns):
            expected.append(
                (file.id, name, dtype, len(values), values.count(None), n_duplicates)
            )
    assert_same_rows(
        collect_rows(quality.file_exploration_report(spark, folder)), expected
    )
