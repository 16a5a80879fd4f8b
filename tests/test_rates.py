"""The rate book and its archive. The faulty responses are made up for the tests."""

import itertools
import json
from pathlib import Path

import pytest

from daybook.datasets import TRANSACTIONS
from daybook.frames import create_local_df
from daybook.operators.cleaning import parse_columns
from daybook.plans.daily import archive_rates
from daybook.rates.book import ExchangeRates
from daybook.sinks.rate_archive import RateArchive
from daybook.sources.responses import RESPONSES_SCHEMA, parse_responses
from tests.support import (
    parse_utc_timestamp,
    day,
    get_file_mtimes,
    make_payment_row,
    make_rates_response,
    create_raw_payments_df,
    collect_rows,
    write_text,
)

VALID_RESPONSE = make_rates_response(USD=1)


def responses(spark, *api_responses):
    rows = [
        (index, day(day_number), status, body)
        for index, (day_number, status, body) in enumerate(api_responses)
    ]
    return create_local_df(spark, rows, RESPONSES_SCHEMA)


def make_raw_rates_response(rates):
    return f'{{"result": "success", "conversion_rates": {rates}}}'


def test_parse_responses_assigns_rejection_reasons(spark):
    expected_reasons = {
        f" \r\n{VALID_RESPONSE}\t": None,
        make_raw_rates_response("{}"): None,
        make_raw_rates_response('{"A": null}'): None,
        make_raw_rates_response(
            '{"A": 1, "B": 1.5e-3, "C": 123456789012345678901234567890, "D": 0.1}'
        ): None,
        make_raw_rates_response(f'{{"A": 1{"0" * 37}, "B": 0.{"1" * 37}}}'): None,
        make_raw_rates_response('{"A": "text", "A": 1}'): None,
        make_raw_rates_response(
            '7, "note": {"a": 1, "a": 2}, "conversion_rates": {"A": 1}'
        ): None,
        VALID_RESPONSE.replace("success", "succ\\u0065ss"): None,
        "null": "bad_json",
        '"text"': "bad_json",
        f"{VALID_RESPONSE}{VALID_RESPONSE}": "bad_json",
        f"{VALID_RESPONSE},{VALID_RESPONSE}": "bad_json",
        f"{VALID_RESPONSE}}}": "bad_json",
        f"{VALID_RESPONSE}]": "bad_json",
        VALID_RESPONSE.replace('"', "'"): "bad_json",
        make_raw_rates_response('{"A": NaN}'): "bad_json",
        make_raw_rates_response('{"A": 1,}'): "bad_json",
        VALID_RESPONSE.replace('"result"', '"Result"'): "not_success",
        VALID_RESPONSE.replace('"success"', '["success"]'): "not_success",
        "{}": "not_success",
        make_raw_rates_response("null"): "no_rates",
        make_raw_rates_response('""'): "no_rates",
        make_raw_rates_response('{"A": 1}, "conversion_rates": 7'): "no_rates",
        make_raw_rates_response('{"A": 1, "B": {"C": 1, "C": 2}}'): "no_rates",
        make_raw_rates_response('"{}"'): "no_rates",
        make_raw_rates_response('{"A": 1}, "conversion_rates": "{x"'): "no_rates",
        make_raw_rates_response(r'{"A": 1}, "conversion_rates": "\u007B}"'): "no_rates",
        make_raw_rates_response('{"A": "1"}'): "no_rates",
        make_raw_rates_response('{"A": 1, "B": {"C": 1}}'): "no_rates",
        make_raw_rates_response('{"A": [1]}'): "no_rates",
        make_raw_rates_response('{"A": 1, "A": false}'): "no_rates",
    }
    parsed_df = parse_responses(
        responses(spark, *((1, 200, body) for body in expected_reasons))
    )
    assert dict(collect_rows(parsed_df, "body", "reason")) == expected_reasons


def reference_parse_response(body):
    """Parse a response body with Python's JSON parser and return its rates or rejection reason."""
    try:
        document = json.loads(body)
    except ValueError:
        return "bad_json"
    if document.get("result") != "success":
        return "not_success"
    rates = document.get("conversion_rates")
    rate_types = (
        {type(rate) for rate in rates.values()} if isinstance(rates, dict) else {str}
    )
    return rates if rate_types <= {int, float, type(None)} else "no_rates"


def test_parse_responses_matches_reference_on_corrupted_bodies(spark):
    valid_body = '{"result":"success","x":[1,"y"],"conversion_rates":{"A":10,"B":-0.5e1,"AB":null}}'
    edits = itertools.product(
        range(len(valid_body) + 1), ["", *"{}[]\",:0.e+-\\/' \t\x00"], (0, 1)
    )
    bodies = {
        valid_body[:index] + char + valid_body[index + skip :]
        for index, char, skip in edits
    }
    bodies |= {valid_body[:length] for length in range(len(valid_body))}
    parsed_df = parse_responses(
        responses(spark, *((1, 200, body) for body in bodies)).repartition(4)
    )
    actual = {row.body: row.reason or row.rates for row in parsed_df.collect()}
    assert {
        body: actual[body]
        for body in bodies
        if actual[body] != reference_parse_response(body)
    } == {}


def test_conversion_uses_only_the_effective_rate_snapshot(spark, either_join):
    exchange_rates = ExchangeRates(
        responses(
            spark,
            (2, 200, make_rates_response(EUR=1)),
            (2, 200, make_rates_response(EUR=2, SS=5)),
            (2, 500, make_rates_response(EUR=3)),
            (4, 200, make_rates_response(USD=1)),
            (5, 200, make_rates_response(EUR=0)),
            (6, 200, make_rates_response(EUR=4)),
        )
    )
    payments = [
        make_payment_row(n, currency="eur", on=n) for n in (1, 2, 3, 4, 5, 6, 900)
    ]
    raw_df = create_raw_payments_df(
        spark, make_payment_row(0, currency="ß", on=2), *payments
    )
    converted_df = exchange_rates.convert(parse_columns(raw_df, TRANSACTIONS))
    usd_amounts = [
        usd for _, usd in collect_rows(converted_df, "transaction_id", "amount_in_usd")
    ]
    assert usd_amounts == [2, None, 5, 5, None, None, 2.5, 2.5]


def test_archive_stores_one_raw_response_per_day(spark, warehouse, caplog):
    revised_body = f"\n{make_rates_response(USD=1, EUR=0.9)} "
    api_responses = [
        (1, 200, VALID_RESPONSE),
        (2, 200, VALID_RESPONSE),
        (2, 503, "<html>busy</html>"),
        (3, None, None),
    ]
    archive_rates(warehouse, ExchangeRates(responses(spark, *api_responses)))
    archived_days = archive_rates(
        warehouse,
        ExchangeRates(responses(spark, *api_responses, (2, 200, revised_body))),
    )

    root = Path(warehouse.rate_archive.path)
    assert archived_days == [day(1), day(2)]
    assert {
        str(path.relative_to(root)): path.read_text() for path in get_file_mtimes(root)
    } == {
        "2024-03-01/rates.json": f"{VALID_RESPONSE}\n",
        "2024-03-02/rates.json": f"{revised_body}\n",
    }
    assert collect_rows(warehouse.rejected_responses.read(), "reason", "body") == [
        ("bad_json", "<html>busy</html>"),
        ("no_response", None),
    ]
    assert "<html>busy</html>" in caplog.text


def test_exchange_rates_load_from_existing_archive(spark, tmp_path):
    write_text(
        tmp_path / "2024-03-01" / "exchange_rates.json", make_rates_response(EUR=1)
    )
    write_text(
        tmp_path / "2024-03-01" / "rates.json",
        make_rates_response(EUR=2).replace(",", ",\n"),
    )
    write_text(tmp_path / "2024-03-02" / "rates.json", '{"result": "succ')
    exchange_rates = ExchangeRates(RateArchive(spark, str(tmp_path)).responses())
    assert collect_rows(exchange_rates.listed_rates()) == [(day(1), "EUR", 2, True)]
    assert collect_rows(exchange_rates.rejected(), "fetch_date", "reason") == [
        (day(2), "bad_json")
    ]


@pytest.mark.parametrize(
    ("seconds", "instant"),
    [
        ("60", parse_utc_timestamp("1970-01-01 00:01")),
        ("1.5", None),
        ('"60"', None),
        ("1e300", None),
    ],
)
def test_update_times_must_be_integer_epoch_seconds(spark, tmp_path, seconds, instant):
    document = (
        f'{{"time_last_update_unix": {seconds}, "conversion_rates": {{"A": null}}}}'
    )
    write_text(tmp_path / "2024-03-01" / "rates.json", document)
    summary_df = RateArchive(spark, str(tmp_path)).summary()
    assert collect_rows(summary_df) == [(day(1), None, instant, None, 1)]
