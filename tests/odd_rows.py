"""Small raw tables full of awkward rows. Everything here is made up for the tests.

Values come from short lists, so that ties, repeats and exact borders occur often.
"""

import csv
import io
import random
import re
from datetime import datetime, time, timedelta

from tests.support import day, make_rates_response

USERS = [None, -5, 0, 1, 2, 3, 4, 7, 7, 7, 7, 2**62]
SESSIONS = [None, "", "NA", " NA", "S1", "é", "😀", 'a,"b"', *["robot"] * 9]
SESSIONS += [f"s{n}" for n in range(16)]
SHOP_URLS = [
    "/",
    "/search",
    "/category/a",
    "/product/1",
    "/product/2#top",
    "/cart",
    "/checkout",
    "/thanks",
    "/thanks?order=1",
    "/account",
    "/help/faq",
    "/product/1?src=mail",
    "/?a=1&src=Ads#src=no",
]
EDGE_CASE_URLS = [
    None,
    "",
    "null",
    "-",
    "/Cart",
    "/cart ",
    " /padded ",
    "\t",
    "?src=bare",
    "#",
    "/x#y?src=no",
    "/search?q=a,b&src=&src=late",
    "/a?xsrc=no",
    "/a?b?src=no",
    "/a?src=x?y=z",
    '/say "hi"',
    '"',
    '""',
    "/back\\slash\\",
    '/back\\"quote',
    "/line\nbreak",
    "/cr\rhere",
    "/crlf\r\nhere",
    "\n",
    "/end\r",
    "/\uffee",
    "/😀",
    "\ufeff/marked",
    "/nul\x00here",
    "/" + "long," * 2000,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "N/A",
    "soon",
    "2024",
    "10:15:00",
    "2024-03-02",
    "2024-3-2",
    "2024-02-30 10:00:00",
    "2024-03-02 24:00:00",
    "2024-03-02 10:00",
    " 2024-03-02 10:00:00",
    "2024-03-02 10:00:00\n",
    "2024-03-02T10:00:00.1234567",
    "2024-03-02T10:00:00+18:01",
    "2024-03-02T10:00:00-18:00",
    "1970-01-01 00:00:00",
    "1969-12-31 23:59:59.5",
    "1678-01-01T00:00:00+01:00",
    "1677-12-31",
    "2261-12-31 23:59:59.999999",
    "2262-01-01",
    "02/03/2024 10:00:00",
    "31/02/2024 10:00:00",
    "1709373600",
    "1709373600123",
    "２０２４-03-02",
]
VALID_AMOUNTS = ["10", "10.0", " 1e1 ", "+8", ".75", "12.50", "12.5", "19.99", "25000"]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "NaN",
    "0",
    "-0.0",
    "-3",
    "12,50",
    "$40",
    "1d",
    "inf",
    "1e999",
    "0x10",
]
VALID_CURRENCIES = ["USD", "USD", "usd", "EUR", "Eur", "JPY"]
EDGE_CASE_CURRENCIES = [
    None,
    "",
    "NA",
    "GBP",
    "INR",
    "CAD",
    "cad",
    " USD",
    "USD\n",
    "ＵＳＤ",
    "U$",
    "é",
]

# Day 0 has no effective rates, day 3 has no clicks, day 6 has no payments, and day 9 has no data.
CLICK_DAYS = [0, 1, 2, 4, 5, 6, 10]
PAYMENT_DAYS = [0, 1, 2, 3, 4, 5, 10]
FAULTY_DAYS = [2, 5]

_RESPONSES = [
    (-1, None, None),
    (0, 200, None),
    (0, 200, ""),
    (0, 503, "<html>busy</html>"),
    (0, 200, make_rates_response(USD=1)[:-1]),
    (0, 200, make_rates_response(USD=1) + " and more"),
    (0, 200, f"[{make_rates_response(USD=1)}]"),
    (1, 200, make_rates_response(USD=1, EUR=0.8, JPY=140, CAD=1.3)),
    (1, 200, make_rates_response(USD=1, EUR=0.9, JPY=150, GBP=0.79, INR=83, eur=7)),
    (1, 500, make_rates_response(USD=2)),
    (
        2,
        200,
        make_rates_response(USD=1, EUR=0.95, JPY=150.5, GBP=0, INR=None, CAD=-1.25),
    ),
    (3, 429, '{"result": "error", "error-type": "quota-reached"}'),
    (3, 200, '{"result": "Success", "error-type": 7, "conversion_rates": {"USD": 1}}'),
    (3, 429, '{"error-type": "cut off", "result": "err'),
    (3, 429, '{"error-type": "followed"} by text'),
    (3, 200, '{"result": "success"}'),
    (3, 200, '{"result": "success", "conversion_rates": [1]}'),
    (3, 200, '{"result": "success", "conversion_rates": {"USD": 1, "EUR": "0.9"}}'),
    (3, 200, '{"result": "success", "conversion_rates": {"USD": true}}'),
    (
        4,
        200,
        '\n{"result": "error", "result": "success", "time_last_update_unix": 1709510400,\r\n'
        ' "time_next_update_unix": 1.5, "base_code": "USD",\n'
        ' "conversion_rates": {"USD": 1, "EUR": "x", "EUR": 9e-1, "JPY": 149}}\n',
    ),
    (5, 200, make_rates_response(USD=1, EUR=0.91, JPY=149, GBP=0.9, INR=0)),
    (6, 200, make_rates_response()),
    (10, 200, make_rates_response(USD=1, EUR=0.92, JPY=120, GBP=0.8, INR=84)),
    (12, 404, "{}"),
]

_RUN_LOG = [
    ("clickstream", 5, 4, "success", "2024-01-01T00:02:13.375560"),
    ("transactions", 5, 5, "success", "2024-01-01T00:02:13.9"),
    ("transactions", 5, 5, "FAIL", "2024-01-01 00:02:13"),
    ("transactions", 5, 5, "FAIL", "2024-01-03 00:02:13"),
    ("transactions", 5, 5, "PASS", "2024-01-04T00:30:00+01:00"),
    ("clickstream", 5, 5, "PASS", "2024-01-03 23:59:59"),
    ("clickstream", 5, 5, "PASS", "2024-01-03 23:59:59"),
    ("clickstream", 0, 0, "Success", "2024-01-04"),
    ("clickstream", 0, 0, "FAIL", "yesterday"),
    ("success", 1, 1, "", "2024-01-06 12:00:00"),
]

_ALERT_LINES = [
    "  the end of an alert that was cut off",
    "2024-01-01 00:00:01 | DAG=daily_etl, Task=load failed: first | second",
    "",
    "  Traceback, Task=other failed: no",
    "2024-01-01 00:00:02 | ",
    "2024-01-01 00:00:03 |no space, so no new alert",
    "2024-13-01 00:00:04 | DAG=daily_etl, Task=load failed: ",
    "2024-01-01 00:00:05 | DAG=daily etl, Task=load failed: a blank in the name",
    "2024-01-01 00:00:06 | DAG=, Task=load failed: no name",
    "2024-01-01 00:00:06 | DAG=, Task=load failed: no name",
]

_HEADERS = {
    "clickstream": [
        ["user_id", "session_id", "page_url", "click_time"],
        ["User ID", "Session-ID", " Page URL ", "CLICK__TIME", "Note, free text"],
        [
            "user id",
            "User ID",
            "page_url",
            "click_time",
            "user_id_1",
            "ingest_date",
            "",
        ],
        ["user_id", "Größe", "page_url"],
    ],
    "transactions": [
        ["transaction_id", "user_id", "amount", "currency", "txn_time"],
        ["Transaction ID", "User ID", " Amount (USD)", "Currency", "Txn Time", "NA"],
        [
            "transaction_id",
            "user_id",
            "Amount",
            "currency",
            "txn_time",
            "currency",
            'say\n"so"',
        ],
        [
            "transaction_id",
            "user_id",
            "amount",
            "currency",
            "txn_time",
            "Amount in USD",
        ],
    ],
}
_EMPTY_CSV_CONTENTS = [
    None,
    "",
    "\ufeff",
    "\n\r\n",
    "user_id,amount",
    "\ufeff\nuser_id\r\n\r\n",
]


def _generate_timestamp(rng, ingest_day):
    """Return a randomly formatted timestamp on a 10-minute grid around midnight. Some arrive late."""
    midnight = datetime.combine(day(ingest_day - rng.choice([0, 0, 0, 1, 3])), time())
    timestamp = midnight + timedelta(minutes=10 * rng.randint(-9, 9))
    timestamp += timedelta(microseconds=rng.choice([0, 0, 0, 1, 60_000_000]))
    ist_timestamp = timestamp + timedelta(hours=5, minutes=30)
    return rng.choice(
        [
            str(timestamp),
            f"{timestamp.isoformat()}Z",
            f"{ist_timestamp.isoformat()}+05:30",
        ]
    )


def _generate_click(rng, ingest_day):
    url = rng.choice(SHOP_URLS if rng.random() < 0.7 else EDGE_CASE_URLS)
    click_time = (
        _generate_timestamp(rng, ingest_day)
        if rng.random() < 0.85
        else rng.choice(EDGE_CASE_TIMESTAMPS)
    )
    return (rng.choice(USERS), rng.choice(SESSIONS), url, click_time, day(ingest_day))


def _generate_payment(rng, ingest_day, include_edge_cases=True):
    def sample_value(valid_values, edge_cases):
        return rng.choice(
            edge_cases if include_edge_cases and rng.random() < 0.3 else valid_values
        )

    return (
        sample_value([rng.randint(-3, 150), rng.randint(1, 150), 2**40], [None]),
        sample_value(USERS[1:], [None]),
        sample_value(VALID_AMOUNTS, EDGE_CASE_AMOUNTS),
        sample_value(VALID_CURRENCIES, EDGE_CASE_CURRENCIES),
        sample_value([_generate_timestamp(rng, ingest_day)], EDGE_CASE_TIMESTAMPS),
        day(ingest_day),
    )


def _add_duplicates(rng, rows, redelivery_day):
    redelivered_rows = [
        (*row[:-1], day(redelivery_day)) for row in rng.sample(rows, len(rows) // 10)
    ]
    all_rows = [
        *rows,
        *rng.sample(rows, len(rows) // 5),
        *[rows[0]] * 50,
        *redelivered_rows,
    ]
    return rng.sample(all_rows, len(all_rows))


def _generate_csv_text(rng, dataset):
    header = rng.choice(_HEADERS[dataset])
    column_order = rng.sample(range(len(header)), len(header))
    records = [[header[i] for i in column_order]]
    for _ in range(rng.randint(1, 12)):
        # Use a small seed range so that rows are duplicated across files.
        row_rng = random.Random(rng.randint(0, 25))
        row = (
            _generate_click(row_rng, 1)
            if dataset == "clickstream"
            else _generate_payment(row_rng, 1)
        )
        fields = [*row[:-1], *row_rng.choices(["", "NA", "7", "-1.5", "x"], k=3)]
        fields = [fields[i] for i in column_order]
        records.append(
            rng.choice([fields] * 6 + [fields[:-1], [*fields, ""], fields[:1], []])
        )
    buffer = io.StringIO(newline="")
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    ).writerows(records)
    return rng.choice(["", "", "\ufeff", "\n"]) + buffer.getvalue()


def _files(rng):
    csv_files = [
        (dataset, 2, text) for dataset in _HEADERS for text in _EMPTY_CSV_CONTENTS
    ]
    for dataset in _HEADERS:
        csv_files += [
            (dataset, rng.choice([0, 1, 4]), _generate_csv_text(rng, dataset))
            for _ in range(25)
        ]
    csv_files += [*csv_files[-3:], ("returns", 6, "a,b\n1,2,3\n")]
    return [
        (n, dataset, day(ingest_day), "shop.csv", text)
        for n, (dataset, ingest_day, text) in enumerate(csv_files)
    ]


def _generate_partner_rows(rng, rows):
    """Return each row twice, with string IDs in mixed formats and some day-first timestamps."""

    def reformat_value(value):
        if isinstance(value, int):
            return rng.choice(["{}", "00{}", "{}.0", "u{}", "U{}"]).format(value)
        if isinstance(value, str):
            return re.sub(r"\A(\d{4})-(\d\d)-(\d\d) ", r"\3.\2.\1 ", value)
        return value

    return [(row_id, *map(reformat_value, row)) for row_id, row in enumerate(rows * 2)]


def _generate_tables():
    rng = random.Random(7)
    clicks = [
        _generate_click(rng, ingest_day)
        for ingest_day in CLICK_DAYS
        for _ in range(130)
    ]
    payments = [
        _generate_payment(rng, ingest_day, ingest_day in FAULTY_DAYS)
        for ingest_day in PAYMENT_DAYS
        for _ in range(70)
    ]
    resent = [
        _generate_payment(rng, ingest_day, ingest_day in (1, 5))
        for ingest_day in (1, 2, 5, 7)
        for _ in range(20)
    ]
    resent += [row for row in payments if row[-1] == day(4)][10:]
    return {
        "clickstream_raw": _add_duplicates(
            rng, [(None, None, None, None, day(1)), *clicks], 6
        ),
        "transactions_raw": _add_duplicates(rng, payments, 5),
        "transactions_resent": _add_duplicates(rng, resent, 5),
        "csv_files": _files(rng),
        "rate_responses": [
            (n, day(day_number), *response)
            for n, (day_number, *response) in enumerate(_RESPONSES)
        ],
        "run_log": _RUN_LOG,
        "alert_log": [(n * 70_000 - 5, line) for n, line in enumerate(_ALERT_LINES)][
            ::-1
        ],
        "partner_clicks": _generate_partner_rows(rng, clicks),
        "partner_transactions": _generate_partner_rows(rng, payments),
    }


TABLES = _generate_tables()
