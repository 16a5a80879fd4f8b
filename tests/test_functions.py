import itertools
import math
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from daybook.frames import create_local_df
from daybook.functions import csv_text, times, urls
from daybook.functions.names import standard_names, standardize_names
from daybook.functions.values import null_if_missing, parse_amount
from daybook.operators.cleaning import standardize_column_names
from tests import odd_rows, plain
from tests.support import parse_utc_timestamp, collect_rows


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column expression on each input value."""

    def evaluate(column_fn, values, data_type="string"):
        df = create_local_df(
            spark, enumerate(values), f"place int, value {data_type}"
        ).repartition(1)
        return [
            value for _, value in collect_rows(df, "place", column_fn(F.col("value")))
        ]

    return evaluate


@pytest.fixture(params=["UTC", "America/St_Johns"])
def any_time_zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_only_exact_null_tokens_become_null(apply):
    null_tokens = [
        None,
        "",
        "NA",
        "n/a",
        "NULL",
        "None",
        "-nan",
        "#N/A N/A",
        "<NA>",
        "-1.#QNAN",
    ]
    values = ["-", "none", " NA", "NA ", "na", "Null", " "]
    assert (
        apply(null_if_missing, null_tokens + values)
        == [None] * len(null_tokens) + values
    )


def test_parse_amount_accepts_only_finite_decimal_numbers(apply):
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product("1.e- d", repeat=n)
    ]
    texts += [
        *odd_rows.VALID_AMOUNTS,
        *odd_rows.EDGE_CASE_AMOUNTS,
        "1\n",
        "\t1",
        "１",
        "-1e999",
        "1_0",
    ]
    assert apply(parse_amount, texts) == [plain.amount(text) for text in texts]


def test_negative_zero_is_normalized(apply):
    assert [
        math.copysign(1, zero) for zero in apply(parse_amount, ["-0", "-1e-999"])
    ] == [1, 1]


def test_equivalent_timestamp_strings_parse_to_same_instant(apply, any_time_zone):
    timestamp_strings = [
        "2024-03-10",
        "2024-03-10 00:00:00",
        "2024-03-10T00:00:00.000Z",
        "2024-03-10 05:30:00+05:30",
        "2024-03-09T16:00:00-08:00",
    ]
    assert set(apply(times.parse_time, timestamp_strings)) == {
        parse_utc_timestamp("2024-03-10 00:00")
    }


def test_malformed_timestamp_parsing_matches_python_reference(apply, any_time_zone):
    # Generate synthetic inputs by deleting, replacing or inserting one character at each position.
    texts = list(odd_rows.EDGE_CASE_TIMESTAMPS)
    for valid_text in (
        "2024-02-29",
        "2024-02-29T23:59:59Z",
        "1999-12-31 04:05:06.12345-17:30",
    ):
        for index, char, skip in itertools.product(
            range(len(valid_text) + 1), "0369 TZz+-:.", (0, 1)
        ):
            prefix = valid_text[:index]
            suffix = valid_text[index + skip :]
            texts += [prefix + char + suffix, prefix + suffix]
    parsed_pairs = zip(texts, apply(times.parse_time, texts))
    assert [
        (text, timestamp)
        for text, timestamp in parsed_pairs
        if timestamp != plain.instant(text)
    ] == []


def test_time_functions_use_utc_before_and_after_epoch(apply, any_time_zone):
    texts = ["1969-12-31 23:59:59.999999", "1970-01-01", "2024-03-04T00:30:00+01:00"]

    def apply_to_timestamps(column_fn):
        return apply(lambda text: column_fn(times.parse_time(text)), texts)

    assert apply_to_timestamps(times.utc_date) == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(2024, 3, 3),
    ]
    assert apply_to_timestamps(times.utc_hour) == [23, 0, 23]
    assert apply_to_timestamps(times.hour_start)[0] == parse_utc_timestamp(
        "1969-12-31 23:00"
    )
    assert apply_to_timestamps(lambda ts: times.time_bucket(ts, timedelta(minutes=7)))[
        :2
    ] == [-1, 0]
    assert apply_to_timestamps(lambda ts: times.week_start(times.utc_date(ts)))[
        2
    ] == date(2024, 2, 26)
    assert apply_to_timestamps(times.format_utc) == [
        "1969-12-31 23:59:59.999999+00:00",
        "1970-01-01 00:00:00+00:00",
        "2024-03-03 23:30:00+00:00",
    ]


HEADERS = {
    ("User ID", " Amount (USD)", "a__b", "Größe\u00a0"): [
        "user_id",
        "amount_usd_",
        "a_b",
        "größe",
    ],
    ("a b", "a-b", "A_B_1", "a.b"): ["a_b", "a_b_1", "a_b_1_1", "a_b_2"],
    ("x_1", "x", "x"): ["x_1", "x", "x_2"],
    ("", " ", "%", "NA"): ["", "_1", "_", "na"],
}


def test_standardized_names_are_snake_case_and_unique(apply):
    assert [standardize_names(header) for header in HEADERS] == list(HEADERS.values())
    assert apply(standard_names, map(list, HEADERS), "array<string>") == list(
        HEADERS.values()
    )


def test_dataframe_column_names_are_standardized(spark):
    df = spark.range(1).selectExpr("id AS `User ID`", "id AS `user.id`")
    assert standardize_column_names(df).columns == ["user_id", "user_id_1"]


def test_csv_parsing_matches_python_reference(apply):
    texts = [text for *_, text in odd_rows.TABLES["csv_files"]]
    parsed = apply(
        lambda t: F.transform(csv_text.split_records(t), csv_text.split_fields), texts
    )
    assert parsed == [plain.records(text) for text in texts]


def test_very_long_csv_text_is_parsed_without_truncation(apply):
    text = "a,b\n" + '"' + 'x""\n,' * 200_000 + '",end\n' + "1," * 100_000 + "\n"
    records = apply(
        lambda t: F.transform(csv_text.split_records(t), csv_text.split_fields), [text]
    )
    assert records == [[["a", "b"], ['x"\n,' * 200_000, "end"], ["1"] * 100_000 + [""]]]


def test_malformed_quoting_does_not_drop_text(apply):
    rng = random.Random(1)
    texts = ["".join(rng.choices('a,"\r\n', k=30)) for _ in range(300)]
    char_counts = [
        "".join(records).count("a") for records in apply(csv_text.split_records, texts)
    ]
    assert char_counts == [text.count("a") for text in texts]


def test_page_section_and_campaign_are_extracted_from_urls(apply):
    expected = {
        "/product/1?src=mail&src=ads": ("/product/1", "product", "mail"),
        "/?a=1&src=A%20b#src=no": ("/", "", "A%20b"),
        "/cart#top?src=no": ("/cart", "cart", None),
        "/a?xsrc=no&src=&src=late": ("/a", "a", None),
        None: (None, None, None),
    }
    parts = [
        apply(extractor, expected)
        for extractor in (urls.page_of, urls.section_of, urls.campaign_of)
    ]
    assert list(zip(*parts)) == list(expected.values())
