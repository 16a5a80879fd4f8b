from collections import Counter

import pytest

from daybook.frames import create_local_df
from daybook.plans.queries import clickstream_guessed_times_load
from daybook.quality.queries import time_format_guessing
from daybook.quality.time_formats import guess_times
from tests import plain
from tests.support import (
    assert_same_rows,
    parse_utc_timestamp,
    click,
    day,
    collect_rows,
    query_duckdb_rows,
    write_tables,
)


def infer_time_formats(spark, *deliveries):
    """Map each (day, text) to its parsed timestamp, its inferred format and its delivery's format."""
    rows = [
        (day(day_number), text) for day_number, texts in deliveries for text in texts
    ]
    inferred_df = guess_times(
        create_local_df(spark, rows, "ingest_date date, text string"), "text"
    )
    return {
        (date.day, text): tuple(rest) for date, text, *rest in collect_rows(inferred_df)
    }


def test_parses_same_timestamp_from_multiple_formats(spark):
    formats = {
        "2024-03-05T14:07:00Z": "iso",
        " 2024-3-5 14:07 ": "iso",
        "2024-03-05 14:07:00.000000000 UTC": "iso",
        "2024-03-05 19:37:00 +0530": "iso",
        "2024/03/05 14:07:00": "year_first",
        "5.3.2024 14:07": "day_first",
        "05/03/2024 2:07 PM": "day_first",
        "20240305T140700Z": "compact",
        "20240305140700": "compact",
        "Tue, 05 Mar 2024 14:07:00 +0000": "month_name",
        "5-MAR-2024 14:07:00": "month_name",
        "March 5, 2024 2:07:00 pm": "month_name",
        "1709647620": "epoch_seconds",
        "1709647620000": "epoch_millis",
        "1709647620000000": "epoch_micros",
    }
    actual = {
        text: result[:2]
        for (_, text), result in infer_time_formats(spark, (5, formats)).items()
    }
    assert actual == {
        text: (parse_utc_timestamp("2024-03-05 14:07"), name)
        for text, name in formats.items()
    }


def test_parses_midnight_and_noon_in_twelve_hour_format(spark):
    actual = infer_time_formats(
        spark, (5, ["2024-03-05 12:30 AM", "2024-03-05 12:30 PM"])
    )
    assert [time for time, *_ in actual.values()] == [
        parse_utc_timestamp("2024-03-05 00:30"),
        parse_utc_timestamp("2024-03-05 12:30"),
    ]


def test_invalid_or_partial_timestamps_parse_to_null(spark):
    invalid_values = [
        None,
        "",
        "NA",
        "2024",
        "10:15:00",
        "31/02/2024",
        "5 Mrz 2024",
        "2024-03-05 14:07 PM",
    ]
    assert set(infer_time_formats(spark, (5, invalid_values)).values()) == {
        (None, None, None)
    }


def test_day_month_order_is_inferred_per_delivery(spark):
    actual = infer_time_formats(
        spark,
        (1, ["03/04/2024", "25/02/2024"]),
        (2, ["04/03/2024", "02/25/2024", "2024-03-01"]),
        (4, ["03/04/2024"]),
        (5, ["04/03/2024"]),
    )
    assert actual[1, "03/04/2024"] == (
        parse_utc_timestamp("2024-04-03"),
        "day_first",
        "day_first",
    )
    assert actual[2, "04/03/2024"] == (
        parse_utc_timestamp("2024-04-03"),
        "month_first",
        "month_first",
    )
    assert actual[2, "2024-03-01"] == (
        parse_utc_timestamp("2024-03-01"),
        "iso",
        "month_first",
    )
    assert (
        actual[4, "03/04/2024"][0]
        == actual[5, "04/03/2024"][0]
        == parse_utc_timestamp("2024-03-04")
    )


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_inference_preserves_all_rows_and_standard_parse_results(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    raw_times_sql = """
        SELECT 'clickstream', ingest_date, click_time FROM clickstream_raw
        UNION ALL SELECT 'transactions', ingest_date, txn_time FROM transactions_raw
    """
    inferred_rows = collect_rows(time_format_guessing(spark, folder))
    assert Counter(row[:3] for row in inferred_rows) == Counter(
        query_duckdb_rows(folder, raw_times_sql)
    )
    assert all(
        plain.instant(text) in (None, time) for _, _, text, time, *_ in inferred_rows
    )
    assert any(
        time and not plain.instant(text) for _, _, text, time, *_ in inferred_rows
    )


def test_load_with_inference_deduplicates_across_timestamp_formats(spark, tmp_path):
    times = [
        "2024-03-01 10:00:00",
        "01/03/2024 10:00:00",
        "1709287200",
        "1709287201",
        "junk",
    ]
    folder = write_tables(
        tmp_path, clickstream_raw=[click(time=time) for time in times]
    )
    loaded_rows = collect_rows(
        clickstream_guessed_times_load(spark, folder), "click_time"
    )
    assert loaded_rows == [
        (None,),
        (parse_utc_timestamp("2024-03-01 10:00:00"),),
        (parse_utc_timestamp("2024-03-01 10:00:01"),),
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("5 Marzipan 2024", None),
        ("2024-03-05T10:00:00+02", parse_utc_timestamp("2024-03-05 08:00")),
        ("03/05/24 10:00", parse_utc_timestamp("2024-03-05 10:00")),
        ("2024-03-05 1:02:03.5 PM", parse_utc_timestamp("2024-03-05 13:02:03.5")),
    ],
)
def test_handles_uncommon_timestamp_formats(spark, text, expected):
    assert infer_time_formats(spark, (5, [text]))[5, text][0] == expected


def test_strict_inference_matches_reference_implementation(spark):
    dates = (
        "2024-03-05|2024-02-30|2024-3-5|1677-12-31|2261-12-31|2024/3/5|2024/13/1|3/4/2024|13/4/24"
        "|4.13.69|04-03-68|3/4-2024|0/1/2024|3/4/202|29/2/2023|5 MAR 2024|31 june 2024|5 Sept 2024"
        "|Tue, 05 May 2024|tue, 5 May 2024|Sun, December 9, 2262|Mar 5, 2024|Mar 5 2024|20240305"
        "|20241305|20240305T235959Z|20240305T240000|1709647620|9999999999999|17096476200|２０２４"
    ).split("|")
    time_suffixes = (
        "|T9:05| 09:05:07| 24:00| 23:60| 1:02:60| 1:2| 1:02.5| 12:00:01.25 AM| 12:30 PM| 0:30 AM"
        "| 13:00 PM| 1:00 pm| 1:00PM| 1:02:03.1234567| 10:00Z| 10:00 UTC| 1:00 PM GMT| 10:00  Z"
        "| 10:00+02| 10:00 -0530| 10:00+18:00| 10:00+18:01| 10:00-00:30| 10:00+2|Z| |\n"
    ).split("|")
    texts = [date + suffix for date in dates for suffix in time_suffixes]
    deliveries = [texts, [*texts, "13/4/24"], ["3/4/2024"], ["4/3/2024"]]
    rows = [
        (day(n), text) for n, delivery in enumerate(deliveries) for text in delivery
    ]
    raw_df = create_local_df(spark, rows, "ingest_date date, text string")
    inferred_df = guess_times(raw_df, "text", strict=True)
    timestamps = [
        timestamp
        for delivery in deliveries
        for timestamp in plain.infer_timestamps(delivery)
    ]
    expected = [(*row, timestamp) for row, timestamp in zip(rows, timestamps)]
    assert_same_rows(
        collect_rows(inferred_df, "ingest_date", "text", "parsed_time"), expected
    )
