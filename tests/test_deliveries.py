"""Reading CSV deliveries from a file system. The damaged files are made up for the tests."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from daybook.datasets import CLICKSTREAM, TRANSACTIONS
from daybook.functions.csv_text import split_records
from daybook.sources.deliveries import MALFORMED, CsvDeliverySource, read_delivery
from tests import odd_rows, plain
from tests.support import assert_same_rows, day, collect_rows, write_text

HEADER = "user_id,session_id,page_url,click_time"


@pytest.fixture
def read(spark, tmp_path):
    def read_csv_texts(*texts):
        for index, text in enumerate(texts):
            write_text(tmp_path / "in [x]" / f"part {index}%.csv", text)
        return read_delivery(spark, str(tmp_path / "in [x]"), CLICKSTREAM, day(1))

    return read_csv_texts


def test_each_file_is_parsed_with_its_own_header(read):
    df = read(
        f"{HEADER}\n1,a,/x,t\n",
        '\ufeff"Page URL", User-ID ,Note\r\n/y,2,hi\r\n',
        "\n\nuser_id,User ID,ingest_date\n\n3,4,then",
    )
    assert collect_rows(
        df, "user_id", "page_url", "note", "user_id_1", "ingest_date_1"
    ) == [
        ("1", "/x", None, None, None),
        ("2", "/y", "hi", None, None),
        ("3", None, None, "4", "then"),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("with_breaks", [False, True])
def test_fields_round_trip_unchanged(read, line_end, with_breaks):
    urls = [
        url
        for url in odd_rows.EDGE_CASE_URLS
        if url and (with_breaks or not set(url) & set("\r\n"))
    ]
    buffer = io.StringIO(newline="")
    records = [("page_url", "session_id"), *zip(urls, urls)]
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    assert_same_rows(collect_rows(read(buffer.getvalue()), *records[0]), records[1:])


@pytest.mark.parametrize(
    "ends", [("\n", "\n"), ("\r\n", "\r\n"), ("\n", "\r\n"), ("\r\n", "\n")]
)
def test_multiline_records_support_mixed_line_endings(read, ends):
    text = 'user_id,page_url{0}1,"/a{0}b"{1}2,/c{1}3,/d{0}'.format(*ends)
    assert_same_rows(
        collect_rows(read(text), "user_id", "page_url"), plain.records(text)[1:]
    )


@pytest.mark.parametrize("url", ["/x", '"/x\ny"'])
def test_short_records_are_padded_and_long_records_flagged_malformed(read, url):
    df = read(f'{HEADER}\n1,a,{url},t\n2,b\n3,c,/z,t,"more, still"\n4,d,/z,t,\n')
    assert collect_rows(df, "user_id", "click_time", f"{MALFORMED}.text") == [
        ("1", "t", None),
        ("2", None, None),
        ("3", "t", '3,c,/z,t,"more, still"'),
        ("4", "t", "4,d,/z,t,"),
    ]


@pytest.fixture
def small_blocks(spark):
    """Lower the maximum partition size so a file of a few kilobytes has many input splits."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_large_file_is_split_across_partitions(read, small_blocks):
    df = read(HEADER + "".join(f'\n{n},"s,{n}",/5" disk,t' for n in range(1000)))
    assert df.rdd.getNumPartitions() > 8
    assert sorted(int(user_id) for (user_id,) in collect_rows(df, "user_id")) == list(
        range(1000)
    )


def test_multiline_records_are_parsed_across_input_splits(
    spark, tmp_path, small_blocks
):
    rng = random.Random(2)

    def make_random_field():
        text = "".join(
            rng.choices(["a", ",", '""', "\n", "\r\n"], k=rng.choice([1, 3, 9]))
        )
        return rng.choice(["plain", 'a 5" disk', f'"{text}"'])

    multi_split_record = '"' + "x,y\n" * 1000 + '",z\n'
    records = [
        f"{make_random_field()},{make_random_field()}"
        + rng.choice(["\n", "\r\n", "\n\n"])
        for _ in range(800)
    ]
    records.insert(400, multi_split_record)
    text = "\ufeff\npage_url,session_id\n" + "".join(records)
    write_text(tmp_path / "clickstream" / f"ingest_date={day(1)}" / "large.csv", text)
    df = CsvDeliverySource(spark, str(tmp_path)).delivered(CLICKSTREAM)
    expected = [(*record, day(1), None) for record in plain.records(text)[1:]]
    assert_same_rows(
        collect_rows(df, "page_url", "session_id", "ingest_date", MALFORMED), expected
    )


@pytest.mark.parametrize("is_split", [False, True])
def test_unclosed_quote_does_not_consume_later_records(read, request, is_split):
    if is_split:
        request.getfixturevalue("small_blocks")
    df = read(
        "\n".join(
            [HEADER, '0,"open', *(f"{n},s,/x,t" for n in range(1, 500)), "500,,,,"]
        )
    )
    assert sorted(int(user_id) for (user_id,) in collect_rows(df, "user_id")) == list(
        range(501)
    )
    assert collect_rows(df.dropna(subset=MALFORMED), "user_id") == [("500",)]


@pytest.mark.parametrize("is_split", [False, True])
def test_unmatched_quote_is_not_closed_by_later_field(spark, read, request, is_split):
    if is_split:
        request.getfixturevalue("small_blocks")
    quoted_urls = {
        0: '"stray',
        300: '"stray too',
        600: '"a,b"',
        601: '"x',
        900: '"two\nlines"',
    }
    text = "\n".join(
        [HEADER, *(f"{n},s,{quoted_urls.get(n, '/x')},t" for n in range(1000))]
    )
    url_by_user = {
        int(user_id): url
        for user_id, url in collect_rows(read(text), "user_id", "page_url")
    }
    assert (sorted(url_by_user), url_by_user[600], url_by_user[900]) == (
        list(range(1000)),
        "a,b",
        "two\nlines",
    )
    assert len(spark.range(1).select(split_records(F.lit(text))).first()[0]) == 1001


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_header_is_parsed(read, line_end):
    df = read(f'"User\nID",page_url{line_end}1,/x{line_end}')
    assert collect_rows(df, "user_id", "page_url") == [("1", "/x")]


@pytest.mark.parametrize(
    "texts", [(), ("",), ("\n\r\n", "\ufeff"), (HEADER, f"{HEADER}\r\n")]
)
def test_missing_and_empty_inputs_have_no_rows(read, texts):
    assert collect_rows(read(*texts), *CLICKSTREAM.columns) == []


def test_first_line_is_header_even_if_it_looks_like_data(read):
    df = read("2024,page_url\nuser_id,text\n")
    assert collect_rows(df, "2024", "page_url") == [("user_id", "text")]


def test_record_identical_to_header_is_kept(read):
    assert collect_rows(read("user_id\n1\nuser_id\n"), "user_id") == [
        ("1",),
        ("user_id",),
    ]


def test_header_is_found_after_many_blank_lines(read):
    df = read("\n" * 12_000 + 'user_id,"page' + "\n" * 12_000 + 'url"\n1,/x\n')
    assert collect_rows(df, "user_id", "page_url") == [("1", "/x")]


def test_compressed_files_are_read(spark, tmp_path):
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"User ID\n1\n"))
    assert collect_rows(
        read_delivery(spark, str(tmp_path), CLICKSTREAM, day(1)), "user_id"
    ) == [("1",)]


def test_byte_order_mark_on_its_own_line_is_ignored(read):
    assert collect_rows(read(f"\ufeff\n{HEADER}\n1,a,/x,t\n"), "user_id") == [("1",)]


def test_malformed_quoting_does_not_fail_read(read):
    df = read(f'{HEADER}\n1,a,/x,t\n2,b"c,"/y"z,t\n3,"never closed,/z,t\n')
    assert {("1",), ("2",)} <= set(collect_rows(df, "user_id"))


def test_source_reads_only_requested_date_partitions(spark, tmp_path):
    for day_number in (1, 2, 4):
        partition_dir = tmp_path / "clickstream" / f"ingest_date={day(day_number)}"
        write_text(partition_dir / "clicks.csv", f"user_id\n{day_number}\n")
    source = CsvDeliverySource(spark, str(tmp_path))
    assert source.dates(CLICKSTREAM) == [day(1), day(2), day(4)]
    assert source.dates(TRANSACTIONS) == []
    df = source.delivered(CLICKSTREAM, [day(2), day(3)])
    assert collect_rows(df, "user_id", "ingest_date") == [("2", day(2))]
    assert len(df.inputFiles()) == 1
