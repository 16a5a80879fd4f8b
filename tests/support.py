"""Helpers for building small test inputs and comparing results."""

import json
import uuid
from collections import Counter, defaultdict
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daybook import crosscheck
from daybook.datasets import CLICKSTREAM, TRANSACTIONS
from daybook.frames import create_local_df
from daybook.rates.book import ExchangeRates
from daybook.sources.responses import RESPONSES_SCHEMA
from daybook.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
}


def day(day_number):
    """Return the date for a day number, where day 1 is 2024-03-01."""
    return date(2024, 3, 1) + timedelta(days=day_number - 1)


def parse_utc_timestamp(text):
    """Parse a UTC timestamp into a naive datetime, as returned by `collect_rows`."""
    return datetime.fromisoformat(text)


def click(user=1, session="s", url="/", time="2024-03-01 10:00:00", on=1):
    return (user, session, url, time, day(on))


def make_payment_row(
    transaction_id=1,
    user=1,
    amount="10",
    currency="USD",
    time="2024-03-01 10:00:00",
    on=1,
):
    return (transaction_id, user, amount, currency, time, day(on))


def create_raw_clicks_df(spark, *rows):
    return create_local_df(spark, rows, CLICKSTREAM.raw_schema)


def create_raw_payments_df(spark, *rows):
    return create_local_df(spark, rows, TRANSACTIONS.raw_schema)


def make_rates_response(**rates):
    return json.dumps(
        {"result": "success", "base_code": "USD", "conversion_rates": rates}
    )


def make_rate_book(spark, *days):
    """Build `ExchangeRates` with 1 USD = 0.5 EUR on each of the given days."""
    responses = [(n, day(n), 200, make_rates_response(USD=1, EUR=0.5)) for n in days]
    return ExchangeRates(create_local_df(spark, responses, RESPONSES_SCHEMA))


def write_table(path, table_name, rows):
    """Write rows to a Parquet file using the schema of the raw table `table_name`."""
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in fields
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, **rows):
    """Write all raw tables to `folder`. Tables are empty unless their rows are provided."""
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(folder)


def write_text(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def get_file_mtimes(folder):
    """Return the modification time of each data file under `folder`, keyed by path."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {path: path.stat().st_mtime_ns for path in files if path.name[0] not in "._"}


@contextmanager
def measured(spark):
    """Collect metrics for the Spark jobs that this thread starts inside the `with` block.

    On exit, the yielded object holds `jobs`, `bytes_read` and `rows_shuffled`, as well as
    `most_rows_fetched` (maximum shuffle records read by a single task), `bytes_returned`
    (total task result size, including data collected for broadcasts) and `bytes_shuffled`
    (shuffle write size on disk).
    """
    metrics = SimpleNamespace()
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield metrics
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    metrics.jobs = len(job_ids)
    metrics.bytes_read = sum(attempt.inputBytes() for attempt in attempts)
    metrics.rows_shuffled = sum(attempt.shuffleWriteRecords() for attempt in attempts)
    metrics.bytes_shuffled = sum(attempt.shuffleWriteBytes() for attempt in attempts)
    metrics.bytes_returned = sum(attempt.resultSize() for attempt in attempts)
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0
    shuffle_read_stages = (
        attempt for attempt in attempts if attempt.shuffleReadRecords()
    )
    summaries = (
        status_store.taskSummary(stage.stageId(), stage.attemptId(), quantiles)
        for stage in shuffle_read_stages
    )
    max_records_per_stage = (
        summary.get().shuffleReadMetrics().readRecords().head() for summary in summaries
    )
    metrics.most_rows_fetched = max(max_records_per_stage, default=0)


def collect_rows(df, *columns):
    """Collect the rows of a DataFrame as tuples, ordered by `sort_rows`."""
    return sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def sort_rows(rows):
    """Sort rows with nulls first, rounding floats in the sort key to ignore summation error."""

    def get_sort_key(value):
        return value is not None, (
            float(f"{value:.9g}") if isinstance(value, float) else value
        )

    return sorted(
        map(tuple, rows), key=lambda row: [get_sort_key(value) for value in row]
    )


def query_duckdb_rows(folder, sql):
    """Return the sorted rows of a DuckDB query, which may use the cross-check views of the raw tables."""
    return sort_rows(_to_tuples(_run_sql(folder, crosscheck.build_statement(sql))))


def make_usd_converter(folder):
    """Return a function that converts an amount to USD on a given date, using the raw tables' rates."""
    periods_by_currency = defaultdict(list)
    rates_sql = "SELECT currency, snapshot_date, last_date, rate FROM rate_periods WHERE rate <> 0"
    for currency_code, *period in query_duckdb_rows(folder, rates_sql):
        periods_by_currency[currency_code].append(period)

    def convert_to_usd(amount, currency, on):
        rates = [
            rate
            for start, end, rate in periods_by_currency[(currency or "").upper()]
            if start <= on <= end
        ]
        return amount / rates[0] if rates and amount is not None else None

    return convert_to_usd


def assert_same_rows(actual, expected, label="the result"):
    """Assert that the rows match, including duplicates, ignoring order and float rounding error."""
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    extra_rows = sort_rows((actual - expected).elements())
    missing_rows = sort_rows((expected - actual).elements())
    rows_match = extra_rows == [
        tuple(map(_approx_if_float, row)) for row in missing_rows
    ]
    assert rows_match, (
        f"{label} has {len(extra_rows)} rows too many, such as {extra_rows[:3]},"
        f" and lacks {len(missing_rows)}, such as {missing_rows[:3]}"
    )


def assert_matches_statement(spark, query, folder):
    result_df = query(spark, folder)
    expected = _run_sql(folder, crosscheck.get_query_sql(query))
    assert sorted(result_df.columns) == sorted(expected.column_names)
    assert_same_rows(
        collect_rows(result_df), _to_tuples(expected.select(result_df.columns)), folder
    )


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _run_sql(folder, sql):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(sql))


def _to_tuples(table):
    def to_naive_utc(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    return list(
        zip(*(map(to_naive_utc, column.to_pylist()) for column in table.columns))
    )
