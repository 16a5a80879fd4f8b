from daybook.datasets import CLICKSTREAM, TRANSACTIONS
from daybook.operators import joins
from daybook.plans.merges import ClickHistory, CurrentTransactions
from daybook.sources.deliveries import read_delivery
from daybook.sources.tables import RawTables
from tests.support import (
    assert_same_rows,
    click,
    day,
    get_file_mtimes,
    measured,
    make_payment_row,
    create_raw_clicks_df,
    create_raw_payments_df,
    collect_rows,
    query_duckdb_rows,
    write_text,
)


def test_upserts_are_order_independent_and_idempotent(spark, warehouse, odd_tables):
    tables = RawTables(spark, odd_tables)
    transactions = CurrentTransactions(warehouse, tables.rates())
    for day_numbers in ([5, 10], [0, 2, 3], [1, 2, 4, 5]):
        transactions.merge(
            tables.delivered(
                TRANSACTIONS, [day(day_number) for day_number in day_numbers]
            )
        )

    first_dates_sql = (
        "SELECT transaction_id, min(ingest_date) FROM transactions_raw GROUP BY 1"
    )
    latest_sql = f"SELECT * FROM newest JOIN ({first_dates_sql}) USING (transaction_id)"
    null_id_sql = "SELECT * FROM daily_transactions WHERE transaction_id IS NULL"
    stored_df, null_id_df = (
        t.read().drop("other_fields")
        for t in (transactions.table, transactions.without_id)
    )
    assert_same_rows(collect_rows(stored_df), query_duckdb_rows(odd_tables, latest_sql))
    assert_same_rows(
        collect_rows(null_id_df), query_duckdb_rows(odd_tables, null_id_sql)
    )


def test_upsert_rewrites_only_files_with_changed_rows(spark, warehouse):
    transactions = CurrentTransactions(warehouse)

    def merge_and_list_files(*payments):
        transactions.merge(create_raw_payments_df(spark, *payments))
        return set(transactions.table.read().inputFiles())

    first_files = merge_and_list_files(make_payment_row(1), make_payment_row(9))
    second_files = merge_and_list_files(
        make_payment_row(5), make_payment_row(6), make_payment_row(9)
    )
    assert (
        first_files
        < second_files
        == merge_and_list_files(make_payment_row(5), make_payment_row(1))
    )
    assert (
        merge_and_list_files(make_payment_row(5, amount=None, on=2)) & second_files
        == first_files
    )
    expected = [(1, 10), (5, None), (6, 10), (9, 10)]
    assert (
        collect_rows(transactions.table.read(), "transaction_id", "amount") == expected
    )


def test_superseded_files_from_current_run_expire(spark, warehouse):
    transactions = CurrentTransactions(warehouse)
    for day_number in range(1, 5):
        previous_snapshot_df = transactions.table.read()
        transactions.merge(
            create_raw_payments_df(spark, make_payment_row(on=day_number))
        )
    assert len(get_file_mtimes(f"{transactions.table.path}/data")) == 2
    assert collect_rows(previous_snapshot_df, "ingest_date", "first_ingest_date") == [
        (day(3), day(1))
    ]


def test_merge_stores_or_quarantines_every_record(spark, warehouse, tmp_path, caplog):
    path = write_text(
        tmp_path / "t.csv", "transaction_id,user_id,Note\n1,1,a\n2,1,b,c\nx,x,d\n"
    )
    for target_cls, dataset in (
        (CurrentTransactions, TRANSACTIONS),
        (ClickHistory, CLICKSTREAM),
    ):
        for _ in range(2):
            target_cls(warehouse).merge(read_delivery(spark, path, dataset, day(1)))
        ((other_fields,),) = collect_rows(
            target_cls(warehouse).table.read(), "other_fields"
        )
        assert '"note":"a"' in other_fields
        quarantined_df = warehouse.unfit_records(f"merged_{dataset.name}").read()
        expected = [(["2", "1", "b", "c"], "overlong"), (["x", "x", "d"], "bad_id")]
        assert collect_rows(quarantined_df, "fields", "reason") == expected
    assert "2 unfit record(s)" in caplog.text


def test_raw_tables_preserve_every_record_and_column(spark, tmp_path):
    path = write_text(tmp_path / "c.csv", "user_id,Note\n1,NA\n2,b,c\nx,d\nx,d\n")
    tables = RawTables(spark, str(tmp_path / "raw"))
    tables.keep(CLICKSTREAM, read_delivery(spark, path, CLICKSTREAM, day(1)))
    stored_df = spark.read.parquet(f"{tmp_path}/raw/clickstream_raw.parquet")
    assert collect_rows(stored_df, "user_id", "note") == [(1, "NA")]
    quarantined_rows = collect_rows(
        tables.unfit(CLICKSTREAM).read(), "fields", "n_copies"
    )
    assert quarantined_rows == [(["2", "b", "c"], 1), (["x", "d"], 2)]


def test_merge_shuffle_size_does_not_grow_with_history(spark, warehouse, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    metrics = {}
    for n_stored in (3000, 30_000):
        history = ClickHistory(warehouse, f"clicks_{n_stored}")
        history.merge(create_raw_clicks_df(spark, *map(click, range(n_stored))))
        with measured(spark) as metrics[n_stored]:
            history.merge(create_raw_clicks_df(spark, *map(click, range(-400, 100))))
        assert history.table.read().count() == n_stored + 400
    assert 0 < metrics[30_000].rows_shuffled < 1.1 * metrics[3000].rows_shuffled


def test_merging_same_clicks_again_writes_no_files(spark, warehouse, odd_tables):
    raw_df = RawTables(spark, odd_tables).delivered(CLICKSTREAM)
    history = ClickHistory(warehouse)
    history.merge(raw_df)
    mtimes_before = get_file_mtimes(history.table.path)
    history.merge(raw_df)
    assert get_file_mtimes(history.table.path) == mtimes_before
    assert None in history.table.days()
