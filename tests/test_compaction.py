from pathlib import Path

import pytest

from daybook.frames import create_local_df
from daybook.sinks.compaction import compact, get_partition_sizes
from daybook.sinks.day_table import DatePartitionedTable
from tests.support import day, get_file_mtimes, collect_rows

SCHEMA = "id int, note string, ingest_date date"


@pytest.fixture
def table(spark, warehouse):
    """Create a table with four files each in the day 1 and null partitions, and one in day 2."""
    table = warehouse.table("t", "id int, ingest_date date")
    for batch_index in range(4):
        rows = [
            (n, "undeclared", date)
            for n in range(20 * batch_index + 1)
            for date in (day(1), None)
        ]
        table.append(create_local_df(spark, rows, SCHEMA).coalesce(1))
    table.append(create_local_df(spark, [(1, None, day(2))], SCHEMA).coalesce(1))
    return table


def n_files(table):
    return dict(collect_rows(get_partition_sizes(table), "ingest_date", "n_files"))


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(table):
    original_rows = collect_rows(table.read_all_columns())
    single_file_partition = f"{table.path}/ingest_date={day(2)}"
    original_mtimes = get_file_mtimes(single_file_partition)
    (max_partition_bytes,) = max(collect_rows(get_partition_sizes(table), "n_bytes"))
    assert set(compact(table, max_partition_bytes // 2 + 1)) == {day(1), None}
    assert n_files(table) == {None: 2, day(1): 2, day(2): 1}
    compact(table)
    assert compact(table) == []
    assert len(list(Path(table.path).rglob("*.parquet"))) == 3
    assert (
        collect_rows(table.read_all_columns()),
        get_file_mtimes(single_file_partition),
    ) == (original_rows, original_mtimes)


@pytest.mark.parametrize("moment", ["before", "between", "after"])
def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    table, monkeypatch, moment
):
    original_rows = collect_rows(table.read_all_columns())
    original_replace = DatePartitionedTable.replace_placed_days

    def interrupt_replace(self, compacted_df):
        if moment == "between":
            self.empty_days([day(1)])
        elif moment == "after":
            original_replace(self, compacted_df)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DatePartitionedTable, "replace_placed_days", interrupt_replace)
        compact(table)
    compact(table)
    assert collect_rows(table.read_all_columns()) == original_rows
    assert set(n_files(table).values()) == {1}


def test_compacting_empty_table_is_noop(warehouse):
    assert compact(warehouse.table("t", SCHEMA)) == []
