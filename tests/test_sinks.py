import csv
import re
from datetime import UTC, datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from daybook.datasets import CLICKSTREAM
from daybook.frames import create_local_df, run_concurrently
from daybook.operators.cleaning import parse_columns
from daybook.scratch import create_scratch_folder, materialize
from daybook.sinks import day_table, exports
from daybook.sinks.logs import Alert, LogEntry
from daybook.sources.logs import parse_alerts
from tests import odd_rows
from tests.support import (
    assert_same_rows,
    click,
    day,
    get_file_mtimes,
    create_raw_clicks_df,
    collect_rows,
    write_table,
)

SCHEMA = "id int, ingest_date date"


def inject_task_failure(df):
    """Return a DataFrame that raises an error in the task processing the row with id 9."""
    failing_expr = F.when(F.col("id") == 9, F.raise_error("lost")).otherwise(
        F.col("id")
    )
    return df.repartition(4).withColumn("id", failing_expr)


def test_failed_overwrite_preserves_existing_partition(spark, warehouse):
    table = warehouse.table("t", SCHEMA)
    table.replace_days(create_local_df(spark, [(1, day(1))], SCHEMA))
    with pytest.raises(PySparkException):
        table.replace_days(
            inject_task_failure(
                create_local_df(spark, [(n, day(1)) for n in range(20)], SCHEMA)
            )
        )
    assert collect_rows(table.read()) == [(1, day(1))]


def test_read_prunes_unrequested_partitions(spark, warehouse):
    table = warehouse.table("t", SCHEMA)
    table.replace_days(
        create_local_df(spark, [(n, day(n % 3)) for n in range(30)], SCHEMA)
    )
    (file,) = table.read([day(1), day(9)]).inputFiles()
    assert f"ingest_date={day(1)}" in file


def test_write_parallelism_scales_with_partition_size(spark, warehouse, monkeypatch):
    monkeypatch.setattr(day_table, "ROWS_PER_FILE", 20)
    monkeypatch.setattr(day_table, "UNSPLIT_ROWS", 20)
    counts = {day(1): 5, day(2): 50, day(3): 400}
    rows = [
        (row_id, date) for date, n_rows in counts.items() for row_id in range(n_rows)
    ]
    table = warehouse.table("t", SCHEMA)
    table.replace_counted_days(
        create_local_df(spark, [*rows, (0, day(4))], SCHEMA).repartition(8), counts
    )
    assert_same_rows(collect_rows(table.read()), rows)
    assert [len(table.read([date]).inputFiles()) for date in counts] == [1, 3, 8]


def test_insert_missing_adds_files_only_to_partitions_with_new_rows(
    spark, warehouse, either_join
):
    table = warehouse.table("t", SCHEMA)
    initial_rows = [(1, day(1)), (None, day(1)), (1, day(2)), (1, None)]
    table.insert_missing(create_local_df(spark, initial_rows * 2, SCHEMA), ["id"])
    mtimes_before = get_file_mtimes(table.path)
    table.insert_missing(
        create_local_df(spark, [*initial_rows, (2, day(2))], SCHEMA), ["id"]
    )

    assert_same_rows(collect_rows(table.read()), [*initial_rows, (2, day(2))])
    mtimes_after = get_file_mtimes(table.path)
    assert mtimes_before.items() <= mtimes_after.items()
    assert [path.parent.name for path in mtimes_after.keys() - mtimes_before] == [
        f"ingest_date={day(2)}"
    ]


def test_insert_does_not_commit_orphaned_files_from_killed_job(spark, warehouse):
    table = warehouse.table("t", SCHEMA)
    df = create_local_df(spark, [(1, day(1))], SCHEMA)
    # Output from committed tasks is staged here until the job commits.
    df.write.partitionBy("ingest_date").parquet(
        f"{table.path}/_temporary/0/task_0_0001_m_000000"
    )
    table.insert_missing(df, ["id"])
    assert collect_rows(table.read()) == [(1, day(1))]


def test_commit_replaces_only_specified_partitions(spark, warehouse):
    table = warehouse.versioned_table("t", "id int", part=F.floor(F.col("id") / 10))
    table.commit(create_local_df(spark, [(-1,), (1,), (11,), (21,)], "id int"))
    table.commit(create_local_df(spark, [(2,)], "id int"), replacing={0, 1})
    assert collect_rows(table.read()) == [(-1,), (2,), (21,)]
    assert collect_rows(table.read({2})) == [(21,)]
    unused_names = [Path(path).name for path in table.unused_paths()]
    assert unused_names == ["000000000000.json", "part=0", "part=1"]


def test_failed_or_stale_commit_preserves_previous_version(spark, warehouse):
    table = warehouse.versioned_table("t", "id int")
    table.commit(create_local_df(spark, [(1,)], "id int"), version=5)
    with pytest.raises(PySparkException):
        table.commit(
            inject_task_failure(create_local_df(spark, zip(range(20)), "id int"))
        )
    with pytest.raises(ValueError, match="is at version 5"):
        table.commit(create_local_df(spark, [(2,)], "id int"), version=5)
    assert (table.version(), collect_rows(table.read())) == (5, [(1,)])


def test_concurrent_log_appends_preserve_all_rows_and_existing_files(spark, warehouse):
    log, now = warehouse.run_log, datetime.now(UTC)
    entries = [LogEntry("clickstream", n, n, "PASS", now, day(1)) for n in range(9)]
    log.append(entries[:1])
    mtimes_before = get_file_mtimes(log.path)
    run_concurrently(spark, *(partial(log.append, [entry]) for entry in entries[1:]))
    assert collect_rows(log.read(), "rows_in") == list(zip(range(9)))
    assert mtimes_before.items() <= get_file_mtimes(log.path).items()


def test_alerts_round_trip_through_timestamped_log_lines(warehouse):
    alerts = [Alert(day(1), "load", "two\nlines"), Alert(day(1), "next", "a | b")]
    warehouse.alert_log.append(alerts)
    lines_df = warehouse.alert_log.read()
    line_pattern = (
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d \| DAG=daily_etl, Task=load failed: two"
    )
    assert re.fullmatch(line_pattern, lines_df.orderBy("line_no").first().line_text)
    parsed_df = parse_alerts(lines_df, ["segment"])
    assert collect_rows(parsed_df, "task", "error_text") == [
        ("load", "two\nlines"),
        ("next", "a | b"),
    ]


def test_csv_export_writes_header_and_overwrites_only_rerun_day(spark, tmp_path):
    def export_clicks(*clicks):
        exports.write_daily_csv(
            parse_columns(create_raw_clicks_df(spark, *clicks), CLICKSTREAM),
            str(tmp_path),
        )

    export_clicks(
        click(1), click(2, "é ", '/a,"b"', "2024-03-01T10:00:00.5+01:00", on=2)
    )
    export_clicks(click(3, None, "/", "junk"))
    csv_contents = [
        list(csv.reader(p.read_text().splitlines()))
        for p in sorted(get_file_mtimes(tmp_path))
    ]
    assert csv_contents == [
        [CLICKSTREAM.columns, ["3", "", "/", ""]],
        [
            CLICKSTREAM.columns,
            ["2", "é ", '/a,"b"', "2024-03-01 09:00:00.500000+00:00"],
        ],
    ]


def test_write_chunks_splits_all_rows_into_standalone_fixed_size_chunks(
    spark, tmp_path
):
    rows = odd_rows.TABLES["clickstream_raw"][:1050]
    for name, file_rows in {
        "a": rows[:130],
        "b": [],
        "c": rows[130:131],
        "d": rows[131:],
    }.items():
        write_table(
            tmp_path / "table" / f"{name}.parquet", "clickstream_raw", file_rows
        )
    exports.write_chunks(
        spark.read.parquet(str(tmp_path / "table")), str(tmp_path / "out"), 100
    )
    chunks = [
        pq.read_table(tmp_path / "out" / f"chunk_no={n}").to_pylist()
        for n in range(1, 12)
    ]
    assert [len(chunk) for chunk in chunks] == [100] * 10 + [50]
    assert_same_rows([row.values() for chunk in chunks for row in chunk], rows)


def test_materialize_collects_metrics_and_writes_to_checkpoint_dir(spark):
    df = create_local_df(
        spark, [("é" * 50, ["ab"]), (None, None)], "text string, more array<string>"
    )
    materialized = materialize(df, n_texts=F.count("text"))
    assert (
        materialized.n_rows,
        materialized.n_bytes,
        materialized.metrics["n_texts"],
    ) == (2, 5 * 8 + 102, 1)
    assert Path(materialized.folder.path).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )
    materialized.discard()
    assert not Path(materialized.folder.path).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_writing_fewer_chunks_removes_stale_rows(spark, tmp_path):
    write_table(
        tmp_path / "table.parquet", "clickstream_raw", [click(n) for n in range(10)]
    )
    source_df = spark.read.parquet(str(tmp_path / "table.parquet"))
    exports.write_chunks(source_df, str(tmp_path / "out"), 2)
    chunks_df = exports.write_chunks(source_df, str(tmp_path / "out"), 6)
    assert collect_rows(chunks_df.groupBy("chunk_no").count()) == [(1, 6), (2, 4)]
