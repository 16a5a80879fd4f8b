"""Completion and load audit reports built from the run log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.datasets import DATASETS, INGEST_DATE
from daybook.frames import build_date_spine, union_all
from daybook.functions.times import utc_date
from daybook.sinks.logs import FAIL, PASS, SUCCESS
from daybook.sinks.warehouse import Warehouse


def summarize_daily_completion(run_log: DataFrame) -> DataFrame:
    """Return each dataset's final status and whether both passed, per day in the log's date range.

    The latest attempt takes precedence; ties within the same second resolve to a failure. Entries
    are grouped by `run_date`, falling back to the UTC date of `logged_at`.
    """
    run_date = utc_date(F.col("logged_at"))
    if "run_date" in run_log.columns:
        run_date = F.coalesce("run_date", run_date)
    entries = run_log.filter(F.isnotnull("logged_at")).withColumn("run_date", run_date)
    failed = ~F.col("validation_status").isin(PASS, SUCCESS)
    attempt = F.struct(F.unix_seconds("logged_at"), failed.alias("failed"))

    def get_final_status(dataset: str) -> Column:
        latest = F.max(F.when(F.col("dataset") == dataset, attempt))
        return (
            F.when(latest.isNull(), "MISSING")
            .when(latest["failed"], FAIL)
            .otherwise(PASS)
        )

    statuses = {f"{dataset}_status": get_final_status(dataset) for dataset in DATASETS}
    return (
        entries.unionByName(
            build_date_spine(entries, "run_date"), allowMissingColumns=True
        )
        .groupBy("run_date")
        .agg(*(expr.alias(name) for name, expr in statuses.items()))
        .withColumn("completed", F.least(*(F.col(name) == PASS for name in statuses)))
    )


def audit_loads(warehouse: Warehouse) -> DataFrame:
    """Compare the latest published load's logged row counts to stored rows, per dataset and day.

    `log_rows` counts the loads that published the partition. It is 0 for a partition left by an
    interrupted load.
    """
    logged_counts = (
        warehouse.run_log.read()
        .filter((F.col("validation_status") != FAIL) & F.isnotnull("run_date"))
        .groupBy("dataset", F.col("run_date").alias(INGEST_DATE))
        .agg(
            *(
                F.max_by(name, "logged_at").alias(name)
                for name in ("rows_in", "rows_out")
            ),
            F.count("*").alias("log_rows"),
        )
    )
    stored_counts = union_all(
        warehouse.loaded(dataset)
        .read()
        .groupBy(F.lit(name).alias("dataset"), INGEST_DATE)
        .agg(F.count("*").alias("rows_stored"))
        for name, dataset in DATASETS.items()
    )
    return (
        logged_counts.join(stored_counts, ["dataset", INGEST_DATE], "full")
        .fillna({"rows_stored": 0, "log_rows": 0})
        .select(
            "dataset", INGEST_DATE, "rows_in", "rows_out", "rows_stored", "log_rows"
        )
    )
