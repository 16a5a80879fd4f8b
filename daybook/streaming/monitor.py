"""Running counts of rule violations, with an alert as soon as an ingest date fails validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.datasets import INGEST_DATE
from daybook.frames import collect_distinct_dates, union_all
from daybook.operators.cleaning import parse_columns
from daybook.plans.loads import VALIDATION
from daybook.quality import validation
from daybook.quality.validation import COUNT_NAMES, ValidationRules
from daybook.rates.book import ExchangeRates
from daybook.sinks.logs import Alert
from daybook.sinks.warehouse import Warehouse
from daybook.streaming.arrivals import StreamingJob

TASK = "monitor_transactions"

_COUNT_COLUMNS = ("n_rows", *COUNT_NAMES.values())


class ValidationMonitor(StreamingJob):
    """Counts rows and violations, including duplicates, using the exchange rates known on arrival.

    The table version is the last processed batch ID, which makes replays idempotent.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        rates: ExchangeRates,
        rules: ValidationRules = ValidationRules(),
    ):
        super().__init__(warehouse, TASK, warehouse.transactions)
        self._rates = rates
        self._rules = rules
        counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        self._table = warehouse.versioned_table(
            f"{self.folder}/counts", f"{INGEST_DATE} date, {counts_ddl}, verdict string"
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the counts and alert on failed dates that are not already in the alert log."""
        if self._table.version() < batch_id:
            self._table.commit(self._with_batch(batch_df), version=batch_id)
        alert_log = self.warehouse.alert_log
        reported_df = alert_log.read().filter(
            F.col("line_text").contains(f"Task={TASK} ")
        )
        failed_df = self.read().filter(F.col("verdict") == validation.FAILED)
        unreported_df = failed_df.select(INGEST_DATE).subtract(
            reported_df.select("run_date")
        )
        alert_log.append(
            [
                Alert(day, TASK, VALIDATION)
                for day in collect_distinct_dates(unreported_df, INGEST_DATE)
            ]
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _with_batch(self, batch_df: DataFrame) -> DataFrame:
        converted_df = self._rates.latest().convert(
            parse_columns(batch_df, *self.inputs)
        )
        violations = self._rules.breaches(converted_df)
        violation_flags = (
            violations[rule].cast("bigint").alias(name)
            for rule, name in COUNT_NAMES.items()
        )
        return (
            union_all(
                [
                    converted_df.select(
                        INGEST_DATE, F.lit(1).alias("n_rows"), *violation_flags
                    ),
                    self.read(),
                ]
            )
            .groupBy(INGEST_DATE)
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
            .withColumn(
                "verdict", validation.verdict(F.greatest(*COUNT_NAMES.values()) > 0)
            )
        )
