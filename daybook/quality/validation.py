"""Validation rules and violation reports for transaction deliveries.

All functions take cleaned transactions with an `ingest_date`, and treat each date as one delivery.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from daybook.datasets import ACCEPTED_CURRENCIES, INGEST_DATE
from daybook.frames import create_local_df
from daybook.functions.names import is_working
from daybook.operators.cleaning import source_has_column
from daybook.operators.joins import broadcast_join_daily
from daybook.quality.tallies import format_finding, collect_delivery_metrics
from daybook.sinks.day_table import DatePartitionedTable

log = logging.getLogger(__name__)

KEY_FIELDS = ("transaction_id", "amount", "currency")

NULL_VALUES = "null_values"
NON_POSITIVE_AMOUNT = "non_positive_amount"
INVALID_CURRENCY = "invalid_currency"
RULE_NAMES = (NULL_VALUES, NON_POSITIVE_AMOUNT, INVALID_CURRENCY)
COUNT_NAMES = {
    NULL_VALUES: "n_null_values",
    NON_POSITIVE_AMOUNT: "n_non_positive",
    INVALID_CURRENCY: "n_invalid_currency",
}
UNACCEPTED_CURRENCY = "unaccepted_currency"

PASSED, FAILED = "passed", "failed"

_NULL_COUNT_PREFIX = "nulls_in_"
_REPORT_SCHEMA = f"{INGEST_DATE} date, rule_name string, n_rows bigint, n_checked bigint, verdict string"


def is_currency_code(currency: Column) -> Column:
    """Return true for exactly three ASCII letters, and false otherwise, including for null."""
    return F.coalesce(currency.rlike(r"\A[A-Za-z]{3}\z"), F.lit(False))


@dataclass(frozen=True)
class ValidationRules:
    """Rules enforcing non-null `required` fields, positive amounts and `accepted` currencies.

    With `accepted=None`, any three-letter code is valid. With `required=None`, every field in the
    delivery is required, including extra source columns and the converted amount. A field listed
    explicitly is required even if the source omitted its column.
    """

    accepted: Sequence[str] | None = ACCEPTED_CURRENCIES
    required: Sequence[str] | None = None

    def required_in(self, df: DataFrame) -> list[str]:
        if self.required is None:
            return [
                name
                for name in df.columns
                if name != INGEST_DATE and not is_working(name)
            ]
        return [name for name in self.required if name in df.columns]

    def breaches(self, df: DataFrame) -> dict[str, Column]:
        """Return a violation predicate per rule. Rules on columns the source omitted are skipped."""
        false_lit = F.lit(False)
        has_null = reduce(operator.or_, self._nulls(df).values(), false_lit)
        non_positive = F.coalesce(F.col("amount") <= 0, false_lit)
        if self.accepted is None:
            valid_currency = is_currency_code(F.col("currency"))
        else:
            valid_currency = F.coalesce(
                F.upper("currency").isin(*map(str.upper, self.accepted)), false_lit
            )

        def check_if_present(name: str, violation: Column) -> Column:
            return (
                source_has_column(df, name) & violation
                if name in df.columns
                else false_lit
            )

        return {
            NULL_VALUES: has_null,
            NON_POSITIVE_AMOUNT: check_if_present("amount", non_positive),
            INVALID_CURRENCY: check_if_present("currency", ~valid_currency),
        }

    def any_breach(self, df: DataFrame) -> Column:
        return reduce(operator.or_, self.breaches(df).values())

    def counts(self, df: DataFrame) -> dict[str, Column]:
        """Return the violation and null count aggregates that `issues` expects in its metrics."""
        null_checks = {
            f"{_NULL_COUNT_PREFIX}{name}": is_null
            for name, is_null in self._nulls(df).items()
        }
        return {
            name: F.count_if(condition)
            for name, condition in (self.breaches(df) | null_checks).items()
        }

    def offenders(self, df: DataFrame) -> dict[str, Column]:
        """Return expressions for the invalid values that `issues` expects in its metrics."""
        currency = F.col("currency") if "currency" in df.columns else F.lit("")
        return {
            UNACCEPTED_CURRENCY: F.when(self.breaches(df)[INVALID_CURRENCY], currency)
        }

    def _nulls(self, df: DataFrame) -> dict[str, Column]:
        explicitly_required = self.required is not None
        return {
            name: F.isnull(name) & (source_has_column(df, name) | explicitly_required)
            for name in self.required_in(df)
        }


# For sources that may leave optional fields empty and use any currency.
LENIENT_RULES = ValidationRules(accepted=None, required=KEY_FIELDS)


def issues(metrics: Row) -> list[str]:
    """Return a message for each rule a delivery violates, or an empty list if it passes."""
    nonzero_metrics = [name for name, value in metrics.asDict().items() if value]
    null_fields = [
        name.removeprefix(_NULL_COUNT_PREFIX)
        for name in nonzero_metrics
        if name.startswith(_NULL_COUNT_PREFIX)
    ]
    currency_detail = (
        f" but {format_finding(metrics[UNACCEPTED_CURRENCY])}"
        if metrics[UNACCEPTED_CURRENCY].n
        else ""
    )
    messages = {
        NULL_VALUES: f"nulls in {', '.join(null_fields)}",
        NON_POSITIVE_AMOUNT: "a zero or negative amount",
        INVALID_CURRENCY: f"no accepted currency{currency_detail}",
    }
    return [
        f"{metrics[rule]} row(s) with {message}"
        for rule, message in messages.items()
        if metrics[rule]
    ]


def verdict(has_violation: Column) -> Column:
    return F.when(has_violation, FAILED).otherwise(PASSED)


def validate_deliveries(
    transactions: DataFrame, rules: ValidationRules = ValidationRules()
) -> DataFrame:
    """Return (ingest_date, validation_status). The input does not need to be deduplicated."""
    status = verdict(F.bool_or(rules.any_breach(transactions)))
    return transactions.groupBy(INGEST_DATE).agg(status.alias("validation_status"))


def build_validation_report(
    transactions: DataFrame,
    findings_table: DatePartitionedTable,
    rules: ValidationRules = ValidationRules(),
) -> DataFrame:
    """Return the violation count per delivery and rule, with the delivery's validation status.

    Logs a warning for each failed delivery and writes all invalid currencies to `findings_table`.
    """
    counts = {"n_checked": F.count("*"), **rules.counts(transactions)}
    report_rows = []
    for day, metrics in collect_delivery_metrics(
        transactions, counts, rules.offenders(transactions), findings_table
    ).items():
        if errors := issues(metrics):
            log.warning(
                "transactions of %s fail: %s; see %s",
                day,
                "; ".join(errors),
                findings_table.path,
            )
        status = FAILED if errors else PASSED
        report_rows += [
            (day, rule, metrics[rule], metrics["n_checked"], status)
            for rule in RULE_NAMES
        ]
    return create_local_df(transactions.sparkSession, report_rows, _REPORT_SCHEMA)


def with_validation_status(
    transactions: DataFrame, rules: ValidationRules = ValidationRules()
) -> DataFrame:
    """Add the delivery-level `validation_status` to every row."""
    return broadcast_join_daily(
        transactions, validate_deliveries(transactions, rules), INGEST_DATE
    )


def with_failure_reasons(
    transactions: DataFrame, rules: ValidationRules = ValidationRules()
) -> DataFrame:
    """Add `reasons`, a comma-separated list of violated rules; null for valid rows."""
    violated_rules = [
        F.when(violation, rule)
        for rule, violation in rules.breaches(transactions).items()
    ]
    return transactions.withColumn(
        "reasons", F.nullif(F.concat_ws(",", *violated_rules), F.lit(""))
    )


def count_required_nulls(
    transactions: DataFrame, rules: ValidationRules = ValidationRules()
) -> DataFrame:
    """Count nulls per delivery and required field, omitting fields with no nulls."""
    fields = rules.required_in(transactions)
    return (
        transactions.groupBy(INGEST_DATE)
        .agg(*(F.count_if(F.isnull(name)).alias(name) for name in fields))
        .unpivot(INGEST_DATE, fields, "column_name", "n_null")
        .filter(F.col("n_null") > 0)
    )


def find_non_positive_rows(transactions: DataFrame) -> DataFrame:
    """Return rows with a zero or negative amount, with the count of such rows per delivery."""
    non_positive = transactions.filter(F.col("amount") <= 0)
    counts = non_positive.groupBy(INGEST_DATE).agg(F.count("*").alias("n_in_delivery"))
    return broadcast_join_daily(non_positive, counts, INGEST_DATE)


def find_invalid_currencies(
    transactions: DataFrame, rules: ValidationRules = ValidationRules()
) -> DataFrame:
    """Count rows per delivery and invalid currency, preserving the original spelling."""
    return (
        transactions.filter(rules.breaches(transactions)[INVALID_CURRENCY])
        .groupBy(INGEST_DATE, "currency")
        .agg(F.count("*").alias("n_rows"))
    )


def find_rows_with_nulls(
    transactions: DataFrame, fields: Sequence[str] = KEY_FIELDS
) -> DataFrame:
    """Return rows with a null in any of `fields`, listing the affected ones in `null_fields`."""
    null_fields = F.concat_ws(",", *(F.when(F.isnull(name), name) for name in fields))
    has_null = ValidationRules(required=fields).breaches(transactions)[NULL_VALUES]
    return transactions.filter(has_null).withColumn("null_fields", null_fields)


def find_malformed_currency_rows(transactions: DataFrame) -> DataFrame:
    """Return rows whose currency is not a three-letter code, regardless of the accepted list."""
    return transactions.filter(~is_currency_code(F.col("currency")))
