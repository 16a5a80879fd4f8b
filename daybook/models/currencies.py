"""Currency imputation using naive Bayes on a transaction's user and amount bucket."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.datasets import ACCEPTED_CURRENCIES, INGEST_DATE
from daybook.operators.joins import lookup_join
from daybook.quality.validation import is_currency_code
from daybook.scratch import materialize


def suggest_currencies(
    transactions: DataFrame,
    cutoff: date,
    currency_codes: Sequence[str] = ACCEPTED_CURRENCIES,
) -> DataFrame:
    """Predict one of `currency_codes` for current transactions with a missing or malformed currency.

    The model trains on transactions with one of these codes ingested before `cutoff`. Later ones
    also get a prediction, alongside their `known_currency`, so that accuracy can be measured.
    """
    currency = F.upper("currency")
    known_currency = F.col("known_currency")
    is_train = known_currency.isNotNull() & (F.col(INGEST_DATE) < cutoff)
    counts = F.array(
        *(F.count_if(is_train & (known_currency == code)) for code in currency_codes)
    )
    materialized = materialize(
        transactions.filter(
            currency.isin(*currency_codes) | ~is_currency_code(F.col("currency"))
        ).select(
            "transaction_id",
            "user_id",
            INGEST_DATE,
            _amount_bucket(F.col("amount")).alias("look"),
            F.when(currency.isin(*currency_codes), currency).alias("known_currency"),
        ),
        counts=counts,
    )
    smoothed_counts = [count + 1 for count in materialized.metrics["counts"]]
    priors = [count / sum(smoothed_counts) for count in smoothed_counts]

    scoring_df = materialized.rows.filter(~is_train)
    for feature in ("user_id", "look"):
        feature_counts = (
            materialized.rows.filter(is_train)
            .groupBy(feature)
            .agg(counts.alias(f"by_{feature}"))
        )
        scoring_df = lookup_join(scoring_df, feature_counts, [feature])

    def score_currency(index: int, prior: float) -> Column:
        """Return P(code | user) * P(code | bucket) / P(code), up to a factor common to all codes."""
        user_count, bucket_count = (
            F.coalesce(F.col(name)[index], F.lit(0)) + prior
            for name in ("by_user_id", "by_look")
        )
        return (user_count * bucket_count / prior).alias("score")

    candidates = [
        F.struct(score_currency(i, priors[i]), F.lit(c).alias("code"))
        for i, c in enumerate(currency_codes)
    ]
    prediction = F.array_max(F.array(*candidates))["code"]
    return scoring_df.select(
        "transaction_id", known_currency, prediction.alias("predicted_currency")
    )


def _amount_bucket(amount: Column) -> Column:
    """Bucket an amount by magnitude (two bins per doubling) and by whether it is a whole number."""
    magnitude = F.floor(2 * F.log2(F.abs(amount)))
    return 2 * magnitude + (amount == F.rint(amount)).cast("int")
