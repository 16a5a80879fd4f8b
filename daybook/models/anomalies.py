"""Per-user anomaly scoring for valid transactions.

Each user has a profile of amounts, currencies, times of day and pre-payment browsing. Profiles are
additive, so a transaction can be excluded from the profile it is scored against (leave-one-out).
Sparse profiles are smoothed towards the global profile. Scores are surprisals, or negative log
probabilities: 7 is about one in a thousand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.analytics.sessions import clicks_before
from daybook.datasets import ACCEPTED_CURRENCIES
from daybook.functions.times import utc_hour
from daybook.operators.joins import lookup_join
from daybook.quality.validation import ValidationRules
from daybook.scratch import materialize

# Weight of the global prior in each user's profile, as a number of transactions.
_PRIOR_WEIGHT = 4.0
# Degrees of freedom of the Student's t-distribution of a user's log amounts.
_TAIL = 30.0
_MIN_VARIANCE = 0.01
_N_DAYPARTS = 6


def score_transactions(
    transactions: DataFrame,
    clicks: DataFrame,
    threshold: float = 9.0,
    currency_codes: Sequence[str] = ACCEPTED_CURRENCIES,
) -> DataFrame:
    """Score the current, USD-converted transactions that pass the validation rules.

    `anomaly_score` is the sum of the four surprisals, `main_reason` names the largest, and
    `is_anomalous` flags scores above `threshold`.
    """
    valid_df = transactions.filter(
        ~ValidationRules(currency_codes).any_breach(transactions)
    )
    click_counts = clicks_before(valid_df, clicks).select("transaction_id", "n_clicks")
    categoricals = {
        "currency": (
            F.array_position(F.lit(list(currency_codes)), F.upper("currency")) - 1,
            len(currency_codes),
        ),
        "hour": (F.floor(utc_hour(F.col("txn_time")) * _N_DAYPARTS / 24), _N_DAYPARTS),
        "browsing": (F.isnotnull("n_clicks"), 2),
    }
    count_exprs = {
        f"{name}_counts": F.array(
            *(F.count_if(F.col(f"{name}_kind") == k) for k in range(n_categories))
        )
        for name, (_, n_categories) in categoricals.items()
    }
    log_amount = F.col("log_usd")
    materialized = materialize(
        valid_df.join(click_counts, "transaction_id", "left").select(
            *transactions.columns,
            F.log("amount_in_usd").alias("log_usd"),
            *(
                category.cast("int").alias(f"{name}_kind")
                for name, (category, _) in categoricals.items()
            ),
        ),
        mean=F.nvl(F.avg(log_amount), F.lit(0.0)),
        variance=F.nvl(F.var_pop(log_amount), F.lit(0.0)),
        **count_exprs,
    )
    global_stats = materialized.metrics

    deviation = F.nvl(log_amount - global_stats["mean"], F.lit(0.0))
    profiles = materialized.rows.groupBy("user_id").agg(
        (F.count("*") - 1).alias("n_others"),
        F.sum(deviation).alias("sum"),
        F.sum(deviation * deviation).alias("sum_of_squares"),
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )
    surprisals = {"amount": _amount_surprisal(deviation, global_stats["variance"])}
    surprisals |= {
        name: _category_surprisal(name, global_stats[f"{name}_counts"])
        for name in categoricals
    }
    surprisal_cols = {reason: F.col(f"{reason}_surprise") for reason in surprisals}
    top_reason = F.greatest(
        *(
            F.struct(s.alias("s"), F.lit(r).alias("name"))
            for r, s in surprisal_cols.items()
        )
    )
    return (
        lookup_join(materialized.rows, profiles, ["user_id"])
        .select(
            "transaction_id",
            "user_id",
            "currency",
            "txn_time",
            "amount_in_usd",
            *(
                surprisal.alias(f"{reason}_surprise")
                for reason, surprisal in surprisals.items()
            ),
        )
        .withColumns(
            {
                "anomaly_score": sum(surprisal_cols.values()),
                "main_reason": top_reason["name"],
            }
        )
        .withColumn("is_anomalous", F.col("anomaly_score") > threshold)
    )


def _amount_surprisal(deviation: Column, global_variance: float) -> Column:
    """Return the surprisal of the log amount relative to the user's most likely value."""
    n_others = F.col("n_others")
    total = F.col("sum") - deviation
    sum_squares = F.col("sum_of_squares") - deviation * deviation
    mean = total / (n_others + 1)
    variance = (sum_squares - total * mean + _PRIOR_WEIGHT * global_variance) / (
        n_others + _PRIOR_WEIGHT
    )
    z_squared = F.pow(deviation - mean, 2) / F.greatest(variance, F.lit(_MIN_VARIANCE))
    return (_TAIL + 1) / 2 * F.log1p(z_squared / _TAIL)


def _category_surprisal(name: str, global_counts: Sequence[int]) -> Column:
    """Return the surprisal of the transaction's category relative to the user's most likely one."""
    category = F.col(f"{name}_kind")
    counts = F.col(f"{name}_counts")
    total = sum(global_counts) + len(global_counts)
    weights = F.array(
        *(
            counts[k]
            - (category == k).cast("int")
            + _PRIOR_WEIGHT * (global_count + 1) / total
            for k, global_count in enumerate(global_counts)
        )
    )
    return F.log(F.array_max(weights) / weights[category])
