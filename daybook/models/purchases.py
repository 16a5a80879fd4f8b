"""Session purchase prediction using logistic regression on first-click features."""

from __future__ import annotations

import json
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.times import utc_date
from daybook.functions.urls import campaign_of, is_order_confirmation, section_of
from daybook.operators.joins import lookup_join
from daybook.scratch import materialize

# A user's own purchase rate outweighs the global rate once the user has this many sessions.
_PRIOR_SESSIONS = 6.0
_CATEGORICAL_COLUMNS = ["section", "campaign"]
_HASH_BUCKETS_PER_VALUE = 32


def build_session_features(clicks: DataFrame) -> DataFrame:
    """Return each session's first-click day, user, section and campaign, and its purchase label."""
    first_click = F.col("first")
    return (
        clicks.dropna(subset=["session_id", "click_time", "page_url"])
        .groupBy("session_id")
        .agg(
            F.min(F.struct("click_time", "page_url", "user_id")).alias("first"),
            F.bool_or(is_order_confirmation(F.col("page_url"))).alias("purchased"),
        )
        .select(
            "session_id",
            utc_date(first_click["click_time"]).alias("day"),
            first_click["user_id"].alias("user_id"),
            F.lower(section_of(first_click["page_url"])).alias("section"),
            F.coalesce(F.lower(campaign_of(first_click["page_url"])), F.lit("")).alias(
                "campaign"
            ),
            "purchased",
        )
    )


def predict_purchases(clicks: DataFrame, cutoff: date) -> DataFrame:
    """Train on sessions that start before `cutoff` and score the rest."""
    is_train = F.col("day") < cutoff
    purchased = F.col("purchased")
    materialized = materialize(
        build_session_features(clicks),
        n_past=F.count_if(is_train),
        n_orders=F.count_if(is_train & purchased),
    )
    n_train = materialized.metrics["n_past"]
    n_orders = materialized.metrics["n_orders"]
    base_rate = (n_orders + 1) / (n_train + 2)
    if n_orders in (0, n_train):
        baseline = F.lit(base_rate).alias("probability")
        return materialized.rows.filter(~is_train).select(
            "session_id", purchased, baseline
        )

    sessions = _with_user_log_odds(materialized.rows, cutoff, base_rate)
    # Collapse sessions with identical features and label into one weighted training row.
    train_df = (
        sessions.filter(is_train)
        .groupBy(*_CATEGORICAL_COLUMNS, "habit", purchased)
        .count()
    )
    hasher, probability = _fit_model(materialize(train_df).rows)
    scoring_df = hasher.transform(sessions.filter(~is_train))
    return scoring_df.select("session_id", purchased, probability.alias("probability"))


def _fit_model(train_df: DataFrame) -> tuple[FeatureHasher, Column]:
    """Fit the model and return the feature hasher and a probability expression over `features`.

    Each section and campaign is a sparse feature, hashed into enough buckets to keep collisions rare.
    """
    n_values = sum(
        train_df.agg(*map(F.approx_count_distinct, _CATEGORICAL_COLUMNS)).first()
    )
    hasher = FeatureHasher(
        inputCols=["habit", *_CATEGORICAL_COLUMNS],
        outputCol="features",
        numFeatures=_HASH_BUCKETS_PER_VALUE * (n_values + _HASH_BUCKETS_PER_VALUE),
    )
    examples = hasher.transform(train_df).withColumn(
        "label", F.col("purchased").cast("double")
    )
    model = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=30, tol=1e-4
    ).fit(examples)
    weights = F.from_json(
        F.lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    sparse_vector = F.unwrap_udt("features")
    terms = F.zip_with(
        sparse_vector["indices"],
        sparse_vector["values"],
        lambda i, value: weights[i] * value,
    )
    log_odds = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    return hasher, 1 / (1 + F.exp(-log_odds))


def _with_user_log_odds(
    sessions: DataFrame, cutoff: date, base_rate: float
) -> DataFrame:
    """Add the log odds of a purchase in the user's other sessions before `cutoff`."""
    is_train = F.col("day") < cutoff
    purchased = F.col("purchased")
    user_stats = (
        sessions.filter(is_train & F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(F.count("*").alias("n_sessions"), F.count_if(purchased).alias("n_orders"))
    )
    n_sessions = F.coalesce(F.col("n_sessions") - is_train.cast("int"), F.lit(0))
    n_orders = F.coalesce(
        F.col("n_orders") - (is_train & purchased).cast("int"), F.lit(0)
    )
    rate = (n_orders + _PRIOR_SESSIONS * base_rate) / (n_sessions + _PRIOR_SESSIONS)
    log_odds = F.round(F.log(rate / (1 - rate)), 1).alias("habit")
    return lookup_join(sessions, user_stats, ["user_id"]).select(
        *sessions.columns, log_odds
    )
