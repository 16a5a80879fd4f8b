"""K-means segmentation of users by the site sections they visit."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.frames import run_concurrently
from daybook.functions.urls import page_of
from daybook.scratch import materialize

# A single k-means run can converge to a poor local optimum, so keep the best of several seeds.
_SEEDS = (1, 2, 3, 4)


def compute_usage_shares(clicks: DataFrame) -> DataFrame:
    """Compute the share of each user's distinct clicks in each site section."""
    page = F.col("page")
    sections = {
        "search": page == "/search",
        "category": page.startswith("/category/"),
        "product": page.startswith("/product/"),
        "order": page.isin("/cart", "/checkout", "/thanks"),
        "service": (page == "/account") | page.startswith("/help/"),
    }
    return (
        clicks.dropna(subset=["user_id", "page_url"])
        .withColumn("page", page_of(F.col("page_url")))
        .groupBy("user_id")
        .agg(
            *(
                F.avg(condition.cast("double")).alias(f"{name}_share")
                for name, condition in sections.items()
            )
        )
    )


def segment_users(clicks: DataFrame, n_segments: int = 4) -> DataFrame:
    """Return each user's usage shares and zero-based `segment`."""
    users = materialize(compute_usage_shares(clicks)).rows
    share_cols = users.drop("user_id").columns
    features = array_to_vector(F.array(*share_cols)).alias("features")
    # Low-activity users often have identical shares, so cluster duplicates as one weighted point.
    points = materialize(users.groupBy(*share_cols).count())
    if points.n_rows < 2:
        return users.withColumn("segment", F.lit(0))
    kmeans = KMeans(
        k=min(n_segments, points.n_rows),
        initMode="random",
        weightCol="count",
        predictionCol="segment",
        tol=0.005,
    )
    train_df = points.rows.select(features, "count")
    fit_tasks = (partial(kmeans.fit, train_df, {kmeans.seed: seed}) for seed in _SEEDS)
    best_model = min(
        run_concurrently(clicks.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(users.select("*", features)).drop("features")
