"""Document toxicity scoring with a recurrent network trained on labeled examples."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.frames import union_all
from daybook.llm.documents import select_id_and_text, to_valid_utf8
from daybook.llm.window_classifier import ClassifierConfig, WindowClassifier
from daybook.llm.workers import make_text_udf
from daybook.operators.joins import lookup_join
from daybook.scratch import materialize

THRESHOLD = 0.7


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    max_bytes: int = 12 * 2**20,
    config: ClassifierConfig = ClassifierConfig(),
) -> WindowClassifier:
    """Fit the classifier on `docs` (doc_id, text) that have `labels` (doc_id, toxic: 0 or 1).

    Training runs on the driver, on a hash-based sample of distinct, untruncated texts.
    `max_examples` and `max_bytes` limit the sample, and each class gets half of each budget.

    Null ids, invalid labels and texts larger than the per-class byte budget are excluded. A text
    with conflicting labels is treated as toxic. If either class has no examples, the classifier
    scores everything 0.
    """
    toxic = F.col("toxic").cast("int")
    doc_labels = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
    texts = select_id_and_text(docs).withColumn("digest", F.xxhash64("text"))
    sizes = texts.select("doc_id", "digest", F.octet_length("text").alias("size"))
    candidates = materialize(
        lookup_join(sizes, doc_labels, ["doc_id"], "inner")
        .filter(F.col("size").between(1, max_bytes // 2))
        .groupBy("digest")
        .agg(*(F.max(name).alias(name) for name in ("doc_id", "size", "toxic")))
    ).rows
    stratified = union_all(
        candidates.filter(F.col("toxic") == label)
        .orderBy("digest")
        .limit(max_examples // 2)
        for label in (0, 1)
    )
    running_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("digest"))
    selected = stratified.withColumn("so_far", running_bytes).filter(
        F.col("so_far") <= max_bytes // 2
    )
    examples = texts.join(F.broadcast(selected), ["doc_id", "digest"])
    sample = (
        examples.select("digest", "text", "toxic")
        .distinct()
        .toArrow()
        .sort_by("digest")
    )
    is_toxic = sample["toxic"].to_numpy()
    return WindowClassifier.fit(sample["text"].combine_chunks(), is_toxic, config)


def score(
    docs: DataFrame, model: WindowClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return (doc_id, score, predicted) for every row, without a shuffle.

    Each row is scored independently on its full text. Scores range from 0 to 1, and null or blank
    texts score 0. `predicted` is 1 if the score is at least `threshold`.
    """
    scored = docs.select(
        "doc_id",
        _make_scoring_udf(docs.sparkSession, model)(to_valid_utf8()).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: WindowClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return docs.filter(
        _make_scoring_udf(docs.sparkSession, model)(to_valid_utf8()) < threshold
    )


def _make_scoring_udf(
    spark: SparkSession, model: WindowClassifier
) -> Callable[[Column], Column]:
    broadcast_model = spark.sparkContext.broadcast(model)
    return make_text_udf(
        spark, lambda texts: broadcast_model.value.scores(texts), "double"
    )
