"""Queries that run the operators with production parameters on a folder of corpus tables.

The folder must contain `<name>.parquet` for each table in `SCHEMAS` that a query reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.filesystem import escape_glob
from daybook.llm import (
    cross_entropy,
    decontamination,
    kneser_ney,
    mixing,
    simhash,
    spot_signatures,
    toxicity,
    training_order,
    url_filter,
)
from daybook.llm.documents import filter_by_ids
from daybook.llm.tokenizer import load_tokenizer
from daybook.llm.url_filter import ALLOW, BLOCK, Rule
from daybook.llm.window_classifier import WindowClassifier
from daybook.scratch import create_scratch_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
# Mixing weights, assigned cyclically to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{str(folder).rstrip('/')}/{name}.parquet"))


def is_held_out() -> Column:
    """Return a predicate for the third of ids whose toxicity labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_toxicity(docs: DataFrame, folder: str) -> WindowClassifier:
    """Train a toxicity classifier on `docs`, excluding held-out labels."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return toxicity.train(docs, labels.filter(~is_held_out()))


def read_trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents labelled as high quality."""
    high_quality = read_table(spark, folder, "labels").filter("quality = 1")
    return filter_by_ids(
        read_table(spark, folder, "documents").select("doc_id", "text"), high_quality
    )


def plan_source_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a `SOURCE_WEIGHTS` mix with the corpus's word count and up to 3 epochs per source."""
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def write_and_read_shards(
    docs: DataFrame, output: str | None, vocabulary: str | None
) -> DataFrame:
    """Write shards to `output` or an application-scoped scratch folder, and read them back."""
    folder = output or create_scratch_folder(docs.sparkSession).path
    training_order.write_shards(docs, folder, load_tokenizer(vocabulary))
    return training_order.read_sequences(docs.sparkSession, folder)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"))


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by cross-entropy difference between trusted and full-corpus models."""
    docs = read_table(spark, folder, "documents")
    return cross_entropy.cross_entropy_difference(
        docs, read_trusted_documents(spark, folder)
    )


def spot_signature_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose spot signature similarity is at least 0.8."""
    return spot_signatures.near_duplicate_groups(read_table(spark, folder, "documents"))


def perplexity_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the highest-perplexity documents per language, using a model of trusted documents."""
    model = kneser_ney.train(read_trusted_documents(spark, folder))
    return kneser_ney.classify(read_table(spark, folder, "documents"), model)


def token_shards(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled sequences of token ids, and read them back."""
    return write_and_read_shards(
        read_table(spark, folder, "documents"), output, vocabulary
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a fixed-weight source mix."""
    return plan_source_mix(read_table(spark, folder, "documents")).ledger()


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, and flag those held out from training."""
    docs = read_table(spark, folder, "documents")
    scored = toxicity.score(docs, train_toxicity(docs, folder))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to similarity to rule-matched URLs."""
    return url_filter.classify_pages(read_table(spark, folder, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List contaminated documents, paired with each benchmark item they contain."""
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, items)
