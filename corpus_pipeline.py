"""Build shuffled token shards for training from raw documents.

The pipeline filters toxic documents, removes near-duplicates and drops documents that contain a
benchmark item. It then resamples the sources by weight, and tokenizes and shuffles the result.

    spark-submit corpus_pipeline.py TABLES OUTPUT [VOCABULARY]

`TABLES` must contain `documents.parquet`, `labels.parquet` and `benchmark.parquet`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from daybook.llm import decontamination, queries, simhash, toxicity
from daybook.scratch import materialize
from daybook.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on `labels`. Blank documents are kept."""
    return toxicity.drop_toxic(docs, queries.train_toxicity(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 3). All blank documents form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from `benchmark`. Blank documents are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, preserving their IDs. Null counts as its own source."""
    return queries.plan_source_mix(docs).apply(docs)


def write_token_shards(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    output: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write token shards and return one row per sequence. A blank document becomes an end token."""
    return queries.write_and_read_shards(docs, output, vocabulary)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_shards", write_token_shards),
]


def run_pipeline(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Run the stages on `documents`, materializing each intermediate result as Parquet.

    Shards are written to `output`, or by default to a temporary directory that lasts as long as
    the application. Extra columns pass through unchanged, and empty input yields no sequences.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous = None
    *transforms, (_, write_shards) = STAGES
    for _, stage in transforms:
        materialized = materialize(stage(spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = materialized.rows, materialized
    return write_shards(spark, docs, sf_dir, output, vocabulary)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the shards")
    parser.add_argument("vocabulary", nargs="?", help="a tokenizer's file")
    args = parser.parse_args()
    run_pipeline(build_session(), args.tables, args.output, args.vocabulary)


if __name__ == "__main__":
    main()
