"""Test the queries and the pipeline on the sample tables with production parameters."""

from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from daybook import crosscheck
from daybook.frames import create_local_df
from daybook.llm import queries
from daybook.llm.tokenizer import load_tokenizer
from daybook.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    get_min_component_ids,
    prose,
)
from tests.llm.test_simhash import reference_simhash, within_hamming_distance
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def labels(spark, larger_tables):
    return queries.read_table(spark, larger_tables, "labels")


@pytest.fixture(scope="module")
def leaks(larger_tables):
    with duckdb.connect() as conn:
        for name in queries.SCHEMAS:
            conn.read_parquet(f"{larger_tables}/{name}.parquet").create_view(name)
        return conn.sql(crosscheck.get_query_sql(queries.benchmark_leaks)).fetchall()


def test_leaks_match_reference_sql(spark, larger_tables, leaks):
    assert leaks
    assert_same_rows(collect_rows(queries.benchmark_leaks(spark, larger_tables)), leaks)


def test_predicts_held_out_toxicity_labels(spark, larger_tables, labels):
    held_out_df = queries.toxicity_scores(spark, larger_tables).filter("held_out")
    confusion_matrix = Counter(
        collect_rows(held_out_df.join(labels, "doc_id"), "toxic", "predicted")
    )
    assert confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]


def test_each_stage_processes_previous_stage_output(spark, larger_tables, leaks):
    stage_dfs = [queries.read_table(spark, larger_tables, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], larger_tables)).rows)
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, deduplicated, decontaminated, mixed = (
        Counter(collect_rows(df)) for df in stage_dfs[:-1]
    )

    assert non_toxic < raw and len(non_toxic) > 0.8 * len(raw)
    component_ids = get_min_component_ids(
        [(row[0], reference_simhash(row[1])) for row in non_toxic],
        within_hamming_distance(3),
    )
    assert deduplicated == Counter(row for row in non_toxic if row[0] in component_ids)
    assert decontaminated == Counter(
        row for row in deduplicated if row[0] not in {leak[0] for leak in leaks}
    )
    copies = dict(
        collect_rows(queries.plan_source_mix(stage_dfs[3]).ledger(), "doc_id", "copies")
    )
    assert mixed == Counter({row: copies[row[0]] for row in decontaminated})
    assert {0, 1, 2} <= set(copies.values())

    tokenizer = load_tokenizer()
    sequences = collect_rows(stage_dfs[-1], "sequence", "token_ids", "n_tokens")
    token_stream = np.hstack(
        [np.frombuffer(ids, tokenizer.dtype, n) for _, ids, n in sequences]
    )
    tokenized_docs = np.split(
        token_stream, np.flatnonzero(token_stream == tokenizer.end_id) + 1
    )[:-1]
    decoded_texts = Counter(
        tokenizer.decode(ids[:-1].tolist()) for ids in tokenized_docs
    )
    assert decoded_texts == Counter(row[1] for row in mixed.elements())


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, rows):
    # Append a synthetic invalid UTF-8 byte to one document.
    corrupted_text = F.expr("if(doc_id = 1003, text || string(X'FF'), text)")
    create_documents_df(spark, rows).withColumn("text", corrupted_text).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows_by_table = {
        "labels": [(None, None, None)],
        "benchmark": [(None, None), (1, prose("twice"))],
    }
    for name, table_rows in rows_by_table.items():
        table_df = create_local_df(
            spark, table_rows if rows else [], queries.SCHEMAS[name]
        )
        table_df.write.parquet(f"{tmp_path}/{name}.parquet")
    sequences = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), f"{tmp_path}/shards"
    ).collect()
    written_ids = {doc_id for sequence in sequences for doc_id in sequence.doc_ids}
    assert written_ids == ({None, 1003, 1004, 1005, 1007, 1008} if rows else set())
    assert (tmp_path / "shards" / "manifest.json").exists()
