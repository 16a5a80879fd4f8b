import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.feistel import Permutation
from daybook.llm.tokenizer import load_tokenizer
from daybook.llm.training_order import iterate_sequences, read_sequences, write_shards
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    make_document_rows,
    prose,
)

ROWS = [
    *make_document_rows(map(prose, range(40))),
    *EDGE_CASE_DOCUMENTS,
    *[(77, "again", "en", "a")] * 6,
]
SHARD_OPTIONS = {"sequence_length": 256, "sequences_per_shard": 200}


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def written(spark, tokenizer, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("shards") / "odd [name] 100%"
    return shard_dir, write_shards(
        create_documents_df(spark, ROWS), str(shard_dir), tokenizer, **SHARD_OPTIONS
    )


def read_shard_bytes(shard_dir):
    return [file.read_bytes() for file in sorted(shard_dir.glob("shard-*.bin"))]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 5, 16, 17, 1000, 4097])
def test_permutation_is_one_to_one_and_reversible(size):
    permutation = Permutation(size, "key")
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert (np.sort(slots) == indices).all()
    assert (permutation.backward(slots) == indices).all()


def test_permutation_is_uncorrelated_with_input_and_across_keys():
    indices = np.arange(10_000)
    slots_a, slots_b = (Permutation(10**15, key).forward(indices) for key in "ab")
    assert np.abs(np.corrcoef([indices, slots_a, slots_b]) - np.eye(3)).max() < 0.05


@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.text("zst!'9 \n\t\r.é日😀\u00a0\u2003\x1c", max_size=20), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    encoded = tokenizer.encode(pa.array(texts)).to_pylist()
    token_ids = [np.frombuffer(buffer, tokenizer.dtype).tolist() for buffer in encoded]
    assert token_ids == [tokenizer._model.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_custom_tokenizers_treat_special_tokens_as_text(name):
    custom_tokenizer = load_tokenizer(str(Path(os.environ["TOKENIZER_DIR"], name)))
    text = "Größe </s> <|endoftext|> 😀"
    token_ids = np.frombuffer(
        custom_tokenizer.encode(pa.array([text]))[0].as_py(), custom_tokenizer.dtype
    ).tolist()
    assert (
        custom_tokenizer.decode(token_ids) == text
        and custom_tokenizer.end_id not in token_ids
    )


def test_shards_decode_to_original_documents(written, tokenizer):
    shard_dir, layout = written
    sequences_by_slot = np.stack(list(iterate_sequences(shard_dir.as_uri())))
    slots = Permutation(layout.n_sequences, layout.key).forward(
        np.arange(layout.n_sequences)
    )
    token_stream = sequences_by_slot[slots].ravel()
    assert (token_stream[layout.n_tokens :] == layout.end_id).all()
    end_offsets = np.flatnonzero(token_stream[: layout.n_tokens] == layout.end_id)
    texts = [
        tokenizer.decode(ids[:-1].tolist())
        for ids in np.split(token_stream, end_offsets + 1)[:-1]
    ]
    assert Counter(texts) == Counter(row[1] or "" for row in ROWS)
    duplicate_indices = [i for i, text in enumerate(texts) if text == "again"]
    assert duplicate_indices[-1] - duplicate_indices[0] > len(duplicate_indices)
    *full_shard_sizes, last_shard_size = map(len, read_shard_bytes(shard_dir))
    assert (
        set(full_shard_sizes) == {200 * layout.stride}
        and last_shard_size % layout.stride == 0
    )


def test_iteration_resumes_from_any_slot_and_matches_index(spark, written):
    shard_dir, layout = written
    rows = sorted(read_sequences(spark, str(shard_dir)).collect())
    assert [row.slot for row in rows] == list(range(layout.n_sequences))
    assert {doc_id for row in rows for doc_id in row.doc_ids} == {
        row[0] for row in ROWS
    }
    for start_slot in (199, 200, 317, layout.n_sequences):
        resumed = zip(
            iterate_sequences(shard_dir.as_uri(), start_slot),
            rows[start_slot:],
            strict=True,
        )
        assert all(ids.tobytes() == row.token_ids for ids, row in resumed)


def test_rerun_after_interruption_writes_identical_shards(
    spark, written, tokenizer, tmp_path
):
    (tmp_path / "shard-000001.bin").write_bytes(b"left by a stopped run")
    reordered_df = create_documents_df(spark, ROWS[::-1]).repartition(5)
    write_shards(reordered_df, str(tmp_path), tokenizer, **SHARD_OPTIONS)
    assert read_shard_bytes(tmp_path) == read_shard_bytes(written[0])
    with pytest.raises(FileExistsError):
        write_shards(reordered_df, str(tmp_path), tokenizer)

    # Deliberately corrupt the first shard.
    (tmp_path / "shard-000000.bin").write_bytes(read_shard_bytes(tmp_path)[1])
    with pytest.raises(Exception, match="damaged"):
        read_sequences(spark, str(tmp_path)).collect()


def test_empty_input_writes_manifest_without_shards(spark, tokenizer, tmp_path):
    assert (
        write_shards(create_documents_df(spark, []), str(tmp_path), tokenizer).n_shards
        == 0
    )
    assert read_sequences(spark, str(tmp_path)).count() == 0
    assert list(iterate_sequences(str(tmp_path))) == []
