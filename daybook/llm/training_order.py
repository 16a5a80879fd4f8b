"""Read and write token shards in training order.

Documents are concatenated into one token stream, which is split into fixed-length sequences. A
keyed permutation assigns each sequence a slot, and each range of slots is stored as one shard of
raw little-endian token ids. A trainer reads the shards sequentially and can resume from any slot
with a single seek.

    <folder>/shard-000000.bin ...  sequences in slot order, at a fixed stride
    <folder>/index-<random>/       Parquet index of each sequence's checksum and documents
    <folder>/manifest.json         shard layout; written last as the commit marker
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.filesystem import FileSystem, escape_glob
from daybook.llm.arrays import enumerate_runs, flatten_bytes
from daybook.llm.documents import select_id_and_text
from daybook.llm.feistel import Permutation
from daybook.llm.tokenizer import Tokenizer
from daybook.llm.workers import MAX_BATCH_BYTES, Batches, map_batches, map_text_batches
from daybook.operators.joins import lookup_join
from daybook.operators.ordered import with_exclusive_prefix_sum
from daybook.scratch import materialize

_MANIFEST = "manifest.json"
_FRAGMENTS_SCHEMA = (
    "slot long, sequence long, position long, doc_id long, packed binary"
)
_INDEX_SCHEMA = (
    "slot long, shard long, byte_offset long, sequence long, n_tokens long, crc32 long,"
    " doc_ids array<long>, doc_starts array<long>"
)
_ARROW_INDEX_SCHEMA = pa.schema(
    (name, pa.int64() if sql_type == "long" else pa.list_(pa.int64()))
    for name, sql_type in map(str.split, _INDEX_SCHEMA.split(","))
)


@dataclass(frozen=True)
class ShardLayout:
    """Manifest contents: the metadata needed to locate any slot."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: str
    vocabulary_sha256: str
    index: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    sequence_length: int = 2048,
    sequences_per_shard: int = 16_384,
    key: str = "0",
) -> ShardLayout:
    """Tokenize `docs` and write shards to `folder`, which must also be accessible to PyArrow.

    Shard contents depend on the rows and parameters, but not on the partitioning. Each shard is
    renamed into place once complete, so failed tasks and runs are safe to retry.
    A folder that already has a manifest is never overwritten.

    Every row is written, followed by the end token, and duplicate rows are placed independently.
    A null or empty text produces only the end token, and ids may be null. The final partial
    sequence is padded with end tokens. Empty input produces a manifest and no shards.
    """
    if min(sequence_length, sequences_per_shard) < 1:
        raise ValueError("sequences and shards can't be empty")
    spark = docs.sparkSession
    fs = FileSystem(spark, folder)
    if fs.exists(f"{folder}/{_MANIFEST}"):
        raise FileExistsError(f"{folder} already holds a complete set of shards")

    encode = partial(_tokenize_batch, tokenizer=spark.sparkContext.broadcast(tokenizer))
    encoded = map_text_batches(
        select_id_and_text(docs), encode, "doc_id long, tokens binary"
    ).select(
        "*",
        F.expr(f"length(tokens) DIV {tokenizer.dtype.itemsize} AS n_tokens"),
        F.xxhash64(F.lit(key), "doc_id", "tokens").alias("digest"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("row"),
    )
    staged = materialize(encoded, compression="zstd", n_tokens=F.sum("n_tokens"))
    layout = ShardLayout(
        n_tokens=staged.metrics["n_tokens"] or 0,
        sequence_length=sequence_length,
        sequences_per_shard=sequences_per_shard,
        dtype=tokenizer.dtype.str,
        end_id=tokenizer.end_id,
        key=key,
        vocabulary_sha256=hashlib.sha256(tokenizer.content).hexdigest(),
        index=f"index-{uuid.uuid4().hex}",
    )

    with_offsets = lookup_join(
        staged.rows.select("row", "doc_id", "tokens"),
        _compute_start_offsets(staged.rows),
        ["row"],
    )
    shard_id = F.expr(f"int(slot DIV {sequences_per_shard})")
    codec = _Codec.tuned_to(staged.rows, tokenizer)
    fragments = (
        map_batches(
            with_offsets,
            partial(_split_into_fragments, layout=layout, codec=codec),
            _FRAGMENTS_SCHEMA,
        )
        .repartitionById(max(layout.n_shards, 1), shard_id)
        .sortWithinPartitions("slot", "position")
    )
    write = partial(_write, uri=fs.qualified(folder), layout=layout, codec=codec)
    map_batches(fragments, write, _INDEX_SCHEMA).write.parquet(
        f"{folder}/{layout.index}"
    )
    staged.discard()
    tmp_path = f"{folder}/.{layout.index}.json"
    fs.create_text(tmp_path, json.dumps(asdict(layout), indent=2))
    fs.rename(tmp_path, f"{folder}/{_MANIFEST}")
    return layout


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per slot, with the index columns and checksum-verified `token_ids` bytes.

    `sequence` is the position in the unshuffled stream, and `n_tokens` excludes padding.
    `doc_ids` lists the source documents, and `doc_starts` their start offsets in the sequence.
    """
    fs = FileSystem(spark, folder)
    layout = ShardLayout(**json.loads(fs.read_text(f"{folder}/{_MANIFEST}")))
    index = spark.read.schema(_INDEX_SCHEMA).parquet(
        escape_glob(f"{folder}/{layout.index}")
    )
    by_shard = index.repartitionById(
        max(layout.n_shards, 1), F.col("shard").cast("int")
    )
    read = partial(_read, uri=fs.qualified(folder), layout=layout)
    return map_batches(by_shard, read, f"{_INDEX_SCHEMA}, token_ids binary")


def iterate_sequences(uri: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield training sequences starting at `first_slot`. Does not require a Spark session."""
    fs, folder = pyarrow.fs.FileSystem.from_uri(uri)
    with fs.open_input_stream(f"{folder}/{_MANIFEST}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    first_shard, n_skipped = divmod(
        min(first_slot, layout.n_sequences), layout.sequences_per_shard
    )
    for shard in range(first_shard, layout.n_shards):
        with fs.open_input_file(_shard_path(folder, shard)) as file:
            file.seek(n_skipped * layout.stride if shard == first_shard else 0)
            while record := file.read(layout.stride):
                yield np.frombuffer(record, layout.dtype)


@dataclass(frozen=True)
class _Codec:
    """Compresses fragments to reduce shuffle size.

    Token ids are mapped to frequency ranks, which compress much better. Any ranking is lossless,
    so a small sample of documents is enough to build one.
    """

    by_rank: np.ndarray
    ranks: np.ndarray

    @staticmethod
    def tuned_to(encoded: DataFrame, tokenizer: Tokenizer) -> _Codec:
        sample = encoded.select(F.substring("tokens", 1, 2048)).take(1000)
        ids = np.frombuffer(b"".join(tokens for (tokens,) in sample), tokenizer.dtype)
        by_rank = np.argsort(
            -np.bincount(ids, minlength=tokenizer.n_ids), kind="stable"
        )
        return _Codec(by_rank.astype(ids.dtype), np.argsort(by_rank).astype(ids.dtype))

    def pack(self, tokens: bytes, splits: np.ndarray) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        parts = (
            np.frombuffer(tokens[a:b], self.ranks.dtype)
            for a, b in pairwise(splits.tolist())
        )
        return pa.array([compress(self.ranks.take(ids)) for ids in parts], pa.binary())

    def unpack(self, fragments: pa.Array) -> pa.Array:
        decompress = zstandard.ZstdDecompressor().decompress
        parts = (
            np.frombuffer(decompress(buf), self.ranks.dtype)
            for buf in fragments.to_pylist()
        )
        return pa.array(
            [self.by_rank.take(ranks).tobytes() for ranks in parts], pa.binary()
        )


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.bin"


def _tokenize_batch(batch: pa.RecordBatch, tokenizer: Broadcast[Tokenizer]) -> Batches:
    end_token = np.array(tokenizer.value.end_id, tokenizer.value.dtype).tobytes()
    tokens = pc.binary_join_element_wise(
        tokenizer.value.encode(batch["text"]), end_token, b""
    )
    yield pa.record_batch({"doc_id": batch["doc_id"], "tokens": tokens})


def _compute_start_offsets(encoded: DataFrame) -> DataFrame:
    """Return (row, start): each document's offset in the hash-ordered token stream.

    Duplicate rows are salted with an occurrence number so that they don't end up adjacent in one
    sequence. They are numbered within each materialized partition, so only a row's per-partition
    counts are shuffled to a single task.
    """
    digest_window = Window.partitionBy("digest")
    n_preceding = F.sum("count").over(digest_window.orderBy("part")) - F.col("count")
    partition_counts = (
        encoded.groupBy("digest", "part").count().withColumn("before", n_preceding)
    )
    row_num = F.row_number().over(
        Window.partitionBy("digest", "part").orderBy("doc_id")
    )
    salted = encoded.join(partition_counts, ["digest", "part"]).select(
        "row",
        "digest",
        "n_tokens",
        F.xxhash64("digest", F.col("before") + row_num).alias("turn"),
    )
    offsets = with_exclusive_prefix_sum(
        salted, ["turn", "digest", "row"], F.col("n_tokens"), "start"
    )
    return offsets.select("row", "start")


def _split_into_fragments(
    batches: Batches, layout: ShardLayout, codec: _Codec
) -> Batches:
    """Split documents at sequence boundaries and assign each fragment its sequence's slot."""
    seq_len = layout.sequence_length
    permutation = Permutation(layout.n_sequences, layout.key)
    for batch in batches:
        data, offsets = flatten_bytes(batch["tokens"])
        starts = batch["start"].to_numpy()
        last_positions = starts + np.diff(offsets) // layout.id_bytes - 1
        doc_idx, fragment_idx = enumerate_runs(
            last_positions // seq_len - starts // seq_len + 1
        )
        sequences = starts[doc_idx] // seq_len + fragment_idx
        fragment_starts = np.maximum(sequences * seq_len, starts[doc_idx])
        splits = np.r_[
            offsets[doc_idx] + (fragment_starts - starts[doc_idx]) * layout.id_bytes,
            len(data),
        ]
        yield pa.record_batch(
            {
                "slot": permutation.forward(sequences),
                "sequence": sequences,
                "position": fragment_starts % seq_len,
                "doc_id": batch["doc_id"].take(doc_idx),
                "packed": codec.pack(data, splits),
            }
        )


def _limit_batch_size(batches: Batches, layout: ShardLayout) -> Batches:
    max_rows = max(MAX_BATCH_BYTES // layout.stride, 1)
    return (
        batch[i : i + max_rows]
        for batch in batches
        for i in range(0, len(batch), max_rows)
    )


def _write(batches: Batches, uri: str, layout: ShardLayout, codec: _Codec) -> Batches:
    fs, folder = pyarrow.fs.FileSystem.from_uri(uri)
    fragments = (
        row
        for batch in _limit_batch_size(batches, layout)
        for row in batch.append_column(
            "tokens", codec.unpack(batch["packed"])
        ).to_pylist()
    )
    for shard, group in groupby(
        fragments, lambda row: row["slot"] // layout.sequences_per_shard
    ):
        fs.create_dir(folder)
        tmp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
        entries = []
        with fs.open_output_stream(tmp_path, buffer_size=MAX_BATCH_BYTES) as file:
            for record, entry in _records(group, layout):
                entries.append({**entry, "shard": shard, "byte_offset": file.tell()})
                file.write(record)
        fs.move(tmp_path, _shard_path(folder, shard))
        yield pa.RecordBatch.from_pylist(entries, _ARROW_INDEX_SCHEMA)


def _records(
    fragments: Iterable[dict], layout: ShardLayout
) -> Iterator[tuple[bytes, dict]]:
    """Yield the padded bytes and the index entry for each sequence."""
    padding = np.full(layout.sequence_length, layout.end_id, layout.dtype).tobytes()
    for slot, group in groupby(fragments, itemgetter("slot")):
        parts = list(group)
        tokens = b"".join(part["tokens"] for part in parts)
        record = tokens + padding[len(tokens) :]
        entry = {
            "slot": slot,
            "sequence": parts[0]["sequence"],
            "n_tokens": len(tokens) // layout.id_bytes,
            "crc32": zlib.crc32(record),
            "doc_ids": [part["doc_id"] for part in parts],
            "doc_starts": [part["position"] for part in parts],
        }
        yield record, entry


def _read(batches: Batches, uri: str, layout: ShardLayout) -> Batches:
    fs, folder = pyarrow.fs.FileSystem.from_uri(uri)
    for batch in _limit_batch_size(batches, layout):
        entries = batch.drop_columns(["doc_ids", "doc_starts"]).to_pylist()
        records = []
        for shard, group in groupby(entries, itemgetter("shard")):
            with fs.open_input_file(_shard_path(folder, shard)) as file:
                for entry in group:
                    records.append(file.read_at(layout.stride, entry["byte_offset"]))
                    if zlib.crc32(records[-1]) != entry["crc32"]:
                        raise OSError(f"slot {entry['slot']} in {uri} is damaged")
        yield batch.append_column("token_ids", pa.array(records, pa.binary()))
