"""A common interface for pretrained tokenizers. Special tokens in the input are treated as text."""

from __future__ import annotations

import base64
import os
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from daybook.llm.arrays import unflatten_bytes, flatten_bytes

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# GPT-2's pre-tokenization regex, applied before BPE merges, and its end-of-text token.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_END_OF_TEXT = "<|endoftext|>"
# Never occurs inside a word, because texts are split between a letter and a punctuation mark.
_WORD_SEPARATOR = "z!"


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a `.tiktoken`, `.json` or `.model` file, by default from the TOKENIZER_DIR directory."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "name a vocabulary file, or set TOKENIZER_DIR to a folder that holds them"
        )
    vocab_file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    backends = {
        ".tiktoken": _TiktokenTokenizer,
        ".json": _HuggingFaceTokenizer,
        ".model": _SentencePieceTokenizer,
    }
    if vocab_file.suffix not in backends:
        raise ValueError(f"{vocab_file} is none of {', '.join(backends)}")
    return backends[vocab_file.suffix](vocab_file.read_bytes())


class Tokenizer(ABC):
    """Base tokenizer. Pickled as its vocabulary file's bytes, so executors don't need the file."""

    n_ids: int
    end_id: int

    def __init__(self, content: bytes):
        self.content = content

    def __reduce__(self) -> tuple:
        return type(self), (self.content,)

    @cached_property
    def dtype(self) -> np.dtype:
        return np.dtype("<u2" if self.n_ids <= 2**16 else "<u4")

    @abstractmethod
    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as the bytes of a `dtype` array. Texts must not be null."""

    @abstractmethod
    def decode(self, ids: Sequence[int]) -> str:
        """Decode non-special token ids to text."""

    def _packed(self, encoded: Iterable[Sequence[int]]) -> pa.Array:
        return pa.array(
            [np.array(ids, self.dtype).tobytes() for ids in encoded], pa.binary()
        )


class _TiktokenTokenizer(Tokenizer):
    def __init__(self, content: bytes):
        super().__init__(content)
        entries = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.end_id = max(ranks.values()) + 1
        self.n_ids = self.end_id + 1
        self._model = tiktoken.Encoding(
            "ranks",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_WORD_SEPARATOR: self.end_id},
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Split the texts at pre-tokenization boundaries and encode each distinct word once."""
        data, offsets = flatten_bytes(texts)
        is_split = _find_safe_split_points(np.frombuffer(data, np.uint8))
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        words = unflatten_bytes(data, splits).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return unflatten_bytes(ids, word_offsets[splits.searchsorted(offsets)]).cast(
            pa.binary()
        )

    def decode(self, ids: Sequence[int]) -> str:
        return self._model.decode(ids)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode all words in a single call, using a special token as the delimiter."""
        delimited = pc.binary_join_element_wise(
            words.cast("string"), _WORD_SEPARATOR, ""
        )
        ids = self._model.encode_to_numpy(
            flatten_bytes(delimited)[0].decode(), allowed_special="all"
        )
        ends = np.flatnonzero(ids == self.end_id)
        offsets = np.r_[0, ends - np.arange(len(ends))] * self.dtype.itemsize
        return unflatten_bytes(
            np.delete(ids, ends).astype(self.dtype).tobytes(), offsets
        )


class _HuggingFaceTokenizer(Tokenizer):
    def __init__(self, content: bytes):
        super().__init__(content)
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.encode_special_tokens = True
        self._model.no_truncation()
        self._model.no_padding()
        vocab_size = self._model.get_vocab_size()
        self.end_id = self._model.get_vocab().get(_END_OF_TEXT, vocab_size)
        self.n_ids = max(vocab_size, self.end_id + 1)

    def encode(self, texts: pa.Array) -> pa.Array:
        encode = partial(self._model.encode, add_special_tokens=False)
        return self._packed(encode(text).ids for text in texts.to_pylist())

    def decode(self, ids: Sequence[int]) -> str:
        return self._model.decode(ids)


class _SentencePieceTokenizer(Tokenizer):
    def __init__(self, content: bytes):
        super().__init__(content)
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        vocab_size = self._model.vocab_size()
        eos_id = self._model.eos_id()
        self.end_id = eos_id if eos_id >= 0 else vocab_size
        self.n_ids = max(vocab_size, self.end_id + 1)

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._packed(map(self._model.encode, texts.to_pylist()))

    def decode(self, ids: Sequence[int]) -> str:
        return self._model.decode(ids)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that ASCII alone identifies as split pattern boundaries."""
    visible = (data > 0x20) & (data < 0x7F)
    space = data == ord(" ")
    newline = data == ord("\n")
    letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        visible[:-1] & (space | newline)[1:] | letter[:-1] & (visible & ~letter)[1:]
    )
    is_split[:-2] |= space[:-1] & visible[1:]
    is_split[2:-1] |= visible[:-2] & newline[1:-1] & visible[2:]
    return is_split
