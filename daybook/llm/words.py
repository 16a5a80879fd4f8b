"""Vectorized lowercase tokenization that avoids creating a Python object per token."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from daybook.llm.arrays import lengths_to_offsets, unflatten_bytes, flatten_bytes

_BLANK, _MARK, _LETTER = range(3)
# Non-ASCII punctuation, symbols and whitespace are replaced with the ASCII substitute character.
_FOREIGN_MARK = r"[^\x00-\x7F\pL\pM\pN]"
_SUBSTITUTE = "\x1a"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens for a batch of texts.

    The tokens of text i are `spellings[codes[bounds[i]:bounds[i + 1]]]`. Null texts have no tokens.
    """

    spellings: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct token."""
        hashes = map(xxh3_64_intdigest, self.spellings.to_numpy(zero_copy_only=False))
        return np.fromiter(hashes, np.uint64, len(self.spellings))


def bare_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into alphanumeric tokens, dropping punctuation and symbols."""
    return _tokenize(
        pc.replace_substring_regex(texts, _FOREIGN_MARK, _SUBSTITUTE), marks=_BLANK
    )


def words_and_marks(texts: pa.Array) -> TokenizedTexts:
    """Split texts into alphanumeric tokens, plus one token per punctuation mark or symbol."""
    return _tokenize(
        pc.replace_substring_regex(texts, _FOREIGN_MARK, _SUBSTITUTE), marks=_MARK
    )


def spaced_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    return _tokenize(texts, marks=_LETTER)


def _tokenize(texts: pa.Array, marks: int) -> TokenizedTexts:
    def classify_byte(byte: bytes) -> int:
        if byte.isspace():
            return _BLANK
        return _LETTER if byte.isalnum() or not byte.isascii() else marks

    class_table = bytes(classify_byte(bytes([value])) for value in range(256))
    delimiters = bytes(value for value in range(256) if class_table[value] == _BLANK)
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    data, text_offsets = flatten_bytes(
        pc.binary_join_element_wise("", lowercased, "", " ")
    )

    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    in_token = byte_classes != _BLANK
    is_letter = byte_classes == _LETTER
    is_boundary = ~(is_letter[:-1] & is_letter[1:])
    starts = np.flatnonzero(is_boundary & in_token[1:])
    stops = np.flatnonzero(is_boundary & in_token[:-1])
    tokens = unflatten_bytes(
        data.translate(None, delimiters), lengths_to_offsets(stops - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        tokens.dictionary,
        tokens.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )
