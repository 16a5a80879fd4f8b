"""Column expressions that format conversations as text and parse them back."""

from __future__ import annotations

import codecs
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_CODE_POINT_BYTES = 4


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `turn_start`, the role, `text_start`, the text and `turn_end`.

    Escaping prevents a role or text from injecting these delimiters, or the `reserved` tokens that
    other templates and tokenizers interpret: a backslash is inserted after the first character of
    each, and existing backslashes are doubled. Unescaping restores the original.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        for token in self.controls:
            suffixes = [token[n:] for n in range(1, len(token))]
            overlaps = any(other.startswith(tuple(suffixes)) for other in self.controls)
            if not suffixes or overlaps or "\\" in token:
                raise ValueError(
                    f"{token!r} is too short, overlaps a mark or has a backslash"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape control tokens and backslashes. Null becomes an empty string."""
        pattern = rf"(?s)\\|(?={'|'.join(map(re.escape, self.controls))})."
        return F.regexp_replace(F.coalesce(text, F.lit("")), pattern, r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def heading(self, role: Column) -> Column:
        """Build the header that precedes a turn's text."""
        return F.concat(
            F.lit(self.turn_start), self.escape(role), F.lit(self.text_start)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (role, text) turns."""

        def parse_turn(turn: Column) -> Column:
            body = F.substr(turn, F.lit(len(self.turn_start) + 1))
            role, text = (
                F.split_part(body, F.lit(self.text_start), F.lit(n)) for n in (1, 2)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.split(formatted, re.escape(self.turn_end))
        return F.transform(F.filter(turns, lambda turn: turn != ""), parse_turn)

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Extract, concatenate and unescape the text of all (start, length) spans.

        Spans are sliced from a UTF-32 copy. With UTF-8, each slice would scan from the start of the
        string, making the cost quadratic in the conversation's length.
        """

        def extract_span(encoded: Column, span: Column) -> Column:
            start, length = (
                span[name] * _CODE_POINT_BYTES for name in ("start", "length")
            )
            # The decoder strips a leading byte order mark, so prepend one to preserve the text's own.
            with_bom = F.concat(
                F.lit(codecs.BOM_UTF32_BE), encoded.substr(start + 1, length)
            )
            return F.decode(with_bom, "UTF-32")

        def concat_spans(encoded: Column) -> Column:
            return F.array_join(
                F.transform(spans, lambda span: extract_span(encoded, span)), ""
            )

        return self.unescape(
            F.transform(F.array(F.encode(formatted, "UTF-32")), concat_spans)[0]
        )
