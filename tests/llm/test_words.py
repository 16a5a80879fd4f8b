from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import words
from tests.llm import support

TEXTS = st.lists(
    st.none() | st.text("aB9 \t\n.,'-éÜß日😀\u00a0\x00", max_size=12), max_size=6
)
REFERENCE_IMPLEMENTATIONS = {
    words.bare_words: support.bare_words,
    words.words_and_marks: support.words_and_marks,
    words.spaced_words: lambda text: [
        w.decode() for w in (text or "").lower().encode().split()
    ],
}


@pytest.mark.parametrize("split", REFERENCE_IMPLEMENTATIONS)
@settings(deadline=None, database=None)
@given(texts=TEXTS)
def test_tokenization_matches_reference_implementation(split, texts):
    tokenized = split(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = [
        word.decode() for word in tokenized.spellings.take(tokenized.codes).to_pylist()
    ]
    tokens_per_text = [tokens[start:stop] for start, stop in pairwise(tokenized.bounds)]
    assert tokens_per_text == list(map(REFERENCE_IMPLEMENTATIONS[split], texts))
