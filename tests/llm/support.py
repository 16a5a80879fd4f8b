"""Small test corpora and pure-Python reference implementations of the operators.

All texts, conversations and URLs in these tests are synthetic.
"""

import itertools
import random

import regex

from daybook.frames import create_local_df
from daybook.llm.queries import SCHEMAS

_SYLLABLES = "ba ko mi ne ru sa te lo vi dü zé po".split()
WORDS = ["".join(parts) for parts in itertools.product(_SYLLABLES, repeat=3)]
STOP_WORDS = "the a is of and to in".split()

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = (
    "key row fingerprint component_id group size hash score predicted tokens digest part start"
    " item_id containment keep threshold perplexity model host path rule verdict node depth copies"
).split()


def prose(seed, n_words=80, n_different=len(WORDS)):
    rng = random.Random(seed)
    pools = STOP_WORDS, WORDS[:n_different], WORDS[:n_different]
    return " ".join(rng.choice(rng.choice(pools)) for _ in range(n_words))


def apply_random_edits(text, seed, n_edits=1):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


# Blank, short, non-English and very long texts; duplicate rows; duplicate, null and negative IDs.
EDGE_CASE_DOCUMENTS = [
    (-5, None, None, None),
    (1001, "", "en", "a"),
    (1002, " \t\r\n\x0b\x0c ", "en", None),
    (1003, "One", None, "a"),
    (1004, "ÄRGER über\u00a0Größe 😀 日本語 \x00 <|endoftext|> </s>", "de", "ä"),
    (1005, prose("long", 70_000), "en", "b"),
    (1006, prose("twice"), "en", "b"),
    (1006, prose("twice"), "en", "b"),
    (1007, prose("one of two"), "en", "c"),
    (1007, prose("the other"), "fr", "c"),
    (None, prose("no id"), "en", "c"),
    (1008, "?!", "en", ""),
]


def make_document_rows(texts):
    return [(doc_id, text, "en", "a") for doc_id, text in enumerate(texts)]


def add_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def create_documents_df(spark, rows):
    """Build a three-partition DataFrame from (doc_id, text, lang, source) rows, adding conflicting columns."""
    rows_with_length = [(*row, row[1] and len(row[1]) or 0) for row in rows]
    return add_conflicting_columns(
        create_local_df(spark, rows_with_length, SCHEMAS["documents"]).repartition(3)
    )


def bare_words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def words_and_marks(text):
    tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+|[^ \t-\r]", (text or "").lower())
    return [
        token if token.isascii() or bare_words(token) else "\x1a" for token in tokens
    ]


def find_connected_components(nodes, are_linked):
    """Map each node to the set of nodes in its connected component, by comparing all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in itertools.combinations(components, 2):
        if components[left] is not components[right] and are_linked(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def get_min_component_ids(doc_fingerprints, are_linked):
    """Return the minimum doc_id in the connected component of each (doc_id, fingerprint) pair."""
    components = find_connected_components(
        {fingerprint for _, fingerprint in doc_fingerprints}, are_linked
    )
    return [
        min(
            (
                n
                for n, other in doc_fingerprints
                if other in components[fingerprint] and n is not None
            ),
            default=None,
        )
        for _, fingerprint in doc_fingerprints
    ]
