"""Helpers for building small synthetic test corpora."""

import random
import re

from pyspark.sql.functions import lit

from tests.helpers import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Zwei Wörter ÄB 😀\x0bdrei\x1cvier\x00",
    "\n\nend.\n",
    "same text",
    "same text",
]

# Column names the operators use internally or return, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "group",
    "block",
    "rank",
    "amount",
    "before",
    "node",
    "Score",
    "size",
    "kept",
    "spans",
    "a.b",
]


def corpus(spark, texts):
    """Create a DataFrame of ``doc_id`` and ``text``, with IDs starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return create_df(spark, "doc_id bigint, text string", rows).coalesce(2)


def with_conflicting_columns(df):
    """Add columns that may collide with an operator's columns, each containing its own name as a literal."""
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def generate_prose(seed, n_words, vocab_size=3000):
    """Generate random alphabetic words, with a period after roughly one in ten."""
    rng = random.Random(seed)
    word_ids = [str(rng.randrange(vocab_size)) for _ in range(n_words)]
    words = [
        word_id.translate(str.maketrans("0123456789", "aenrstiölm"))
        for word_id in word_ids
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def split_words(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
