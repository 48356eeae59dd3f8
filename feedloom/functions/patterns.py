"""Regular expressions that match literal text."""

import os
import re
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

NEVER_MATCH_PATTERN = "(?!)"


def build_trie_pattern(terms: Iterable[str]) -> str:
    """Build a regex that matches any of the terms literally, preferring the longest match.

    Common prefixes are factored into a trie (``data(?:base|set)?``), so the cost of a match
    attempt scales roughly with term length rather than the number of terms.
    """
    sorted_terms = sorted(set(terms))
    if not sorted_terms:
        return NEVER_MATCH_PATTERN
    prefix = os.path.commonprefix(sorted_terms)
    suffixes = [term[len(prefix) :] for term in sorted_terms if term != prefix]
    if not suffixes:
        return re.escape(prefix)
    branches = "|".join(
        build_trie_pattern(group)
        for _, group in groupby(suffixes, key=lambda suffix: suffix[0])
    )
    return (
        f"{re.escape(prefix)}(?:{branches}){'?' if sorted_terms[0] == prefix else ''}"
    )


def escape_regex(text: Column) -> Column:
    """Escape a string column so that it matches literally when used as a regex."""
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
