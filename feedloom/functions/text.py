"""Text cleaning and tokenization functions.

The patterns use possessive quantifiers and start only at word boundaries, so matching time stays
linear in the text length. ``(?U)`` makes ``\\s`` match all Unicode whitespace.
"""

import re
import string
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    btrim,
    coalesce,
    concat,
    element_at,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    struct,
    when,
    zip_with,
)

from feedloom.functions.arrays import let

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

NO_TAGS = "no tags"

# Java matches an explicit character list with a single lookup, which is faster than ranges.
LOWERCASE_WORD_PATTERN = f"[{string.ascii_lowercase}]+"
_UNPUNCTUATED_WORD_PATTERN = (
    "[^ \t\n" + re.escape(string.punctuation.replace("'", "")) + "]+"
)

# A period after one of these words, or after a single letter, does not end a sentence.
ABBREVIATIONS = (
    "Mr",
    "Mrs",
    "Ms",
    "Dr",
    "Prof",
    "St",
    "Jr",
    "Sr",
    "Co",
    "Inc",
    "Ltd",
    "No",
    "vs",
    "etc",
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def delete(text: Column, *substrings: str) -> Column:
    """Remove all occurrences of each substring, in the order given."""
    return reduce(lambda acc, substring: replace(acc, lit(substring)), substrings, text)


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Return all matches of a regular expression, from left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def find_overlapping_matches(
    text: Column, pattern: str, first_chars: str = ""
) -> Column:
    """Return all matches, including overlaps, as structs of ``start`` (0-based code point offset) and ``word``.

    If ``first_chars`` lists every character a match can start with, the pattern is tried only at those characters.
    """
    first_char_lookahead = f"(?=[{re.escape(first_chars)}])" if first_chars else ""

    def append_offset(offsets: Column, segment: Column) -> Column:
        return array_append(offsets, element_at(offsets, -1) + length(segment))

    def attach_offsets(words: Column) -> Column:
        # Split the text before each match. Spark's split would recompile the pattern for every row.
        segments = find_all(
            concat(lit(" "), text),
            f"(?s:.+?){first_char_lookahead}(?={pattern})|(?s:.+)",
        )
        offsets = F.slice(aggregate(segments, lit([-1]), append_offset), 2, size(words))
        matches = zip_with(
            offsets,
            words,
            lambda start, word: struct(start.alias("start"), word.alias("word")),
        )
        return when(size(words) > 0, matches).otherwise(array())

    return let(
        find_all(text, f"{first_char_lookahead}(?=({pattern}))(?s:.?)", 1),
        attach_offsets,
    )


def split_at_spaces(text: Column, also_at: str) -> Column:
    """Split on spaces and on each character in ``also_at``, dropping empty tokens.

    Java splits on a single character several times faster than on a regular expression.
    """
    normalized = reduce(
        lambda acc, separator: replace(acc, lit(separator), lit(" ")), also_at, text
    )
    return array_remove(split(normalized, " "), "")


def first_non_empty(*texts: Column) -> Column:
    """Return the first value that is neither null nor empty, or an empty string if there is none."""
    return coalesce(*[nullif(text, lit("")) for text in texts], lit(""))


def content_hash(text: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of the text, for use as a compact content key."""
    return sha2(text, 256)


def hashtags(text: Column) -> Column:
    """Extract space- or newline-delimited tokens that contain ``#``, preserving case and punctuation."""
    tags = F.filter(
        split_at_spaces(delete(text, "\r"), also_at="\n"),
        lambda token: token.contains("#"),
    )
    return when(text.contains("#"), tags).otherwise(array())


def verbatim_words(text: Column) -> Column:
    """Split on spaces and line breaks without normalizing the tokens."""
    return split_at_spaces(text, also_at="\r\n")


def lowercase_words(text: Column) -> Column:
    """Lowercase the text and split on ASCII whitespace, preserving punctuation."""
    return split_at_spaces(lower(text), also_at="\t\n\x0b\x0c\r")


def letter_words(text: Column) -> Column:
    """Lowercase the text and extract runs of the letters a to z."""
    return find_all(lower(text), LOWERCASE_WORD_PATTERN)


def unpunctuated_words(text: Column) -> Column:
    """Lowercase the text and split on spaces, tabs, line feeds and ASCII punctuation other than ``'``."""
    return find_all(lower(text), _UNPUNCTUATED_WORD_PATTERN)


def normalized_words(text: Column) -> Column:
    """Extract lowercased words, keeping only Unicode letters: ``Don't!`` becomes ``dont``."""
    return find_all(regexp_replace(lower(text), r"(?U)[^\p{L}\s]++", ""), r"\p{L}++")


def display_words(text: Column) -> Column:
    """Extract lowercased words of two or more Unicode letters, allowing internal apostrophes."""
    return find_all(lower(text), r"\p{L}(?:'*+\p{L}+)++")


def prose_words(text: Column) -> Column:
    """Tokenize a tweet, dropping URLs, mentions and numbers and trimming tokens to ASCII letters and digits.

    Some clients prefix mentions with the invisible character U+2066.
    """
    without_urls = regexp_replace(text, r"(?U)https?://\S*+", "")
    word_start = r"(?U)(?<!\S)(?!\u2066?@)(?=[^\sA-Za-z]*+[A-Za-z])"
    return find_all(without_urls, word_start + r"[^\sA-Za-z0-9]*+(\S*[A-Za-z0-9])", 1)


def strip_url_noise(text: Column, max_length: int | None = None) -> Column:
    """Remove URL-like substrings and ``&amp``.

    If ``max_length`` is set, the text is truncated first, for NLP tools that limit input length.
    """
    if max_length is not None:
        text = F.substring(text, 1, max_length)
    return delete(regexp_replace(text, r"(?U)(?<![a-z])[a-z]*+[:.]\S++", ""), "&amp")


def sentences(text: Column) -> Column:
    """Split into sentences at line breaks, and after terminal punctuation unless a lowercase word follows.

    Initials and common abbreviations do not end a sentence. Null input returns an empty array.
    """
    abbreviation = rf"(?<![\p{{L}}\p{{N}}])(?:\p{{L}}|{'|'.join(ABBREVIATIONS)})\."
    sentence_end = rf"""["'”’)\]»]?(?<!{abbreviation})(?=\s++(?!\p{{Ll}}))"""
    one_per_line = regexp_replace(
        coalesce(text, lit("")),
        f"(?U)[.!?…。！？](?:(?<=[。！？])|{sentence_end})",
        "$0\n",
    )
    return find_all(one_per_line, r"(?U)\S(?:\V*\S)?")
