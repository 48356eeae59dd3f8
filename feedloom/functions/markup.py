"""Expressions for stripping HTML, decoding entities and converting URLs to links."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    get,
    lit,
    regexp_replace,
    replace,
    transform,
    when,
)

from feedloom.functions.arrays import let
from feedloom.functions.text import delete, find_all, strip

# The ampersand comes last, so that "&amp;lt;" is decoded only once.
HTML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}

_URL_PATTERN = r"https?://[\p{L}\p{N}_:#@%/;$()~?+\-=\\.&]*+"


def strip_tags(html: Column) -> Column:
    """Remove HTML tags, from each ``<`` to the next ``>``. Unterminated tags are preserved."""
    # The second alternative consumes an unterminated tail in one match to avoid rescanning it for every "<".
    return regexp_replace(html, r"<[^>]*+>|(<[^>]*+)", "$1")


def strip_comments(html: Column) -> Column:
    """Remove HTML comments. Unterminated comments are preserved."""
    return regexp_replace(html, r"(?s)<!--.*?-->|(<!--.*+)", "$1")


def decode_entities(text: Column) -> Column:
    """Decode the five entities that HTML escaping produces."""
    return reduce(
        lambda acc, entity: replace(acc, lit(entity), lit(HTML_ENTITIES[entity])),
        HTML_ENTITIES,
        text,
    )


def remove_tabs_and_newlines(text: Column) -> Column:
    """Remove tabs and line breaks without replacing them with spaces."""
    return delete(text, "\t", "\r", "\n")


def plain_text(html: Column) -> Column:
    """Convert an HTML fragment to a single trimmed line of text without decoding entities."""
    return strip(remove_tabs_and_newlines(strip_tags(html)))


def linkify(text: Column) -> Column:
    """Wrap each http(s) URL in an anchor tag, unless it is already an anchor's href or link text."""

    def wrap_urls(segment: Column, skip_prefix: str) -> Column:
        pattern = rf"(?is)\G((?:{skip_prefix}{_URL_PATTERN}|(?!https?://).)*+)({_URL_PATTERN})"
        return regexp_replace(
            segment, pattern, '$1<a href="$2" target="_blank" >$2</a>'
        )

    def linkify_segments(segments: Column) -> Column:
        def linkify_segment(segment: Column, index: Column) -> Column:
            in_anchor = get(segments, index - 1).rlike("(?i)<a href")
            return when(in_anchor, wrap_urls(segment, '(?:^|<a href=")')).otherwise(
                wrap_urls(segment, '<a href="')
            )

        return array_join(transform(segments, linkify_segment), "")

    # Split after every ">": a segment starts with link text if the previous segment opens an anchor.
    linkified_html = let(find_all(text, "[^>]*+>?"), linkify_segments)
    linkified_text = regexp_replace(
        text, f"(?i){_URL_PATTERN}", '<a href="$0" target="_blank" >$0</a>'
    )
    return when(text.contains("<"), linkified_html).otherwise(linkified_text)
