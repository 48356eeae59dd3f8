"""Brute-force reference implementations of the library's regular expressions and Spark jobs."""

import random
import re
import string
from xml.etree import ElementTree

import numpy as np

_WORD_CHARACTERS = frozenset(string.ascii_letters + string.digits)
_URL_SYMBOLS = "_:#@%/;$()~?+-=\\.&"


def random_texts(fragments, count=400, max_fragments=12):
    """Generate reproducible random strings from the given fragments."""
    rng = random.Random(7)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def linkify(text):
    """Wrap bare URLs in anchor tags, scanning one character at a time."""
    html, start = "", 0
    while start < len(text):
        if not text[start : start + 8].lower().startswith(("http://", "https://")):
            html, start = html + text[start], start + 1
            continue
        stop = start
        while stop < len(text) and (text[stop].isalnum() or text[stop] in _URL_SYMBOLS):
            stop += 1
        url = text[start:stop]
        prefix = text[:start].lower()
        is_link_text = (
            prefix.endswith(">") and "<a href" in prefix[:-1].rpartition(">")[2]
        )
        html += (
            url
            if is_link_text or prefix.endswith('<a href="')
            else f'<a href="{url}" target="_blank" >{url}</a>'
        )
        start = stop
    return html


def mentions(text, terms):
    """Return (start, stop) for every term occurrence that is not adjacent to an ASCII letter or digit."""
    return [
        (start, start + len(term))
        for term in set(terms)
        if term and term in text
        for start in range(len(text))
        if text.startswith(term, start)
        and not _WORD_CHARACTERS & {text[:start][-1:], text[start + len(term) :][:1]}
    ]


def find_last_mention(text, terms):
    """Return the mention that ends last, preferring the longest on ties, or None if nothing matches."""
    start, stop = max(
        mentions(text, terms), key=lambda span: (span[1], -span[0]), default=(0, 0)
    )
    return text[start:stop] or None


def mask(text, terms):
    """Mask non-overlapping mentions from left to right and return the masked text and replacement count."""
    segments, offset = [], 0
    for start, stop in sorted(
        mentions(text, terms), key=lambda span: (span[0], -span[1])
    ):
        if start >= offset:
            segments.append(text[offset:start])
            offset = stop
    return "[MASKED]".join([*segments, text[offset:]]), len(segments)


def spans(text, term_lists):
    """Return (start, stop, type, text) per entity, testing every pattern on each short numeric substring."""
    patterns = {
        "TIME": r"([01]?\d|2[0-3]):[0-5]\d",
        "CARDINAL": r"\d+(\.\d+)?",
        "PERCENT": r"\d+(\.\d+)?%",
        "ORDINAL": r"\d+(st|nd|rd|th)|first|second|third",
    }
    numeric_runs = re.findall(r"(?=([0-9][0-9.:%]*[a-z]{0,2}))", text)
    substrings = {
        run[:length] for run in numeric_runs for length in range(len(run) + 1)
    } | {"first", "second", "third"}
    terms = {
        label: [s for s in substrings if re.fullmatch(pattern, s)]
        for label, pattern in patterns.items()
    } | term_lists
    for day in filter(None, term_lists["DATE"]):
        terms["TIME"] += [
            f"{day} {time}" for time in ("morning", "afternoon", "evening", "night")
        ]
    candidates = [
        (start, -stop, label)
        for label in terms
        for start, stop in mentions(text, terms[label])
    ]
    candidates += [
        (match.start(), -match.end(), "MONEY")
        for match in re.finditer(r"\$[0-9]+(\.[0-9]+)?", text)
    ]
    entities = []
    for start, neg_stop, label in sorted(candidates):
        if not entities or start >= entities[-1][1]:
            entities.append((start, -neg_stop, label, text[start:-neg_stop]))
    return entities


def parse_xml_record(line):
    """Return the attributes if the line is a single well-formed ``row`` element, otherwise None."""
    try:
        element = ElementTree.fromstring(line.strip())
    except ElementTree.ParseError:
        return None
    return element.attrib if element.tag == "row" else None


def cosine_similarity_matrix(left, right):
    """Compute pairwise cosine similarities between the rows of two matrices."""
    left, right = (
        np.asarray(matrix) / np.linalg.norm(matrix, axis=1, keepdims=True)
        for matrix in (left, right)
    )
    return left @ right.T


def neighbour_precision(results, vectors, k):
    """Validate (id, rank, neighbour, similarity) rows; return the fraction scoring >= the exact k-th best - 0.01."""
    index_by_key = {key: index for index, key in enumerate(vectors)}
    expected = cosine_similarity_matrix(list(vectors.values()), list(vectors.values()))
    np.fill_diagonal(expected, -np.inf)
    k = min(k, len(vectors) - 1)
    neighbours_by_key = {}
    for key, rank, neighbour, similarity in sorted(results):
        assert (
            abs(similarity - expected[index_by_key[key], index_by_key[neighbour]])
            < 1e-9
        )
        neighbours_by_key.setdefault(key, {})[neighbour] = similarity
        assert len(neighbours_by_key[key]) == rank
    assert neighbours_by_key.keys() == vectors.keys()
    scores = np.array([list(neighbours_by_key[key].values()) for key in vectors])
    assert scores.shape[1] == k and (np.diff(scores) <= 0).all()
    return (scores >= np.sort(expected)[:, [-k]] - 0.01).mean()
