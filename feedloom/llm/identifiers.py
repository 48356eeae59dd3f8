"""PII detection within a single text: validated formats, generic identifiers and their context words."""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise

import regex

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# The lookbehinds only skip start positions that cannot match; without them a long run would take quadratic time.
_FORMAT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Matches candidate identifiers of any kind. The name of the matching group gives the identifier's shape.
_IDENTIFIER_PATTERN = r"""(?<![\w.%+-])(?:
    (?P<address> [\w.%+-]++ (?: @ | \ ?[(\[]at[)\]]\ ? ) [\w-]++ (?: (?: \. | \ ?[(\[]dot[)\]]\ ? ) [\w-]++ )*+ )
  | (?P<number> (?: \+ | \((?=\d{1,5}\)) )? \d (?: [\ ()./-]{0,2} \d ){5,} (?!\w) )
  | (?P<code> (?= [^\W\d]*+ (?: -[^\W\d]*+ )*+ \d ) (?= [\w-]{6} ) \w++ (?: -\w++ )*+ )
)"""

_MIN_OUTLINE_LENGTH = 12

Span = tuple[str, int, int]


class IdentifierScanner:
    """Find identifiers with precompiled patterns. Offsets are in code points and end-exclusive."""

    def __init__(self):
        self._formats = {
            kind: regex.compile(pattern) for kind, pattern in _FORMAT_PATTERNS.items()
        }
        self._identifier = regex.compile(_IDENTIFIER_PATTERN, regex.VERBOSE)
        self._word, self._digit, self._letter = map(
            regex.compile, (r"\w+", r"\d", r"\p{L}")
        )

    def checked_spans(self, text: str) -> list[Span]:
        """Return the leftmost matches of each format that pass validation, ordered by kind and start offset."""
        return [
            (kind, *match.span())
            for kind, pattern in self._formats.items()
            for match in pattern.finditer(text)
            if _is_valid_identifier(kind, match[0])
        ]

    def mentions(self, text: str) -> list[dict]:
        """Return all identifier mentions with their ``patterns``. Only validated spans have a ``kind``."""
        spans = self.checked_spans(text)
        covered = bytearray(len(text))
        for _, start, end in spans:
            covered[start:end] = b"\1" * (end - start)
        shapes = ["address" if kind == "email" else "number" for kind, _, _ in spans]
        for match in self._identifier.finditer(text):
            if not any(covered[match.start() : match.end()]):
                spans.append((None, *match.span()))
                shapes.append(match.lastgroup)
        contexts = (
            self._contexts(text, list(merge_overlapping_spans(spans))) if spans else {}
        )
        return [
            {
                "kind": kind,
                "start": start,
                "end": end,
                "value": text[start:end],
                "patterns": [
                    (template.format(f"<{shape}>"), specificity)
                    for template, specificity in contexts.get(start, ())
                ]
                + self._outlines(text[start:end]),
            }
            for (kind, start, end), shape in zip(spans, shapes)
        ]

    def _outlines(self, value: str) -> list[tuple[str, float]]:
        """Return an identifier's format mask, such as ``aa-0000-0000``, if it is long enough to be distinctive."""
        if len(value) < _MIN_OUTLINE_LENGTH:
            return []
        return [(self._letter.sub("a", self._digit.sub("0", value)), 1.0)]

    def _contexts(
        self, text: str, spans: list[Span]
    ) -> dict[int, list[tuple[str, float]]]:
        """Map each span's start offset to the unigrams and bigrams before and after it, each with its specificity.

        Specificity is the fraction of an n-gram's occurrences in this text that are adjacent to an identifier
        on the same side. It is near 1 for "phone" and near 0 for "the".
        """
        boundaries = [
            0,
            *(offset for _, start, end in spans for offset in (start, end)),
            len(text),
        ]
        gaps = [
            self._word.findall(text[start:end].lower())
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        ngram_counts = Counter()
        for gap in gaps:
            ngram_counts.update(zip(gap))
            ngram_counts.update(pairwise(gap))
        span_contexts = [
            [
                (" ".join([*before[-n:], "{}"]), tuple(before[-n:]))
                for n in (1, 2)
                if len(before) >= n
            ]
            + [
                (" ".join(["{}", *after[:n]]), tuple(after[:n]))
                for n in (1, 2)
                if len(after) >= n
            ]
            for before, after in pairwise(gaps)
        ]
        template_counts = Counter(
            template for contexts in span_contexts for template, _ in contexts
        )
        return {
            start: [
                (template, template_counts[template] / ngram_counts[ngram])
                for template, ngram in contexts
            ]
            for (_, start, _), contexts in zip(spans, span_contexts)
        }


def merge_overlapping_spans(spans: Iterable[Span]) -> Iterator[Span]:
    """Yield spans from left to right, merging overlaps. A merged span takes the kind of the earliest, then longest."""
    current = None
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if current and start < current[2]:
            current = (current[0], current[1], max(current[2], end))
            continue
        if current:
            yield current
        current = (kind, start, end)
    if current:
        yield current


def _is_valid_identifier(kind: str, value: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    digits = [int(character) for character in value if character.isdigit()]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
