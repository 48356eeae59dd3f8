"""Rule-based noun phrase extraction using short word lists instead of a part-of-speech model."""

import re
from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql.functions import lower, transform

from feedloom.functions.patterns import build_trie_pattern
from feedloom.functions.text import find_all, strip_url_noise

DETERMINERS = "a an the my your his her its our their every".split()

# Determiners that can also stand alone, as in "this works".
PRONOUNS = "this these those each another some".split()

# Common English verbs. Irregular verbs are listed as base/past pairs.
REGULAR_VERBS = """
add agree allow announce appear ask believe call carry change close continue create decide decline expect explain fail
follow happen help hire improve include increase invest join launch learn like live look love move need offer open
play predict provide reach receive recover remain require seem share show start stay suggest talk train try turn
use vote wait walk want warn watch work
""".split()
IRREGULAR_VERBS = """
become/became begin/began break/broke bring/brought build/built buy/bought come/came fall/fell feel/felt find/found
get/got give/gave go/went grow/grew hear/heard hold/held keep/kept know/knew leave/left lose/lost make/made mean/meant
meet/met pay/paid rise/rose run/ran say/said see/saw sell/sold send/sent speak/spoke stop/stopped take/took tell/told
think/thought win/won write/wrote
""".split()

ADVERBS = """
actually almost already also always badly easily ever finally never often probably quickly really recently slowly
sometimes soon still suddenly today together tomorrow tonight usually well yesterday yet
""".split()


def verb_forms() -> list[str]:
    """Return the base, third-person singular and past tense forms of the listed verbs."""
    past_tenses = {
        verb: re.sub("(?<![aeiou])y$", "i", verb).removesuffix("e") + "ed"
        for verb in REGULAR_VERBS
    }
    past_tenses |= dict(pair.split("/") for pair in IRREGULAR_VERBS)
    third_person_forms = [
        re.sub("(?<![aeiou])y$", "ie", re.sub("(ch|o)$", r"\1e", verb)) + "s"
        for verb in past_tenses
    ]
    return [*past_tenses, *third_person_forms, *past_tenses.values()]


def noun_phrases(
    text: Column,
    function_words: Iterable[str] | None = None,
    verbs: Iterable[str] | None = None,
) -> Column:
    """Extract lower-cased noun phrases of any length from English text.

    A phrase is either a name of several capitalised words, or a determiner and the words that follow it, up to
    punctuation, a function word, a verb or an adverb. A possible verb directly after an article or possessive is
    treated as a noun. ``function_words`` defaults to Spark's English stop words, and ``verbs`` to ``verb_forms()``.
    """
    letter = r"[\p{L}\p{M}]"

    def build_negative_lookahead(words: Iterable[str]) -> str:
        return rf"(?!(?i:{build_trie_pattern(words)})(?!{letter}|['-]))"

    stop_words = [
        *(function_words or StopWordsRemover.loadDefaultStopWords("english")),
        *DETERMINERS,
        *PRONOUNS,
    ]
    word = (
        rf"{build_negative_lookahead(stop_words)}{letter}++(?:['-]{letter}++)*+(?!\d)"
    )
    nominal = build_negative_lookahead([*(verbs or verb_forms()), *ADVERBS]) + word
    proper_noun = rf"(?=\p{{Lu}}\p{{Ll}}){word}"
    determiner_phrase = rf"(?:(?i:{build_trie_pattern(DETERMINERS)}) {word}|(?i:{build_trie_pattern(PRONOUNS)}) {nominal})(?: {nominal})*+"
    phrases = find_all(
        strip_url_noise(text),
        rf"(?<![\p{{L}}\p{{N}}#@'_-])(?:{determiner_phrase}|{proper_noun}(?: {proper_noun})++)",
    )
    return transform(phrases, lower)
