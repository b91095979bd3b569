"""Quality rules for texts: one table of thresholds, one Spark projection.

``measures`` derives counts from a text with built-in functions only, and
``verdict`` turns a table of thresholds into a single Boolean expression
over them, so that a change of rules is a change of data.

Words are what lies between the white-space characters tab to carriage
return and space. A NULL or empty text has no words and fails.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5

#: Frequent function words of languages in Latin letters.
STOP_WORDS = (
    # English, German, French, Spanish
    "the", "of", "and", "to", "in", "is", "that", "for", "was", "on", "with", "as", "are",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "des", "ein", "ist", "im",
    "le", "la", "les", "et", "du", "une", "est", "que", "dans", "pour", "de", "un",
    "el", "los", "las", "y", "del", "se", "por", "con", "una", "para", "en",
    # Italian, Portuguese, Dutch, Swedish, Danish and Norwegian
    "di", "il", "che", "per", "non", "do", "da", "em", "os", "uma", "het", "een", "van", "och", "og", "som", "av", "af",
    # Polish, Czech, Romanian, Hungarian, Finnish, Turkish, Indonesian, Vietnamese
    "i", "w", "na", "nie", "z", "je", "v", "cu", "din", "a", "az", "hogy", "ja", "ei", "ve", "bir", "bu", "yang", "dan",
    "của", "là",
)
_STOP_FORMS = tuple(dict.fromkeys(form for word in STOP_WORDS for form in (word, word.capitalize(), word.upper())))


@dataclass(frozen=True)
class Rule:
    """``least <= part / whole <= most``; a whole of 0 counts as 1."""

    name: str
    part: str
    whole: str | None = None
    least: float | None = None
    most: float | None = None
    #: Texts of fewer words are too short for the ratio to mean anything.
    from_words: int = 0
    #: The count of words that this goes by.
    words: str = "n_words"


#: What every text must satisfy.
BASE_RULES = (
    Rule("enough_words", "n_words", least=10),
    Rule("few_repeated_passages", "n_repeat_words", "n_words", most=0.2),
)

#: What a text must satisfy besides.
RULES = (
    Rule("plausible_mean_word_length", "word_chars", "n_words", least=2, most=15),
    Rule("few_symbols", "n_symbols", "n_words", most=0.3),
    Rule("few_repeated_lines", "n_dup_lines", "n_lines", most=0.5, from_words=50),
    # Says nothing about texts in other scripts.
    Rule("some_stop_words", "n_stop_words", "n_latin_words", least=0.01, from_words=80, words="n_latin_words"),
    Rule("mostly_letters", "n_letters", "word_chars", least=0.5),
)

_SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash of each window of WINDOW words, in text order."""
    def windows(h: Column) -> Column:
        starts = F.slice(h, F.lit(1), F.greatest(F.size(h) - (WINDOW - 1), F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)]))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), windows)


def _words_in_repeats(hashes: Column) -> Column:
    """Words inside windows that occur twice or more.

    Sorting puts equal windows side by side. Only texts that have some are
    sorted again with positions, to count the words that they cover.
    """
    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def repeated(found: Column) -> Column:
        same = F.filter(found, lambda x, i: (F.get(found, i - 1)["hash"] == x["hash"])
                        | (F.coalesce(F.get(found, i + 1)["hash"] == x["hash"], F.lit(False))))
        return F.sort_array(F.transform(same, lambda x: x["at"]))

    def count(h: Column) -> Column:
        placed = F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(h)) < F.size(h), _let(_let(F.sort_array(placed), repeated), covered)).otherwise(F.lit(0))

    return _let(hashes, count)


def measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds the counts that rules may name; all are longs, 0 for no text.

    n_words; word_chars, code points in words; n_symbols, characters of
    ``#*$%&|<>``; n_lines, lines with a word; n_dup_lines, those equal to
    an earlier one; n_repeat_words, words in windows of five words that the
    text holds twice or more; n_stop_words, in small letters, in capitals or
    with a capital first; n_latin_words, words that begin with A to z; n_letters.
    """
    body = F.coalesce(F.col(text), F.lit(""))

    def of_words(words: Column) -> list[Column]:
        return [F.size(words), F.length(F.array_join(words, "")), _words_in_repeats(_window_hashes(words)),
                F.size(F.filter(words, lambda w: w.isin(*_STOP_FORMS))),
                F.size(F.filter(words, lambda w: (w >= "A") & (w < "{")))]

    def of_lines(lines: Column) -> list[Column]:
        return [F.size(lines), F.size(lines) - F.size(F.array_distinct(lines))]

    words = F.array_remove(F.split(body, _SPACE), "")
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    # One array for each pass over the text: the optimizer then computes it once for all its counts.
    found = df.withColumns({
        "_of_words": _let(words, lambda w: F.array(*of_words(w))),
        "_of_lines": _let(lines, lambda x: F.array(*of_lines(x))),
        "n_symbols": F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_letters": F.length(F.regexp_replace(body, r"\P{L}+", "")).cast("long")})
    return found.withColumns({
        name: F.get(source, F.lit(at)).cast("long")
        for source, names in (("_of_words", ("n_words", "word_chars", "n_repeat_words", "n_stop_words", "n_latin_words")),
                              ("_of_lines", ("n_lines", "n_dup_lines")))
        for at, name in enumerate(names)}).drop("_of_words", "_of_lines")


def holds(rule: Rule) -> Column:
    """Whether a text satisfies a rule; never NULL on measured rows."""
    part = F.col(rule.part)
    whole = F.greatest(F.col(rule.whole), F.lit(1)) if rule.whole else F.lit(1)
    kept = F.lit(True)
    if rule.least is not None:
        kept = kept & (part >= F.lit(rule.least) * whole)
    if rule.most is not None:
        kept = kept & (part <= F.lit(rule.most) * whole)
    return kept | (F.col(rule.words) < rule.from_words) if rule.from_words else kept


def verdict(rules: Sequence[Rule]) -> Column:
    """One Boolean expression: every rule holds."""
    return reduce(lambda a, b: a & b, [holds(rule) for rule in rules], F.lit(True))


def judged(df: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """Adds the measures, ``base_failed`` and ``kept``.

    Columns of ``df`` that have these names are replaced.
    """
    return (measures(df, text).withColumn("base_failed", ~verdict(BASE_RULES))
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))
