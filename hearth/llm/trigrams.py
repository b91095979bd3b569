"""Boolean trigram queries: what letters a text must hold to match a regex.

``required`` reads a regex and returns a conjunction of alternatives: the
text holds, for every clause, all trigrams of at least one of its strings.
All is in lower case, so that one index serves rules of either case; a
query may let through texts that don't match, never the reverse.
"""

from __future__ import annotations

import re
from re import _constants as kinds
from re import _parser as parser

import numpy as np
import pyarrow as pa

#: An alternation or repeat that unfolds into more strings than this is not followed further.
MOST_STRINGS = 64

Clause = tuple[frozenset[int], ...]


def _trigrams(word: str) -> frozenset[int]:
    data = word.encode().lower()  # of bytes, it changes ASCII letters alone, as the index does
    return frozenset(data[i] << 16 | data[i + 1] << 8 | data[i + 2] for i in range(len(data) - 2))


def _strings(kind: object, value: object) -> list[str] | None:
    """All strings that a part of a regex matches, if they are few and plain."""
    if kind is kinds.LITERAL:
        return [chr(value)]
    if kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
        return [chr(v) for _, v in value]
    if kind is kinds.SUBPATTERN:
        return _sequence(value[-1])
    if kind is kinds.BRANCH:
        found = [_sequence(branch) for branch in value[1]]
        return None if None in found else [w for words in found for w in words]
    if kind is kinds.MAX_REPEAT and value[1] <= 3:
        words, out = _sequence(value[2]), []
        if words is None:
            return None
        once = [""]
        for times in range(value[1] + 1):
            if times:
                once = [a + b for a in once for b in words]
            out += once if times >= value[0] else []
            if max(len(once), len(out)) > MOST_STRINGS:
                return None
        return out
    return None


def _sequence(parts: parser.SubPattern) -> list[str] | None:
    words = [""]
    for kind, value in parts:
        more = _strings(kind, value)
        if more is None or len(words) * len(more) > MOST_STRINGS:
            return None
        words = [a + b for a in words for b in more]
    return words


def _clauses(parts: parser.SubPattern) -> list[Clause]:
    out: list[Clause] = []
    words = [""]

    def close() -> None:
        clause = tuple({_trigrams(w) for w in words})
        if all(clause):  # a string without a trigram asks for nothing
            out.append(clause)

    for kind, value in parts:
        more = _strings(kind, value)
        if more is not None and len(words) * len(more) <= MOST_STRINGS:
            words = [a + b for a in words for b in more]
            continue
        close()
        words = more or [""]
        if more is None and kind is kinds.SUBPATTERN:
            out += _clauses(value[-1])
        elif more is None and kind is kinds.MAX_REPEAT and value[0] > 0:
            out += _clauses(value[2])
    close()
    return out


def required(regex: str, flags: int = 0) -> list[Clause]:
    """The clauses that every matching text satisfies; none if any text may match."""
    return _clauses(parser.parse(regex, flags))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class TrigramIndex:
    """Which texts of a batch hold each of some trigrams."""

    def __init__(self, texts: pa.StringArray, wanted: np.ndarray):
        """``wanted`` is sorted; trigrams that cross from one text to the next don't count."""
        at = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
        self.texts, self._postings = len(texts), {}
        if len(data) < 3 or not len(wanted):
            return
        is_wanted = np.zeros(1 << 24, bool)
        is_wanted[wanted] = True
        ends = at[1:] - at[0]
        step = 1 << 20
        places, codes = [], []
        for start in range(0, len(data) - 2, step):
            low = _LOWER[data[start:start + step + 2]].astype(np.uint32)
            code = low[:-2] << 16 | low[1:-1] << 8 | low[2:]
            hit = np.flatnonzero(is_wanted[code])
            places.append(hit + start)
            codes.append(code[hit])
        place, code = np.concatenate(places), np.concatenate(codes)
        owner = np.searchsorted(ends, place, side="right")
        whole = place + 2 < ends[owner]
        pairs = np.unique(code[whole].astype(np.int64) * self.texts + owner[whole])
        held, owner = np.divmod(pairs, self.texts)
        for trigram, start, end in zip(*_runs(held)):
            self._postings[trigram] = owner[start:end]

    def candidates(self, clauses: list[Clause]) -> np.ndarray:
        """The numbers of the texts that satisfy all clauses."""
        mine = np.arange(self.texts)
        for clause in clauses:
            one = [self._all(trigrams) for trigrams in clause]
            mine = np.intersect1d(mine, np.unique(np.concatenate(one)), assume_unique=True)
        return mine

    def _all(self, trigrams: frozenset[int]) -> np.ndarray:
        lists = sorted((self._postings.get(t, np.empty(0, np.int64)) for t in trigrams), key=len)
        found = lists[0]
        for other in lists[1:]:
            found = np.intersect1d(found, other, assume_unique=True)
        return found


def _runs(values: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.empty(0, int)
    return values[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(values)]


def compile_rule(regex: str, ignore_case: bool) -> tuple[re.Pattern, list[Clause]]:
    """The compiled regex, ASCII letters in either case if asked, and its query."""
    flags = re.ASCII | (re.IGNORECASE if ignore_case else 0)
    return re.compile(regex, flags), required(regex, flags)
