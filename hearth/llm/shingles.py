"""Hashes of word shingles and weighted minwise signatures, in numpy.

Words are what lies between white space, in lower case as far as ASCII goes.
A shingle is WORDS words in a row; a shorter text is one shingle.

Signatures follow the DartMinHash idea. Every element throws darts at a
board whose one side is its weight and whose other side is rank; a dart's
place depends on the element alone. Each dart belongs to one coordinate of
the signature, and the dart of lowest rank is that coordinate's value. Only
about k ln k + 2k darts are thrown for a set, however large it is. Two sets
agree in a coordinate as often as their weighted Jaccard similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WORDS = 5
#: Bytes of text that are hashed together.
_TOGETHER = 1 << 20

_U = np.uint64
_BASE, _random = 0x9E3779B97F4A7C15, np.random.default_rng(20)
_BYTES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[[9, 10, 11, 12, 13, 32]] = 0
_BYTES[65:91] = _BYTES[97:123]
_PLACES = _random.integers(1, 1 << 63, WORDS, dtype=np.uint64) | _U(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, _TOGETHER), _powers(pow(_BASE, -1, 1 << 64), _TOGETHER)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _hashed(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``owner, shingle``, by owner and shingle without repeats, of the texts between places ``at``."""
    n = len(data)
    powers, inverse = _POWERS if n <= _TOGETHER else (_powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n))
    values = _BYTES[data]
    in_word = values != 0
    begins = in_word.copy()
    begins[1:] &= ~in_word[:-1]
    edges = at[:-1][at[:-1] < n]
    begins[edges] = in_word[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.uint32)
    words = mixed(np.add.reduceat(values * powers[:n], starts) * inverse[starts])
    first = np.searchsorted(starts, at[:-1])
    counts = np.searchsorted(starts, at[1:]) - first
    owner = np.repeat(np.arange(len(counts)), counts)
    left = (first + counts)[owner] - np.arange(len(words))  # words from here to the text's end
    total = np.zeros(len(words), np.uint64)
    for k in range(min(WORDS, len(words))):
        part = words[k:] * _PLACES[k]
        total[:len(part)] += np.where(left[:len(part)] > k, part, _U(0))
    only = (counts[owner] < WORDS) & (np.arange(len(words)) == first[owner])
    whole = (left >= WORDS) | only
    keys = np.unique(owner[whole].astype(np.uint64) << _U(32) | mixed(total[whole]) >> _U(32))
    return (keys >> _U(32)).astype(np.int64), keys.astype(np.uint32)


def shingle_sets(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """For texts without NULLs: all shingles, and the place where each text's begin, with the end."""
    at = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    parts, sizes, i = [], np.zeros(len(texts), np.int64), 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + _TOGETHER, side="right")) - 1)
        owner, found = _hashed(data[at[i]:at[j]], at[i:j + 1] - at[i])
        sizes[i:j] = np.bincount(owner, minlength=j - i)
        parts.append(found)
        i = j
    return np.concatenate([np.empty(0, np.uint32), *parts]), np.concatenate([[0], np.cumsum(sizes)])


def signatures(elements: np.ndarray, at: np.ndarray, k: int, weights: np.ndarray | None = None) -> np.ndarray:
    """``k`` 64-bit numbers for each set; ``at`` as ``shingle_sets`` gives it.

    ``weights``, 1 where not given, are positive. An empty set has zeros.
    """
    count = len(at) - 1
    owner = np.repeat(np.arange(count), np.diff(at))
    weights = np.ones(len(elements)) if weights is None else np.asarray(weights, float)
    # The board is laid in strips of weight 1; of the last strip an element owns a part.
    strips = np.ceil(weights).astype(np.int64)
    strip = np.arange(strips.sum()) - np.repeat(np.cumsum(strips) - strips, strips)
    source, owner = np.repeat(elements, strips), np.repeat(owner, strips)
    share = np.repeat(weights, strips) - strip
    seeds = mixed(source.astype(np.uint64) * _U(0x9E3779B97F4A7C15) + strip.astype(np.uint64) + _U(1))
    total = np.bincount(owner, share.clip(max=1), minlength=count)
    depth = np.divide(k * np.log(k) + 2 * k, total, out=np.zeros(count), where=total > 0)
    out = np.zeros((count, k), np.uint64)
    open_sets = total > 0
    while open_sets.any():
        mine = np.flatnonzero(open_sets[owner])
        seed, part, of = seeds[mine], share[mine], owner[mine]
        rank, limit, places, ranks, darts = np.zeros(len(mine)), depth[of], [], [], []
        while len(seed):
            seed = mixed(seed + _U(0x9E3779B97F4A7C15))
            # Gaps between the ranks of a strip's darts are exponential: on average one dart for each unit.
            rank = rank - np.log(((seed >> _U(11)).astype(float) + 0.5) / (1 << 53))
            within = rank <= limit
            seed, rank, limit, part, of = (x[within] for x in (seed, rank, limit, part, of))
            dart = mixed(seed ^ _U(0xD1B54A32D192ED03))
            hit = part >= 1
            if not hit.all():
                hit |= (mixed(dart) >> _U(11)).astype(float) / (1 << 53) < part
            places.append((of * k + (dart % _U(k)).astype(np.int64))[hit])
            ranks.append(rank[hit])
            darts.append(dart[hit])
        place, rank, dart = map(np.concatenate, (places, ranks, darts))
        lowest = np.full(count * k, np.inf)
        np.minimum.at(lowest, place, rank)
        first = rank == lowest[place]
        out.reshape(-1)[place[first]] = dart[first]
        missed = np.isinf(lowest).reshape(count, k).any(axis=1)
        # Some coordinate got no dart: such sets go deeper, and find the same darts again first.
        open_sets &= missed
        depth[open_sets] *= 2
    return out
