"""Simple-8b: whole numbers packed into 64-bit words.

The top four bits of a word, its selector, say how many numbers share the
other 60 bits evenly. Numbers are coded in blocks of BLOCK; all blocks of a
call advance together, one word each, so that numpy does the work for
thousands of blocks at once. A number of more than 60 bits is an escape: a
word of the last selector, followed by a word that is the number itself.
"""

from __future__ import annotations

import numpy as np

#: Selector -> numbers in a word, and the bits each has. Selectors 0 and 1 are runs of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], dtype=np.int64)
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], dtype=np.int64)
#: The last selector with this payload announces that the next word is a number as it is.
ESCAPE = np.uint64((15 << 60) | ((1 << 60) - 1))
BLOCK = 512
#: Blocks that advance together; few enough for a processor's cache.
_TOGETHER = 512
_LIMITS = [(1 << int(b)) - 1 for b in BITS[1:15]] + [(1 << 60) - 2]  # the largest payload is the escape


def _choose(blocks: np.ndarray) -> np.ndarray:
    """For each place of each block, the selector of a word that starts there."""
    kind = np.zeros(blocks.shape, np.int8)  # the first selector, from 1 on, wide enough; 16: an escape
    for limit in _LIMITS:
        kind += blocks > np.uint64(limit)
    kind += 1
    most = {1: np.pad(kind, ((0, 0), (0, int(COUNTS[0]))), constant_values=100)}  # no word leaves its block
    for half in (1, 2, 4, 8, 16, 32, 64):
        most[2 * half] = np.maximum(most[half][:, :-half], most[half][:, half:])
    chosen = np.full(blocks.shape, 15, np.int8)
    for selector in range(14, -1, -1):
        count = int(COUNTS[selector])
        part = most[1 << (count.bit_length() - 1)]
        rest = count - (1 << (count.bit_length() - 1))
        widest = np.maximum(part[:, :BLOCK], part[:, rest:rest + BLOCK])
        np.copyto(chosen, selector, where=widest <= max(selector, 1))
    return chosen


def _encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(values)
    count = -(-n // BLOCK)
    blocks = np.full(count * BLOCK, (1 << 64) - 1, np.uint64)
    blocks[:n] = values
    chosen = _choose(blocks.reshape(count, BLOCK)).reshape(-1)
    chosen[n:] = 15
    steps = COUNTS[chosen]
    is_start = np.zeros(count * BLOCK + 1, bool)
    at, end = np.arange(count) * BLOCK, np.minimum(np.arange(1, count + 1) * BLOCK, n)
    while len(at):
        is_start[at] = True
        at = at + steps[at]
        more = at < end
        if not more.all():
            at, end = at[more], end[more]
    first = np.flatnonzero(is_start)
    selector = chosen[first]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selector):
        if BITS[s]:
            mine = np.flatnonzero(selector == s)
            start, word = first[mine], words[mine]
            for k in range(COUNTS[s]):
                word |= values[start + k] << np.uint64(k * BITS[s])
            words[mine] = word
    sizes = np.bincount(first // BLOCK, minlength=count)
    escaped = np.flatnonzero((selector == 15) & (values[first] > np.uint64(_LIMITS[-1])))
    if len(escaped):
        words[escaped] = ESCAPE
        sizes += np.bincount(first[escaped] // BLOCK, minlength=count)
        words = np.insert(words, escaped + 1, values[first[escaped]])
    return words, sizes


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words, and for each block of BLOCK numbers the place of its first word."""
    values = np.ascontiguousarray(values, dtype=np.uint64)
    if not len(values):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    step = BLOCK * _TOGETHER
    parts = [_encode(values[i:i + step]) for i in range(0, len(values), step)]
    sizes = np.concatenate([sizes for _, sizes in parts])
    return np.concatenate([words for words, _ in parts]), np.cumsum(sizes) - sizes


def _without_escapes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The coded words, which of them are escapes, and the numbers behind those."""
    marks = np.flatnonzero(words == ESCAPE)
    if not len(marks):
        return words, marks, words[:0]
    real, last = [], -2
    for m in marks.tolist():  # a raw number may look like an escape itself
        if m != last + 1:
            real.append(m)
            last = m
    real = np.array(real)
    return np.delete(words, real + 1), real - np.arange(len(real)), words[real + 1]


def decode(words: np.ndarray) -> np.ndarray:
    """The numbers of whole blocks of words, in order."""
    words, escapes, raw = _without_escapes(np.ascontiguousarray(words, dtype=np.uint64))
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    places = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for s in np.unique(selector):
        if BITS[s]:
            mine = np.flatnonzero(selector == s)
            mask = np.uint64((1 << int(BITS[s])) - 1)
            for k in range(COUNTS[s]):
                out[places[mine] + k] = (words[mine] >> np.uint64(k * BITS[s])) & mask
    out[places[escapes]] = raw
    return out
