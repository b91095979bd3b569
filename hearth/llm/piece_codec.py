"""SentencePiece encoding and decoding by suffix-array matching.

The words that a worker has not met are laid end to end and their suffixes
sorted. A binary search then finds, for every piece of the vocabulary at
once, the range of suffixes that begin with it, which is all its
occurrences. These are the edges of a lattice; taken by position they are
relaxed into one path for each word.

For a merge-based vocabulary the path is not the one of highest score but
the one that merging would give. It is known by its neighbours: a piece may
follow another if merging their joined text gives back just these two, and
each place in a word is reached by exactly one such path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.shared import with_package

SPACE = "▁"
#: Words, and neighbours, that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Characters of new words that are indexed together.
INDEXED_CHARS = 1 << 20
#: A word with the spaces before it; no piece goes beyond one.
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Characters of each word that are followed together with those of all others.
TOGETHER = 64
#: What stands for the last piece where a word begins, and where no path has led; -1 is a character without a piece.
_BEGIN, _UNREACHED = -2, -3
#: Characters that one 64-bit key holds.
_PACKED = 4


class PieceCodec:
    """Encodes and decodes as the model does; ``model`` is the content of its file."""

    def __init__(self, model: bytes):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        self.pieces = [sp.id_to_piece(i) for i in ids]
        self._scores = {self.pieces[i]: sp.get_score(i) for i in ids
                        if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))}
        self._ids = {piece: i for i, piece in enumerate(self.pieces)}
        self._byte_ids = np.array([self._ids[f"<0x{b:02X}>"] for b in range(256)])
        self._bytes = [b"" if sp.is_control(i) or sp.is_unknown(i) else self.pieces[i].replace(SPACE, " ").encode()
                       for i in ids]
        for b, i in enumerate(self._byte_ids.tolist()):
            self._bytes[i] = bytes([b])
        # A piece that merging its own text doesn't give can't be in any result.
        usable = [p for p in self._scores if self.merged(p) == (p,)]
        codes = {c: n for n, c in enumerate(sorted(set("".join(usable))), 1)}
        self._codes = np.zeros(0x110000, np.uint64)
        self._codes[[ord(c) for c in codes]] = list(codes.values())
        self._other = np.uint64(len(codes) + 1)
        self._usable = np.array([self._ids[p] for p in usable])
        self._lengths = np.array([len(p) for p in usable])
        self._columns = -(-int(self._lengths.max()) // _PACKED)
        width = self._columns * _PACKED
        text = np.zeros((len(usable), width), np.uint64)
        for row, piece in enumerate(usable):
            text[row, :len(piece)] = [codes[c] for c in piece]
        past = np.arange(width) >= self._lengths[:, None]
        self._first = self._keys(text)
        self._last = self._keys(np.where(past, np.uint64(0xFFFF), text))
        self._words: dict[str, bytes] = {}
        self._follows: dict[tuple[int, int], bool] = {}

    def merged(self, text: str) -> tuple[str, ...]:
        """Merges neighbours, best score and then leftmost first, until none are a piece."""
        parts = list(text)
        while True:
            found = [(-self._scores[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in self._scores]
            if not found:
                return tuple(parts)
            at = min(found)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    @staticmethod
    def _keys(text: np.ndarray) -> list[np.ndarray]:
        return [text[:, i] << np.uint64(48) | text[:, i + 1] << np.uint64(32) | text[:, i + 2] << np.uint64(16)
                | text[:, i + 3] for i in range(0, text.shape[1], _PACKED)]

    def _edges(self, chars: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``start, end, piece`` of all occurrences in ``chars``, where words end at ``ends``; -1 is no piece."""
        text = self._codes[chars]
        text[text == 0] = self._other
        text[ends] = 0  # no piece holds it
        padded = np.append(text, np.zeros(self._columns * _PACKED, np.uint64))
        windows = np.lib.stride_tricks.sliding_window_view(padded, self._columns * _PACKED)[:len(text)]
        keys = self._keys(windows)
        suffixes = np.lexsort(keys[::-1])
        keys = [k[suffixes] for k in keys]

        def search(wanted: list[np.ndarray], after: bool) -> np.ndarray:
            low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(text))
            while (open_ := low < high).any():
                mid = np.minimum((low + high) // 2, len(text) - 1)
                less, same = np.zeros(len(low), bool), np.ones(len(low), bool)
                for column, value in zip(keys, wanted):
                    here = column[mid]
                    less |= same & (here < value)
                    same &= here == value
                right = (less | same if after else less) & open_
                low, high = np.where(right, mid + 1, low), np.where(open_ & ~right, mid, high)
            return low

        begin, end = search(self._first, False), search(self._last, True)
        counts = end - begin
        piece = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = suffixes[np.repeat(begin, counts) + within]
        unknown = np.flatnonzero(text == self._other)
        start, stop, piece = (np.concatenate(x) for x in (
            (start, unknown), (start + self._lengths[piece], unknown + 1),
            (self._usable[piece], np.full(len(unknown), -1))))
        return start, stop, piece

    def _may_follow(self, a: int, b: int) -> bool:
        known = self._follows.get((a, b))
        if known is None:
            one, two = self.pieces[a], self.pieces[b]
            known = self._follows[a, b] = self.merged(one + two) == (one, two)
        return known

    def _all_may_follow(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        allowed = (before < 0) | (piece < 0)
        asked = np.flatnonzero(~allowed)
        pairs, which = np.unique(before[asked] << 32 | piece[asked], return_inverse=True)
        answers = [self._may_follow(*pair) for pair in zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist())]
        allowed[asked] = np.array(answers, bool)[which]
        return allowed

    def _relaxed(self, begins: np.ndarray, edges: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
        """For every place, the last piece of the path to it and where that piece starts.

        All words are followed at once, one character after the other. What
        lies beyond a word's first TOGETHER characters is followed by itself.
        """
        last, came = np.full(begins[-1], _UNREACHED), np.zeros(begins[-1], np.int64)
        last[begins[:-1]] = _BEGIN
        within = np.arange(begins[-1]) - np.repeat(begins[:-1], np.diff(begins))
        depth = np.minimum(within[edges[0]], TOGETHER).astype(np.uint16)
        order = np.argsort(depth, kind="stable")
        start, end, piece = (x[order] for x in edges)
        steps = np.searchsorted(depth[order], np.arange(TOGETHER + 1))
        for i, j in pairwise(steps.tolist()):
            before = last[start[i:j]]
            some = i + np.flatnonzero(before != _UNREACHED)
            some = some[self._all_may_follow(last[start[some]], piece[some])]
            last[end[some]], came[end[some]] = piece[some], start[some]
        if steps[-1] < len(start):
            rest = steps[-1] + np.argsort(start[steps[-1]:], kind="stable")
            lasts, cames = last.tolist(), came.tolist()
            for a, b, p in zip(start[rest].tolist(), end[rest].tolist(), piece[rest].tolist()):
                before = lasts[a]
                if before != _UNREACHED and (before < 0 or p < 0 or self._may_follow(before, p)):
                    lasts[b], cames[b] = p, a
            last, came = np.array(lasts), np.array(cames)
        return last, came

    def _learn(self, words: list[str]) -> None:
        chars = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        begins = np.cumsum([0, *(len(w) + 1 for w in words)])
        last, came = self._relaxed(begins, self._edges(chars, begins[1:] - 1))
        on_path, at = np.zeros(len(chars), bool), begins[1:] - 1
        while len(at := at[last[at] != _BEGIN]):
            on_path[at] = True
            at = came[at]
        ends = np.flatnonzero(on_path)
        ids, unknown = last[ends], last[ends] < 0
        # A character without a piece is written as its bytes.
        char = chars[ends - 1]
        char = np.where((char >= 0xD800) & (char < 0xE000), ord("?"), char).astype("<u4")
        sizes = np.where(unknown, 1 + (char >= 0x80) + (char >= 0x800) + (char >= 0x10000), 1)
        ids = np.repeat(ids, sizes)
        data = np.frombuffer(char[unknown].tobytes().decode("utf-32-le").encode(), np.uint8)
        ids[np.repeat(unknown, sizes)] = self._byte_ids[data]
        packed = ids.astype("<u4").tobytes()
        bounds = 4 * np.append(0, np.cumsum(sizes))[np.searchsorted(ends, begins)]
        self._words.update(zip(words, (packed[a:b] for a, b in pairwise(bounds.tolist()))))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers; none for no text."""
        if len(self._words) > REMEMBERED or len(self._follows) > REMEMBERED:
            self._words.clear()
            self._follows.clear()
        split = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new, size = [], 0
        for word in {w for words in split for w in words if w not in self._words}:
            new.append(word)
            size += len(word)
            if size > INDEXED_CHARS:
                self._learn(new)
                new, size = [], 0
        if new:
            self._learn(new)
        return [b"".join([self._words[w] for w in words]) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of ids, without the space that encoding puts first."""
        found = b"".join([self._bytes[i] for i in np.frombuffer(ids, "<u4").tolist()])
        return found.decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encoded(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Adds ``ids`` (little-endian unsigned 32-bit) and ``decoded``, their text, in place of ``text``.

    A NULL or empty text has no ids and an empty ``decoded``. Decoding gives
    the text back unless it holds the model's own sign for a space.
    """
    with_package(docs.sparkSession)
    with open(model_path, "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for whole in batches:
            at = whole.schema.get_field_index(text)
            for i in range(0, whole.num_rows, 1000):
                batch = whole.slice(i, 1000)
                ids = codec.encode(batch.column(at).to_pylist())
                rest = [k for k in range(batch.num_columns) if k != at]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k) for k in rest), pa.array(ids, pa.binary()),
                     pa.array([codec.decode(x) for x in ids], pa.string())],
                    names=[*(batch.schema.names[k] for k in rest), "ids", "decoded"])

    docs = docs.drop("ids", "decoded")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text)
    return docs.mapInArrow(run, f"{kept}, ids binary, decoded string")
