"""Packing tokenized documents into as few fixed-length sequences as possible.

What fits together depends on lengths alone, and there are only as many
lengths as a sequence has tokens. So the plan is made from a histogram of
lengths, which is bounded whatever the corpus, and each of its patterns is
used as often as the counts allow. Documents then look up their place by
their number among those of equal length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.numbering import numbered
from hearth.llm.shared import giving_back, stored, with_package
from hearth.llm.token_ids import encoder, read_spec


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
                 names_as_text: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids``: the ids of each text and an end id.

    Only texts of more than ``capacity`` ids are cut, into pieces of that
    many of which the first may be shorter. ``ids`` holds little-endian
    unsigned 32-bit numbers. A NULL or empty text is its end id alone. With
    ``names_as_text`` no text makes a special token by naming it.
    """
    with_package(docs.sparkSession)
    spec = read_spec(tokenizer)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder(spec, names_as_text) as words:
            for batch in batches:
                yield pieces_of(batch, words.encode)

    def pieces_of(batch: pa.RecordBatch, encode: Callable[[str | None], bytes]) -> pa.RecordBatch:
        docs_of, pieces, starts, lengths, ids = [], [], [], [], []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = encode(text.as_py()) + end
            total = len(data) // 4
            start, stop = 0, total % capacity or min(total, capacity)
            piece = 0
            while start < total:
                docs_of.append(doc)
                pieces.append(piece)
                starts.append(start)
                lengths.append(stop - start)
                ids.append(data[4 * start:4 * stop])
                start, stop, piece = stop, stop + capacity, piece + 1
        return pa.RecordBatch.from_arrays(
            [pa.array(docs_of, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
             pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
            names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        giving_back(cut), "doc_id long, piece int, start long, length long, ids binary")


class _Lengths:
    """Counts of free items by length, and which sums of two they can make.

    Counts only fall, so a sum once out of reach stays so and is dropped
    from the index when a search finds it empty.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts.astype(np.int64)
        free = (self.counts > 0).astype(np.int64)
        self._pair_sums = np.convolve(free, free)[:len(counts)] > 0

    def single(self, gap: int) -> tuple[int, ...]:
        return (gap,) if self.counts[gap] > 0 else ()

    def pair(self, gap: int) -> tuple[int, ...]:
        """The pair of this sum whose longer part is longest."""
        longer = np.arange(gap - 1, (gap + 1) // 2 - 1, -1)
        both = (self.counts[longer] > 0) & (self.counts[gap - longer] > 0)
        if gap % 2 == 0 and len(both) and self.counts[gap // 2] < 2:
            both[-1] = False
        found = np.flatnonzero(both)
        return (int(longer[found[0]]), gap - int(longer[found[0]])) if len(found) else ()

    def triple(self, gap: int) -> tuple[int, ...]:
        third = np.arange(gap - 2, 0, -1)
        for a in third[(self.counts[third] > 0) & self._pair_sums[gap - third]].tolist():
            self.counts[a] -= 1
            rest = self.pair(gap - a)
            self.counts[a] += 1
            if rest:
                return (a, *rest)
            if not self.pair(gap - a):
                self._pair_sums[gap - a] = False
        return ()

    def exact(self, gap: int) -> tuple[int, ...]:
        """One to three free items that fill the gap, the fewest there are."""
        return self.single(gap) or self.pair(gap) or self.triple(gap)

    def longest_within(self, gap: int) -> int:
        found = np.flatnonzero(self.counts[:gap + 1])
        return int(found[-1]) if len(found) else 0


def plan_patterns(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """(lengths of a sequence, sequences of this kind) for a histogram of lengths.

    ``counts[n]`` items have length n, and the last index is the capacity.
    Longest first, each length is completed exactly by one, two or three
    others while there are such; what is left goes by best fit.
    """
    free, capacity, patterns = _Lengths(counts), len(counts) - 1, []

    def use(pattern: list[int]) -> None:
        times = min(int(free.counts[n]) // k for n, k in Counter(pattern).items())
        free.counts[list(set(pattern))] -= [times * pattern.count(n) for n in set(pattern)]
        patterns.append((pattern, times))

    def complete(length: int, fit: bool) -> list[int]:
        """A pattern that begins with this length; without ``fit`` only a full one."""
        pattern, gap = [length], capacity - length
        free.counts[length] -= 1
        while gap:
            more = free.exact(gap) or (fit and (free.longest_within(gap),)) or (0,)
            if not more[0]:
                break
            for n in more:
                free.counts[n] -= 1
            pattern += more
            gap -= sum(more)
        for n in pattern:
            free.counts[n] += 1
        return pattern if fit or not gap else []

    for fit in (False, True):
        for length in range(capacity, 0, -1):
            while free.counts[length] > 0 and (pattern := complete(length, fit)):
                use(pattern)
    return patterns


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``, the place in a sequence.

    ``pieces`` has columns doc_id, piece and length (1 to ``capacity``) and
    any others, which are carried along. Sequences are filled without gaps
    from 0. An empty table stays empty.
    """
    spark = pieces.sparkSession
    kept = stored(pieces, "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in kept.groupBy("length").count().collect():  # at most one row for each length
        counts[length] = n
    places, used, sequence = defaultdict(list), Counter(), 0
    for pattern, times in plan_patterns(counts):
        offset = 0
        for length in pattern:
            places[length].append((used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    by_length = spark.createDataFrame(
        sorted(places.items()),
        "length long, _places array<struct<first: long, sequence: long, offset: long>>")
    ranked = numbered(kept, ["length"], F.xxhash64("doc_id", "piece"), [F.col("doc_id"), F.col("piece")], "_rank")
    rank = F.col("_rank")
    place = F.element_at(F.filter("_places", lambda p: p["first"] <= rank), -1)
    return (ranked.join(F.broadcast(by_length), "length").withColumn("_place", place)
            .withColumn("sequence_id", F.col("_place.sequence") + rank - F.col("_place.first"))
            .withColumn("offset", F.col("_place.offset"))
            .drop("_place", "_places", "_rank"))
