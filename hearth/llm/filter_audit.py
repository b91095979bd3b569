"""How five filters interact: what each removes, in every order of applying them.

Four filters look at a text alone. The fifth fails copies, and only the text
with the smallest doc_id of its kind passes. To find copies without moving
every text, tasks first count texts in a counting Bloom filter. The merged
counts clear each text that meets a cell of its own: nobody else has it. Only
the others, possible repeats, are shuffled and grouped by their full text.

Documents are then counted by the set of filters they fail. There are at most
32 such sets for each part of the corpus, and since all 120 orders follow from
their counts, the documents are never gone through again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.shared import giving_back, new_folder, stored, stored_blocks, with_package
from hearth.llm.shingles import mixed

FILTERS = "ABCDE"
#: The filters that look at a text alone fail it when ...
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SYMBOLS = b"#$%&*|"

_CAPITALS = bytes(range(65, 91))

#: Cells of the Bloom filter for each text, and how many of them a text is counted in.
CELLS_A_TEXT, COUNTED_IN = 16, 4
#: Cells that are merged together, and the most there are: 128 MB, as one bit each. In a corpus of
#: over 67 million texts cells fill up, and more texts are shuffled than have copies.
SEGMENT, MOST_CELLS = 1 << 20, 1 << 30


def failed_alone(docs: DataFrame) -> DataFrame:
    """``doc_id, part, text_hash, fails``: the letters of the first four filters that a text fails."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fails = []
            for text, points in zip(batch.column("text"), pc.utf8_length(batch.column("text")).to_pylist()):
                body = text.as_py().encode()
                words = body.split()  # of bytes, it splits at ASCII white space alone
                fails.append(
                    "A" * (len(words) < LEAST_WORDS)
                    + "B" * (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words))
                    + "C" * (100 * (len(body) - len(body.translate(None, _CAPITALS))) > MOST_CAPITALS_PERCENT * points)
                    + "D" * (len(body.translate(None, SYMBOLS)) < len(body)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("doc_id", "part", "text_hash")), pa.array(fails, pa.string())],
                names=["doc_id", "part", "text_hash", "fails"])

    return _texts(docs).mapInArrow(giving_back(measure), "doc_id long, part string, text_hash long, fails string")


def _texts(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), text.alias("text"),
                       F.xxhash64(text).alias("text_hash"))


def _cells(hashes: pa.Array, cells: int) -> np.ndarray:
    """The cells that each text is counted in, a column for each text."""
    hashes = hashes.to_numpy().view(np.uint64)
    turns = np.arange(1, COUNTED_IN + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed(hashes + turns[:, None]) % np.uint64(cells)).astype(np.int64)


def _sketch(texts: DataFrame, cells: int) -> DataFrame:
    """``segment, repeated``: a bit for each cell that was counted more than once, merged over all tasks."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, times = np.unique(_cells(batch.column(0), cells), return_counts=True)
            segments, first = np.unique(found // SEGMENT, return_index=True)
            places = np.split((found % SEGMENT).astype("<u4"), first[1:])
            counts = np.split(times.clip(max=2).astype(np.uint8), first[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(segments), *(pa.array([x.tobytes() for x in parts[:len(segments)]], pa.binary())
                                       for parts in (places, counts))], names=["segment", "places", "counts"])

    def merge(packets: pa.Table) -> pa.Table:
        counters = np.zeros(SEGMENT, np.uint8)
        for places, counts in zip(packets.column("places"), packets.column("counts")):
            places = np.frombuffer(places.as_buffer(), "<u4")  # a packet names each place once
            counters[places] = (counters[places] + np.frombuffer(counts.as_buffer(), np.uint8)).clip(max=2)
        bits = np.packbits(counters > 1, bitorder="little").tobytes()
        return pa.table({"segment": packets.column("segment")[:1], "repeated": pa.array([bits])})

    packets = texts.select("text_hash").mapInArrow(count, "segment long, places binary, counts binary")
    return packets.groupBy("segment").applyInArrow(merge, "segment long, repeated binary")


class _Counts:
    """The merged counts as a task reads them from their folder."""

    def __init__(self, folder: str, cells: int):
        self._cells = cells
        self._bits = np.zeros(-(-cells // SEGMENT) * SEGMENT // 8, np.uint8)
        for block in stored_blocks(folder, 16):
            for segment, repeated in zip(block.column("segment").to_pylist(), block.column("repeated")):
                at = segment * SEGMENT // 8
                self._bits[at:at + SEGMENT // 8] = np.frombuffer(repeated.as_buffer(), np.uint8)

    def may_repeat(self, hashes: pa.Array) -> pa.Array:
        """False for texts that are certainly the only ones of their kind."""
        cell = _cells(hashes, self._cells)
        return pa.array((self._bits[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).all(axis=0))


def failures(docs: DataFrame) -> DataFrame:
    """``doc_id, part, fails``: a row for each document, with the letters of the filters it fails, in order.

    ``part`` is the source, and a NULL in source or text counts as empty. A row
    without a doc_id comes after all others when copies are looked for. Other
    columns are left out.
    """
    spark = with_package(docs.sparkSession)
    alone = stored(failed_alone(docs), "failed-alone")
    cells = min(MOST_CELLS, max(SEGMENT, CELLS_A_TEXT * alone.count()))
    folder = new_folder(spark, "text-counts")
    _sketch(alone, cells).write.parquet(folder)

    def only_possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _Counts(folder, cells)
        for batch in batches:
            yield batch.filter(counts.may_repeat(batch.column("text_hash"))).select(["doc_id", "text"])

    def told_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _Counts(folder, cells)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, counts.may_repeat(batch.column("text_hash"))],
                                             names=[*batch.schema.names, "may_repeat"])

    repeats = _texts(docs).select("doc_id", "text", "text_hash").mapInArrow(giving_back(only_possible), "doc_id long, text string")
    firsts = repeats.groupBy("text").agg(F.min("doc_id").alias("first_id")).select(
        "first_id", F.xxhash64("text").alias("first_hash"))
    told = alone.mapInArrow(giving_back(told_apart), "doc_id long, part string, text_hash long, fails string, may_repeat boolean")
    # Of the possible repeats, all that aren't the first of their text are copies.
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash"))
    copy = F.col("may_repeat") & F.col("first_hash").isNull()
    return told.join(firsts, is_first, "left").select(
        "doc_id", "part", F.concat("fails", F.when(copy, "E").otherwise("")).alias("fails"))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of all 120 orders, for each part of the corpus.

    Columns are ``part, filter_order, step`` and the counts of documents
    ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail its
    filter, but are gone already), ``unique_fails`` (they fail no other),
    ``good_lost`` and ``toxic_lost`` (removed by the step, with the label
    quality or toxic 1), and ``shapley``: what its filter removes in all orders
    together. Every part has all 600 rows. A document without labels is neither
    good nor toxic; one with several has what any of them says. An empty table
    has no rows.
    """
    known = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("long")).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("long")).alias("toxic"))
    sets = failures(docs).join(known, "doc_id", "left").groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("docs"), F.sum(F.coalesce("good", F.lit(0))).alias("good"),
        F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic"))
    steps = sets.groupBy("part").agg(F.collect_list(F.struct("fails", "docs", "good", "toxic")).alias("sets")).select(
        "part", "sets", F.explode(F.lit(["".join(order) for order in permutations(FILTERS)])).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    own = F.substring("filter_order", F.col("step"), F.lit(1))
    before = F.substring("filter_order", F.lit(1), F.col("step") - 1)

    def fails(s: Column) -> Column:
        return F.contains(s["fails"], own)

    def arrives(s: Column) -> Column:
        return F.call_function("translate", s["fails"], before, F.lit("")) == s["fails"]

    def total(when: Callable[[Column], Column], value: Callable[[Column], Column] = lambda s: s["docs"]) -> Column:
        return F.aggregate(F.filter("sets", when), F.lit(0).cast("long"), lambda sum_, s: sum_ + value(s))

    # A filter is the first of the n that a text fails in one of n orders.
    orders_won = F.lit(factorial(len(FILTERS)))
    return steps.select(
        "part", "filter_order", "step",
        total(lambda s: arrives(s) & ~fails(s)).alias("kept"),
        total(lambda s: arrives(s) & fails(s)).alias("removed"),
        total(lambda s: ~arrives(s) & fails(s)).alias("redundant"),
        total(lambda s: s["fails"] == own).alias("unique_fails"),
        total(lambda s: arrives(s) & fails(s), lambda s: s["good"]).alias("good_lost"),
        total(lambda s: arrives(s) & fails(s), lambda s: s["toxic"]).alias("toxic_lost"),
        total(fails, lambda s: (s["docs"] * orders_won / F.length(s["fails"])).cast("long")).alias("shapley"))
