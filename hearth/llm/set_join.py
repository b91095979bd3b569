"""Similar sets among any number of them, met through their rarest elements.

Two similar sets share so many elements that they can't differ in all of
their rarest ones. How many of these must be looked at follows from the sizes
of both sets. Only sets that meet in such an element are compared, so that
what all sets have in common, a template for instance, brings none together.
Spark joins the elements, so a group of like sets is the work of many tasks.

Texts made from one template by small changes still meet often without being
similar. So each set also has a mark of 256 bits, in which an element flips one.
Two sets differ in at least as many elements as their marks do in bits, which
clears most of these pairs before any set is moved. The join still looks at the
marks of all pairs that share a rare element, which for a very large group of
such texts is many comparisons of a few numbers each.

How rare an element is, is read from a table of fixed size that counts
elements by their last bits. Any order would find every pair; this one only
makes meetings few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.shared import giving_back, new_folder, stored, stored_blocks

#: Counters for elements; 8 MB in a task.
CELLS = 1 << 20
#: Elements that a task hands on together, about.
_TOGETHER = 1 << 18
#: Columns that hold a set's mark, 64 bits each.
MARKS = ("mark0", "mark1", "mark2", "mark3")
_OF_SET = ("id", "root", "size", *MARKS)
#: Room for rounding in bounds; it lets more pairs through, never fewer.
_ROUNDING = 1e-6


def _elements(value: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.uint32)


def _counted(sets: DataFrame) -> str:
    """The folder of a table ``cell, n``: how many elements each counter has met."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros(CELLS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                np.add.at(met, _elements(value) % CELLS, 1)
        cells = np.flatnonzero(met)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(met[cells])], names=["cell", "n"])

    folder = new_folder(sets.sparkSession, "element-counts")
    sets.select("elements").mapInArrow(giving_back(count), "cell long, n long").groupBy("cell").agg(
        F.sum("n").alias("n")).write.parquet(folder)
    return folder


def rarest(sets: DataFrame, similarity: float) -> DataFrame:
    """``element, place, id, root, size`` and MARKS: as many of each set's rarest elements, from
    place 0 on, as a similar set that is no larger must share one of."""
    folder = _counted(sets)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros(CELLS, np.int64)
        for block in stored_blocks(folder, CELLS):
            met[block.column("cell").to_numpy()] = block.column("n").to_numpy()

        def rows(found: list[np.ndarray], owners: list[tuple[int, ...]]) -> pa.RecordBatch:
            counts = [len(x) for x in found]
            places = [np.arange(n, dtype=np.int64) for n in counts]
            owned = np.repeat(np.array(owners, np.int64), counts, axis=0)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in (found, places)] + [pa.array(column) for column in owned.T],
                names=["element", "place", *_OF_SET])

        for batch in batches:
            found, owners, held = [], [], 0
            for i, root, value in zip(*(batch.column(name) for name in ("id", "root", "elements"))):
                mine = _elements(value)
                first = np.lexsort((mine, met[mine % CELLS]))[:int(len(mine) * (1 - similarity) + _ROUNDING) + 1]
                found.append(mine[first].astype(np.int64))
                flipped = np.packbits(np.bincount(mine >> 24, minlength=256) & 1).view(np.int64)
                owners.append((i.as_py(), root.as_py(), len(mine), *flipped.tolist()))
                held += len(first)
                if held >= _TOGETHER:
                    yield rows(found, owners)
                    found, owners, held = [], [], 0
            if found:
                yield rows(found, owners)

    return sets.select("id", "root", "elements").mapInArrow(
        giving_back(choose), ", ".join(f"{name} long" for name in ("element", "place", *_OF_SET)))


def meeting_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs ``a < b`` of ids that may be similar; no similar pair of different roots is missing.

    ``sets`` is a stored table of ``id, root, elements``: different 32-bit
    numbers as bytes, one or more. Sets of one root are not paired.
    """
    shown = stored(rarest(sets, similarity), "rare-elements")
    several = shown.groupBy("element").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    entries = stored(shown.join(several, "element", "left_semi"), "shared-elements")
    # Sets of s and t elements are similar if they share (s + t) * part or more.
    part = similarity / (1 + similarity)

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("element", *[F.col(c).alias(f"{c}_{name}") for c in ("place", *_OF_SET)])

    # Of two sets, the smaller one needs to show fewer of its elements.
    small = side(entries.where(F.col("place") <= F.col("size") * (1 - 2 * part) + _ROUNDING), "a")
    both = F.col("size_a") + F.col("size_b")
    shared = part * both - _ROUNDING
    apart = sum((F.bit_count(F.col(f"{m}_a").bitwiseXOR(F.col(f"{m}_b"))) for m in MARKS), F.lit(0))
    met = small.join(side(entries, "b").withColumnRenamed("element", "same"), (
        (F.col("element") == F.col("same")) & (F.col("root_a") != F.col("root_b"))
        & ((F.col("size_a") < F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("id_a") < F.col("id_b"))))
        & (F.col("size_a") + _ROUNDING >= similarity * F.col("size_b"))
        & (F.col("place_a") + shared <= F.col("size_a")) & (F.col("place_b") + shared <= F.col("size_b"))
        & (apart <= both - 2 * shared)))
    return met.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()
