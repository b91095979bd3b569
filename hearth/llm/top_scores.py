"""The k rows of highest inner product with each query, exactly, by a uniform threshold.

Coordinates are cut into LISTS groups, and a score is the sum of its partial
scores, one for each group. Three phases find the top k:

1. Every task ranks its rows by each partial score, adds up the scores of
   those that lead a list, and hands in the k best. The k-th best of all that
   is handed in for a query is its cutoff: k rows are known to reach it.
2. A row can't reach the cutoff unless some partial score reaches its share,
   the cutoff divided by LISTS. With the cutoffs at hand, tasks collect these
   rows only.
3. The other partial scores of what was collected are added, rows below the
   cutoff go, and the few that are left are ranked.

Queries are a stored table that tasks read a block at a time, so neither they
nor the rows are ever held whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.shared import giving_back, new_folder, stored_blocks, with_package

LISTS = 2
#: Bytes of vectors that a task holds while it goes through the queries.
HELD_BYTES = 32 << 20
QUERIES_TOGETHER, ROWS_TOGETHER = 256, 4096
#: Whole numbers up to this are exact in double precision.
_EXACT = 2.0 ** 53

_FOUND = "query_id long, vec_id long, score long"


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """A row for each list, filled up with zeros."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(column)), sizes), place] = column.flatten().to_numpy()
    return out


def _partial_scores(queries: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    most = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1]
    if most >= _EXACT:
        queries, rows = queries.astype(np.longdouble), rows.astype(np.longdouble)
    return [q @ r.T for q, r in zip(np.array_split(queries, LISTS, axis=1), np.array_split(rows, LISTS, axis=1))]


def _leaders(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest scores of each row; of equal ones the first."""
    scores, found = scores.copy(), np.empty((len(scores), k), np.int64)
    for i in range(k):
        found[:, i] = scores.argmax(axis=1)
        np.put_along_axis(scores, found[:, i:i + 1], -np.inf, axis=1)
    return found


def _local_lists(block: dict[str, np.ndarray], ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Phase 1: the k best of the rows that lead a list, as (query, row id, score)."""
    asked = len(block["vec_id"])
    best_ids, best = np.zeros((asked, 0), np.int64), np.zeros((asked, 0))
    for at in range(0, len(ids), ROWS_TOGETHER):
        some = ids[at:at + ROWS_TOGETHER]
        partial = _partial_scores(block["values"], rows[at:at + ROWS_TOGETHER])
        own = block["vec_id"][:, None] == some
        leading = np.full(own.shape, -np.inf, partial[0].dtype)
        total, n = sum(partial), min(k, len(some))
        for scores in partial:
            scores[own] = -np.inf
            found = _leaders(scores, n)
            np.put_along_axis(leading, found, np.take_along_axis(total, found, axis=1), axis=1)
        leading[own] = -np.inf
        found = _leaders(leading, n)
        best_ids = np.hstack([best_ids, some[found]])
        best = np.hstack([best, np.take_along_axis(leading, found, axis=1)])
        order = np.lexsort((best_ids, -best), axis=-1)[:, :k]
        best_ids, best = (np.take_along_axis(x, order, axis=1) for x in (best_ids, best))
    query, place = np.nonzero(best > -np.inf)
    return query, best_ids[query, place], best[query, place]


def _sufficient_rows(block: dict[str, np.ndarray], ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Phases 2 and 3: rows that reach the cutoff's share in some list, and then the cutoff itself."""
    cutoff, last = block["cutoff"][:, None], block["last_id"][:, None]
    out = []
    for at in range(0, len(ids), ROWS_TOGETHER):
        some = ids[at:at + ROWS_TOGETHER]
        partial = _partial_scores(block["values"], rows[at:at + ROWS_TOGETHER])
        query, row = np.nonzero(np.logical_or.reduce([scores * LISTS >= cutoff for scores in partial]))
        score = sum(scores[query, row] for scores in partial)
        least, id_ = cutoff[query, 0], some[row]
        stays = ((score > least) | ((score == least) & (id_ <= last[query, 0]))) & (block["vec_id"][query] != id_)
        out.append((query[stays], id_[stays], score[stays]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _scan(rows: DataFrame, queries: DataFrame, width: int, k: int,
          phase: Callable[..., tuple[np.ndarray, ...]]) -> DataFrame:
    """Runs a phase for every block of queries over the rows of each task."""
    folder = new_folder(rows.sparkSession, "queries")
    queries.write.parquet(folder)

    def compared(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.concatenate([b.column(0).to_numpy() for b in held])
        values = np.concatenate([_matrix(b.column(1), width) for b in held])
        order = np.argsort(ids, kind="stable")  # so that the first of equal scores has the smallest id
        ids, values = ids[order], values[order]
        for batch in stored_blocks(folder, QUERIES_TOGETHER):
            block = {name: batch.column(name).to_numpy() for name in batch.schema.names if name != "values"}
            query, row, score = phase(block | {"values": _matrix(batch.column("values"), width)}, ids, values, k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(block["vec_id"][query]), pa.array(row), pa.array(score.astype(np.int64))],
                names=["query_id", "vec_id", "score"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += 8 * width * batch.num_rows
            if size >= HELD_BYTES:
                yield from compared(held)
                held, size = [], 0
        if size:
            yield from compared(held)

    return rows.mapInArrow(giving_back(scan), _FOUND)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_scores(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k rows of highest inner product with each query.

    Both tables have ``vec_id`` and ``values``, an array of whole numbers;
    scores have to fit 64 bits. Equal scores rank by vec_id. A query isn't
    compared with rows of its own vec_id; of queries that share one, that with
    the least values is asked. Rows take no part if vec_id or values is NULL, or
    if values holds NULL, NaN or an infinite number. Of vectors of unequal length
    the shorter counts as filled up with zeros. With fewer than k other rows a
    query gets them all; an empty table gives no rows.
    """
    with_package(rows.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("values", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return df.select(F.col("vec_id").cast("long"), F.col("values").cast("array<double>").alias("values")).where(
            F.col("vec_id").isNotNull() & finite)

    rows = usable(rows)
    asked = usable(queries).groupBy("vec_id").agg(F.min("values").alias("values"))
    width = max(df.agg(F.max(F.size("values"))).first()[0] or 0 for df in (rows, asked)) or 1
    lists = _ranked(_scan(rows, asked, width, k, _local_lists), k)
    cutoffs = lists.where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("cutoff"), F.col("vec_id").alias("last_id"))
    # A query without a k-th row has no cutoff: it keeps all there are.
    bounded = asked.join(cutoffs, "vec_id", "left").select(
        "vec_id", "values", F.coalesce("cutoff", F.lit(float("-inf"))).alias("cutoff"),
        F.coalesce("last_id", F.lit(0)).alias("last_id"))
    return _ranked(_scan(rows, bounded, width, k, _sufficient_rows), k).select("query_id", "rank", "vec_id", "score")
