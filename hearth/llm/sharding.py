"""Shards of near-equal size by histogram sort, with built-in functions only.

Rows are ordered by a hashed key and shards are ranges of it. The bounds
are found without sorting: each pass sums the exact bytes of all rows under
ever longer key prefixes, only where a bound is still open, until the bytes
below every bound are within tolerance of its share. Rows then move once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.numbering import numbered
from hearth.llm.shared import stored

#: Hexadecimal digits by which a pass looks closer: 256 sums for each open bound.
STEP = 2


def _hex(columns: Sequence[str]) -> Column:
    return F.lpad(F.hex(F.xxhash64(*columns)), 16, "0")


def find_bounds(keyed: DataFrame, shards: int, tolerance: float) -> list[str]:
    """The lower bounds of shards 1, 2, ... over columns ``_key, _size``.

    What reaches the driver is at most 256 sums for each shard and pass.
    """
    total = keyed.agg(F.sum("_size")).first()[0] or 0
    targets = [total * i / shards for i in range(1, shards)]
    bounds: dict[int, str] = {}
    open_at = {"": (0, list(range(len(targets))))}  # prefix -> bytes below it, bounds inside it
    for length in range(STEP, 32 + STEP, STEP):
        rows = keyed if "" in open_at else keyed.where(
            F.substring("_key", 1, length - STEP).isin(*open_at))
        sums = rows.groupBy(F.substring("_key", 1, length).alias("p")).agg(
            F.sum("_size").alias("b"), F.count(F.lit(1)).alias("n"))
        cells: dict[str, list[tuple[str, int, int]]] = {}
        for r in sums.orderBy("p").collect():
            cells.setdefault(r.p[:-STEP], []).append((r.p, r.b, r.n))
        deeper: dict[str, tuple[int, list[int]]] = {}
        for prefix, (below, inside) in open_at.items():
            for cell, size, rows_in in cells.get(prefix, []):
                here = [i for i in inside if below <= targets[i] < below + size]
                for i in here:
                    to_start, to_end = targets[i] - below, below + size - targets[i]
                    if min(to_start, to_end) > tolerance * total / shards and rows_in > 1 and length < 32:
                        deeper.setdefault(cell, (below, []))[1].append(i)
                    else:
                        # "g" sorts behind every digit: the bound lies behind the cell.
                        bounds[i] = cell if to_start <= to_end else cell + "g"
                below += size
        open_at = deeper
        if not open_at:
            break
    return [bounds.get(i, "g") for i in range(len(targets))]


def _shard_of(key: Column, bounds: Sequence[str], first: int = 0) -> Column:
    """The number of bounds at or below the key, by binary search."""
    if not bounds:
        return F.lit(first)
    mid = len(bounds) // 2
    return F.when(key < bounds[mid], _shard_of(key, bounds[:mid], first)).otherwise(
        _shard_of(key, bounds[mid + 1:], first + mid + 1))


def balanced_shards(df: DataFrame, size: str, group: Sequence[str], unique: Sequence[str],
                    shards: int, tolerance: float = 0.005) -> DataFrame:
    """Adds ``shard``, 0 to shards - 1, and ``slot``, the row's gapless place in it.

    ``size`` is a column of non-negative bytes (NULL: 0). Rows equal in
    ``group`` are neighbours, and stay in one shard unless that would put a
    shard off its share by more than ``tolerance``; ``unique`` tells them
    apart. Rows equal in both can't be parted. An empty table stays empty,
    and with fewer rows than shards some shards are empty. Columns named
    ``shard`` or ``slot`` are replaced.
    """
    kept = df.drop("shard", "slot")
    keyed = stored(kept.withColumn("_key", F.concat(_hex(group), _hex(unique)))
                   .withColumn("_size", F.coalesce(F.col(size), F.lit(0)).cast("long")), "shard-keys")
    bounds = sorted(find_bounds(keyed.select("_key", "_size"), shards, tolerance))
    placed = keyed.withColumn("shard", _shard_of(F.col("_key"), bounds).cast("int"))
    return numbered(placed, ["shard"], F.xxhash64(*unique), [F.col("_key")],
                    "slot").drop("_key", "_size")
