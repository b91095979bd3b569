"""Numbering the rows of groups, however large a group is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one group that are numbered together, about.
ROWS_TOGETHER = 10_000


def numbered(df: DataFrame, keys: Sequence[str], spread: Column, order: Sequence[Column],
             into: str) -> DataFrame:
    """Adds ``into``: 0, 1, 2 ... without a gap within each group of ``keys``.

    ``df`` is read three times, so it should be a stored table, and its keys
    are never NULL. Rows are dealt by the hash ``spread`` into as many parts as
    the whole table needs, so a group that holds most rows is the work of many
    tasks. Each part of a group is numbered for itself and starts where the
    parts before it end. Only counts are gathered, never rows.
    """
    keys = list(keys)
    parts = 1 + df.count() // ROWS_TOGETHER
    cut = df.withColumn("_part", F.pmod(spread, F.lit(parts)).cast("int"))
    sizes = cut.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys, "_part").orderBy(*order)
    return (cut.withColumn("_row", F.row_number().over(within) - 1)
            .join(starts, [*keys, "_part"])
            .withColumn(into, (F.col("_start") + F.col("_row")).cast("long"))
            .drop("_part", "_row", "_start"))
