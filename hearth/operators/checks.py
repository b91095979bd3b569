"""Table checks that stand in for database constraints.

Parquet tables enforce neither keys, NOT NULL nor foreign keys, so every
load runs these first. Each returns the offending rows; an empty result
means the rule holds, and :func:`require_empty` turns a non-empty one into
an error before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class CheckFailed(ValueError):
    """A load was refused because its input breaks a table rule."""


def _key_text(df: DataFrame, col: str):
    c = F.col(col)
    if isinstance(df.schema[col].dataType, T.DateType):
        c = F.date_format(c, "yyyy-MM-dd")
    return F.coalesce(c.cast("string"), F.lit(""))


def duplicate_keys(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows: table_name, key_columns,
    key_value (values joined by '|', dates as yyyy-MM-dd, NULL as ''),
    occurrences. The count is a map-side combined aggregate."""
    counted = df.groupBy(*keys).count().where(F.col("count") > 1)
    return counted.select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        F.concat_ws("|", *[_key_text(df, k) for k in keys]).alias("key_value"),
        F.col("count").alias("occurrences"))


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per required column: table_name, column_name, null_rows.
    All columns are counted in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(c).cast("long").alias("null_rows"))
        for c in columns])))


def missing_references(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact key values absent from the dimension, with their row counts.
    A NULL key counts as missing. The fact is pre-aggregated per key before
    the anti join, so the join sees one row per key."""
    per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return per_key.join(dim.select(key).distinct(), on=key, how="left_anti")


def require_empty(report: DataFrame, what: str) -> None:
    """Raises :class:`CheckFailed` when a check report has any row."""
    bad = report.limit(5).collect()
    if bad:
        raise CheckFailed(f"{what}: {[r.asDict() for r in bad]}")


def require_no_nulls(df: DataFrame, table: str, columns: Sequence[str]) -> None:
    require_empty(null_counts(df, table, columns).where(F.col("null_rows") > 0),
                  f"{table}: NULL in required column")


def validate_load(df: DataFrame, table: str, keys: Sequence[str],
                  dim: DataFrame | None = None, fk: str | None = None) -> None:
    """Key unique, key not NULL and, for facts, key present in the dimension."""
    require_no_nulls(df, table, keys)
    require_empty(duplicate_keys(df, table, keys), f"{table}: duplicate key")
    if dim is not None and fk is not None:
        require_empty(missing_references(df, dim, fk), f"{table}: unknown {fk}")
