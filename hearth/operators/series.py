"""Monthly change and lag features.

Two forms of the same rules:

* array expressions over a packed series (one row per region), used for
  the wide releases, where every month column is a row of the series;
* window functions over long rows keyed by series, used for the stored
  fact, where rows are (key, date, value).

Rules: a change is ``value / previous value - 1`` against the previous
row, whatever the gap; it is NULL when either value is NULL or the
previous is 0, so a NULL price removes its own change and the next.
Rows without a change are dropped; lags then count the remaining rows,
not months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.numbers import growth, nan_to_null

# Lags of the monthly change used as model features, in rows.
LAGS = (1, 3, 6, 12)


# ---- packed series (array<struct<date, value>>) ---------------------------

def shifted(arr: Column, k: int, dtype: str = "double") -> Column:
    """The array moved ``k`` places later: element i is ``arr[i - k]``,
    NULL for the first ``k``. Pairing an array with shifted copies of
    itself evaluates each array once per row, where indexing a computed
    array inside a lambda would recompute it for every element."""
    head = F.array_repeat(F.lit(None).cast(dtype), k)
    return F.concat(head, F.slice(arr, 1, F.greatest(F.size(arr) - k, F.lit(0))))


def valid_changes(series: Column) -> Column:
    """array<struct<date, value, prev_value, pct_change>> of the valid
    changes of a packed series, in date order."""
    prev = shifted(F.transform(series, lambda s: s["value"]), 1)
    pairs = F.arrays_zip(series.alias("s"), prev.alias("p"))
    steps = F.transform(pairs, lambda e: F.struct(
        e["s"]["date"].alias("date"),
        e["s"]["value"].alias("value"),
        e["p"].alias("prev_value"),
        growth(e["s"]["value"], e["p"]).alias("pct_change")))
    return F.filter(steps, lambda s: s["pct_change"].isNotNull())


def lagged_changes(changes: Column, lags: Sequence[int] = LAGS) -> Column:
    """Training rows from valid changes: each change with the changes of
    the k-th preceding valid row (k in ``lags``) and its calendar month;
    rows lacking any lag are dropped."""
    longest = max(lags)
    pct = F.transform(changes, lambda c: c["pct_change"])
    zipped = F.arrays_zip(changes.alias("c"), *[shifted(pct, k).alias(f"lag_{k}") for k in lags])
    rows = F.transform(zipped, lambda e: F.struct(
        e["c"]["date"].alias("date"),
        e["c"]["value"].alias("value"),
        e["c"]["pct_change"].alias("pct_change"),
        *[e[f"lag_{k}"].alias(f"lag_{k}") for k in lags],
        F.month(e["c"]["date"]).alias("month")))
    return F.filter(rows, lambda r: r[f"lag_{longest}"].isNotNull())


def latest(arr: Column, n: int) -> Column:
    """The last ``n`` elements (all of them when shorter), in order."""
    return F.slice(arr, F.greatest(F.size(arr) - (n - 1), F.lit(1)), F.lit(n))


# ---- long rows ------------------------------------------------------------

def with_changes(df: DataFrame, keys: Sequence[str], date: str = "date",
                 value: str = "zhvi_value", keep_invalid: bool = False) -> DataFrame:
    """Adds prev_date, prev_value and pct_change per series; by default
    keeps only rows with a valid change."""
    w = Window.partitionBy(*keys).orderBy(date)
    out = (df.withColumn(value, nan_to_null(F.col(value)))
             .withColumn("prev_date", F.lag(date).over(w))
             .withColumn("prev_value", F.lag(value).over(w))
             .withColumn("pct_change", growth(F.col(value), F.col("prev_value"))))
    return out if keep_invalid else out.where(F.col("pct_change").isNotNull())


def with_lags(changes: DataFrame, keys: Sequence[str], date: str = "date",
              lags: Sequence[int] = LAGS) -> DataFrame:
    """Adds lag_k of pct_change over the remaining rows and the calendar
    month, then drops rows lacking any lag. Same partitioning and order as
    :func:`with_changes`, so Spark reuses its exchange and sort."""
    w = Window.partitionBy(*keys).orderBy(date)
    out = changes.select(
        "*", *[F.lag("pct_change", k).over(w).alias(f"lag_{k}") for k in lags])
    out = out.withColumn("month", F.month(date))
    return out.dropna(subset=[f"lag_{k}" for k in lags])


def latest_rows(df: DataFrame, keys: Sequence[str], date: str, n: int,
                position: str | None = None) -> DataFrame:
    """Each series' ``n`` latest rows; optional 1-based position from the
    latest. Spark plans this as a per-partition group limit before and
    after the shuffle."""
    w = Window.partitionBy(*keys).orderBy(F.col(date).desc())
    out = df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= n)
    if position:
        return out.withColumnRenamed("_pos", position)
    return out.drop("_pos")
