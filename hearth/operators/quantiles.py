"""Exact and approximate per-group quantiles that scale to hot groups.

``exact_median`` never gathers a whole group in one place. A first pass
finds, per group, the count and a narrow value bracket around the middle
ranks with Spark's mergeable quantile sketch (``percentile_approx``, whose
rank error is at most n / accuracy). A second pass counts, per group, the
values below the bracket and keeps only the values inside it, which is a
small share of the group whatever its size. The middle values are then
picked from that short sorted list. Both passes are ordinary map-side
combined aggregations, so a state holding a third of all regions costs no
more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketch accuracy of the bracket pass; the rank error is at most n / accuracy.
BRACKET_ACCURACY = 100_000
# Groups of so few values may be sorted in one place.
SMALL_GROUP = 10_000


def exact_median(df: DataFrame, keys: Sequence[str], value: str,
                 accuracy: int = BRACKET_ACCURACY) -> DataFrame:
    """For groups as few as states and months, however many rows they have:
    keys..., n (non-NULL values), median (mean of the two middle values
    for an even n), mean. NULL values are ignored."""
    keys = list(keys)
    vals = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    # Middle ranks are at q = 0.5; widen by two rank errors on either side.
    margin = 2.0 / accuracy
    bracket = vals.groupBy(*keys).agg(
        F.percentile_approx("_v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)],
                            accuracy).alias("_br"))
    bracket = bracket.select(*keys, F.get("_br", 0).alias("_lo"), F.get("_br", 1).alias("_hi"))
    # One row for each group, against all values on the other side.
    joined = vals.join(F.broadcast(bracket), on=keys, how="inner")
    v, lo, hi = F.col("_v"), F.col("_lo"), F.col("_hi")
    # Only values strictly inside the bracket are kept; ties at either end
    # are counted, never collected, so a group of equal values stays cheap.
    # The bracket ends depend only on the group, so they ride as keys.
    out = joined.groupBy(*keys, "_lo", "_hi").agg(
        F.count("_v").alias("n"),
        F.avg("_v").alias("mean"),
        F.count_if(v <= lo).alias("_le_lo"),
        F.count_if(v < hi).alias("_lt_hi"),
        F.array_sort(F.collect_list(F.when((v > lo) & (v < hi), v))).alias("_mid"))

    def at_rank(rank: Column) -> Column:
        return (F.when(rank <= F.col("_le_lo"), F.col("_lo"))
                 .when(rank > F.col("_lt_hi"), F.col("_hi"))
                 .otherwise(F.get(F.col("_mid"), (rank - F.col("_le_lo") - 1).cast("int"))))

    lo_rank = F.floor((F.col("n") + 1) / 2).cast("long")      # 1-based middle ranks
    hi_rank = F.floor(F.col("n") / 2 + 1).cast("long")
    median = (at_rank(lo_rank) + at_rank(hi_rank)) / 2
    return out.select(*keys, "n", median.alias("median"), "mean")


def exact_quantile(df: DataFrame, keys: Sequence[str], value: str, q: float, accuracy: int = BRACKET_ACCURACY,
                   small: int = SMALL_GROUP) -> DataFrame:
    """keys..., n (non-NULL values) and quantile, for groups as few as steps and months.

    The quantile lies at position 1 + q * (n - 1) of the values in ascending
    order, on the straight line between its neighbours. Groups of up to ``small``
    values are sorted whole; of larger ones only the values about that position,
    as in :func:`exact_median`.
    """
    keys = list(keys)
    vals = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    # Wide enough for the sketch's error and for both neighbours.
    margin = 2.0 / accuracy + 2.0 / small
    bracket = vals.groupBy(*keys).agg(
        F.count("_v").alias("n"),
        F.percentile_approx("_v", [max(0.0, q - margin), min(1.0, q + margin)], accuracy).alias("_br"))
    whole = F.col("n") <= small
    bracket = bracket.select(
        *keys, "n", F.when(whole, float("-inf")).otherwise(F.get("_br", 0)).alias("_lo"),
        F.when(whole, float("inf")).otherwise(F.get("_br", 1)).alias("_hi"))
    v, lo, hi = F.col("_v"), F.col("_lo"), F.col("_hi")
    # One row for each group, against all values on the other side. Ties at the ends are counted, not gathered.
    out = vals.join(F.broadcast(bracket), on=keys).groupBy(*keys, "n", "_lo", "_hi").agg(
        F.count_if(v <= lo).alias("_below"), F.count_if(v < hi).alias("_inside"),
        F.array_sort(F.collect_list(F.when((v > lo) & (v < hi), v))).alias("_mid"))

    def at(rank: Column) -> Column:
        return (F.when(rank <= F.col("_below"), lo).when(rank > F.col("_inside"), hi)
                .otherwise(F.get("_mid", (rank - F.col("_below") - 1).cast("int"))))

    position = 1 + F.lit(q) * (F.col("n") - 1)
    first = F.floor(position)
    low, high = at(first), at(F.least(first + 1, F.col("n")))
    return out.select(*keys, "n", (low + (position - first) * (high - low)).alias("quantile"))


def approx_quantiles(values: Column, probs: Sequence[float], accuracy: int = 10_000) -> Column:
    """percentile_approx with a stated rank error of at most 1 / accuracy."""
    return F.percentile_approx(values, list(probs), accuracy)
