"""Monthly resampling of irregular (weekly) observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def monthly_means(obs: DataFrame, keys: Sequence[str], date: str = "date",
                  value: str = "value") -> DataFrame:
    """Mean per series and calendar month, labelled at month end.

    Every month from a series' first to its last observed month gets a
    row, with ``observations`` (numeric values that month) and
    ``mean_value`` (NULL when there are none). The month spine is stepped
    from month starts and then moved to month ends, since stepping from a
    month end drifts (Feb 29 plus one month is Mar 29).
    """
    keys = list(keys)
    monthly = obs.groupBy(*keys, F.last_day(date).alias("date")).agg(
        F.count(value).alias("observations"), F.avg(value).alias("mean_value"))
    spans = monthly.groupBy(*keys).agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    spine = spans.select(*keys, F.explode(F.sequence(
        F.trunc("_first", "month"), F.trunc("_last", "month"),
        F.expr("INTERVAL 1 MONTH"))).alias("_start"))
    spine = spine.select(*keys, F.last_day("_start").alias("date"))
    out = spine.join(monthly, on=keys + ["date"], how="left")
    return out.select(*keys, "date",
                      F.coalesce(F.col("observations"), F.lit(0)).alias("observations"),
                      "mean_value")
