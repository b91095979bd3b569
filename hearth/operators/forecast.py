"""Forecast state, recursion and error metrics.

The recursive forecast is sequential in time but independent across
series. Each series is one state row (its latest changes, last price and
last date); the horizon loop only builds the plan, so all series advance
together in every step and no per-series job or driver loop exists.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions.dates import next_month_end
from hearth.operators.boosting import BoostedTreesModel
from hearth.operators.series import LAGS

# Months forecast ahead, and the number of latest changes that seed a series.
HORIZON = 12
SEED_LENGTH = 12
# Weights of the fixed linear change model on lag_1, lag_3, lag_6 and lag_12.
FIXED_MODEL_WEIGHTS = (0.5, 0.25, 0.125, 0.0625)
# Floor of the MAPE divisor (the float64 machine epsilon).
MAPE_EPSILON = 2.220446049250313e-16

PATH_TYPE = T.ArrayType(T.StructType([
    T.StructField("step", T.IntegerType(), False),
    T.StructField("forecast_date", T.DateType(), True),
    T.StructField("predicted_change", T.DoubleType(), True),
    T.StructField("predicted_zhvi", T.DoubleType(), True),
]))


def series_state(seed: DataFrame, keys: Sequence[str], date: str = "date",
                 value: str = "zhvi_value", change: str = "pct_change") -> DataFrame:
    """One row per seeded series: ``changes`` (its seed changes, oldest
    first), ``last_price`` and ``last_date`` of its latest seed row.
    Groups hold at most the seed length of rows."""
    return seed.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(date, change))),
                    lambda s: s[change]).alias("changes"),
        F.max_by(value, date).alias("last_price"),
        F.max(date).alias("last_date"))


def lag_feature(history: Column, k: int) -> Column:
    """The k-th latest change of a history array."""
    return F.element_at(history, -k)


def fixed_linear_change(history: Column, month: Column | None = None) -> Column:
    """0.5*lag_1 + 0.25*lag_3 + 0.125*lag_6 + 0.0625*lag_12, in doubles."""
    terms = [F.lit(w) * lag_feature(history, k) for w, k in zip(FIXED_MODEL_WEIGHTS, LAGS)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def recurse_with_expression(state: DataFrame, keys: Sequence[str],
                            predict: Callable[[Column, Column], Column],
                            horizon: int = HORIZON) -> DataFrame:
    """Recursive forecast for a model written as a column expression of
    (history, month). The whole horizon folds inside one ``aggregate``
    per row, so it runs in a single narrow stage.

    Output: keys..., step, forecast_date, predicted_change, predicted_zhvi.
    """
    init = F.struct(
        F.col("changes").alias("hist"),
        F.col("last_price").alias("price"),
        F.col("last_date").alias("date"),
        F.array().cast(PATH_TYPE).alias("path"))

    def step(acc: Column, s: Column) -> Column:
        target = next_month_end(acc["date"])
        change = predict(acc["hist"], F.month(target))
        price = acc["price"] * (F.lit(1.0) + change)
        return F.struct(
            F.array_append(acc["hist"], change).alias("hist"),
            price.alias("price"),
            target.alias("date"),
            F.array_append(acc["path"], F.struct(
                s.cast("int").alias("step"), target.alias("forecast_date"),
                change.alias("predicted_change"), price.alias("predicted_zhvi"))).alias("path"))

    folded = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step)
    return state.select(*keys, F.inline(folded["path"]))


def recurse_with_model(state: DataFrame, keys: Sequence[str], model, id_col: str,
                       horizon: int = HORIZON, features_col: str = "features") -> DataFrame:
    """Recursive forecast with fitted boosted trees or any Spark ML regressor.

    Boosted trees predict a series' whole path at once. For others, each step assembles (id, lag_1, lag_3, lag_6, lag_12, month) from the
    state arrays, scores all series at once with ``model.transform`` and
    appends the prediction to the history and the output path. The loop
    builds a chain of narrow projections; nothing is collected.
    """
    from pyspark.ml.feature import VectorAssembler

    if id_col not in keys:
        raise ValueError(f"{id_col} must be one of the keys")
    if isinstance(model, BoostedTreesModel):
        ahead = model.changes_ahead(F.col(id_col), F.col("changes"), F.month("last_date"), LAGS, horizon)
        # The history grows by a change with each step.
        return recurse_with_expression(state.withColumn("_ahead", ahead), keys, lambda history, month: F.get(
            F.col("_ahead"), F.size(history) - F.size("changes")), horizon)
    assembler = VectorAssembler(
        inputCols=[id_col] + [f"lag_{k}" for k in LAGS] + ["month"], outputCol=features_col)
    pred_col = model.getOrDefault("predictionCol")
    cur = state.select(*keys, F.col("changes").alias("_hist"),
                       F.col("last_price").alias("_price"), F.col("last_date").alias("_date"),
                       F.array().cast(PATH_TYPE).alias("_path"))
    for s in range(1, horizon + 1):
        target = next_month_end(F.col("_date"))
        feats = cur.select(
            "*", *[lag_feature(F.col("_hist"), k).alias(f"lag_{k}") for k in LAGS],
            F.month(target).alias("month"), target.alias("_target"))
        scored = model.transform(assembler.transform(feats))
        change = F.col(pred_col).cast("double")
        price = F.col("_price") * (F.lit(1.0) + change)
        cur = scored.select(
            *keys,
            F.array_append("_hist", change).alias("_hist"),
            price.alias("_price"),
            F.col("_target").alias("_date"),
            F.array_append("_path", F.struct(
                F.lit(s).alias("step"), F.col("_target").alias("forecast_date"),
                change.alias("predicted_change"), price.alias("predicted_zhvi"))).alias("_path"))
    return cur.select(*keys, F.inline("_path"))


def holdout_metrics(scored: DataFrame, label: str = "pct_change",
                    prediction: str = "prediction", naive: str = "lag_1") -> list[Column]:
    """MAE, MAPE and the two naive baselines as aggregate columns."""
    err = F.abs(F.col(label) - F.col(prediction))
    return [
        F.avg(err).alias("mae"),
        F.avg(err / F.greatest(F.abs(F.col(label)), F.lit(MAPE_EPSILON))).alias("mape"),
        F.avg(F.abs(F.col(label))).alias("zero_mae"),
        F.avg(F.abs(F.col(label) - F.col(naive))).alias("naive_mae"),
    ]
