"""Streaming jobs over macro envelopes and stored home-value rows.

The jobs over a data folder keep their sink and progress in the place that
:func:`~hearth.sources.warehouse.place` gives, so a later call goes on where
the last one ended.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hearth.operators.resample import monthly_means
from hearth.plans.accuracy import usable, with_steps
from hearth.plans.loads import ALL_HOMES
from hearth.plans.macro import observations
from hearth.session import ship_package
from hearth.sources.macro import MACRO_SERIES_SCHEMA
from hearth.sources.tables import read_table, table_path
from hearth.sources.warehouse import place
from hearth.streaming.sinks import BatchSink

HISTORY_SCHEMA = T.StructType([
    T.StructField("metro_id", T.LongType(), True),
    T.StructField("date", T.DateType(), True),
    T.StructField("home_type", T.StringType(), True),
    T.StructField("zhvi_value", T.DoubleType(), True),
])

MONTHLY_MEANS_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType(), True),
    T.StructField("date", T.DateType(), True),
    T.StructField("observations", T.LongType(), True),
    T.StructField("mean_value", T.DoubleType(), True),
])

SERIES_STATE_SCHEMA = T.StructType([
    T.StructField("metro_id", T.LongType(), True),
    T.StructField("home_type", T.StringType(), True),
    T.StructField("rows", T.LongType(), True),
    T.StructField("prices", T.LongType(), True),
    T.StructField("first_date", T.DateType(), True),
    T.StructField("last_date", T.DateType(), True),
    T.StructField("last_price", T.DoubleType(), True),
])

FORECAST_ERRORS_SCHEMA = T.StructType([
    T.StructField("metro_id", T.LongType(), True),
    T.StructField("model_version", T.StringType(), True),
    T.StructField("forecast_date", T.DateType(), True),
    T.StructField("step", T.IntegerType(), True),
    T.StructField("predicted_zhvi", T.DoubleType(), True),
    T.StructField("actual", T.DoubleType(), True),
    T.StructField("start", T.DoubleType(), True),
])

CHANGE_EVENTS_SCHEMA = T.StructType([
    T.StructField("metro_id", T.LongType(), True),
    T.StructField("home_type", T.StringType(), True),
    T.StructField("version", T.LongType(), True),
    T.StructField("date", T.DateType(), True),
    T.StructField("prev_date", T.DateType(), True),
    T.StructField("pct_change", T.DoubleType(), True),
])

# Per-series state of the change stream: its prices so far by date, and
# how often it was revised.
CHANGE_STATE_SCHEMA = T.StructType([
    T.StructField("dates", T.ArrayType(T.DateType()), True),
    T.StructField("prices", T.ArrayType(T.DoubleType()), True),
    T.StructField("version", T.LongType(), True),
])


def _run(writer, checkpoint: str) -> None:
    """Processes everything available, then stops (``availableNow``)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _stream(spark: SparkSession, source: str, schema: T.StructType,
            max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


# ---- monthly means of weekly macro series -----------------------------------

def run_macro_monthly_means(spark: SparkSession, source: str, sink: str, checkpoint: str,
                            max_files: int | None = None) -> None:
    """Streams series envelopes into monthly means of the weekly series.

    Repeated series rows are dropped by a streaming dedupe on series_id,
    whose state remembers every series seen. A series row carries its
    whole history, so each new series' means are computed in its micro
    batch and written under the batch id; a replayed batch that already
    committed writes nothing, so nothing is counted twice."""
    rows = _stream(spark, source, MACRO_SERIES_SCHEMA, max_files).dropDuplicates(["series_id"])
    stored = BatchSink(spark, sink, MONTHLY_MEANS_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        obs = observations(batch).where(F.col("frequency").startswith("Weekly"))
        stored.write(monthly_means(obs, ["series_id"], "date", "value"), batch_id)

    _run(rows.writeStream.foreachBatch(write_batch), checkpoint)


def read_macro_monthly_means(spark: SparkSession, sink: str) -> DataFrame:
    return BatchSink(spark, sink, MONTHLY_MEANS_SCHEMA).read().drop("batch")


# ---- per-series count and latest price ---------------------------------------

def run_series_state(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     max_files: int | None = None) -> None:
    """Streams fact rows into per-series counts, date span and latest price.

    A streaming aggregation keeps the state; each micro batch emits the
    keys it changed (update mode), appended to the sink under its batch
    id. ``max_by`` keeps the value at the latest date, so a late row with
    an earlier date never replaces it."""
    rows = _stream(spark, source, HISTORY_SCHEMA, max_files)
    agg = rows.groupBy("metro_id", "home_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("zhvi_value").alias("prices"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max_by("zhvi_value", "date").alias("last_price"))

    _run(agg.writeStream.outputMode("update").foreachBatch(BatchSink(spark, sink, SERIES_STATE_SCHEMA).write), checkpoint)


def read_series_state(spark: SparkSession, sink: str) -> DataFrame:
    """The latest emitted state of every series."""
    log = BatchSink(spark, sink, SERIES_STATE_SCHEMA).read()
    w = Window.partitionBy("metro_id", "home_type").orderBy(F.col("batch").desc())
    latest = log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return latest.select("metro_id", "home_type", "rows", "prices", "first_date", "last_date", "last_price")


# ---- month-over-month changes with late rows ----------------------------------

def _changes_of(prices: pd.Series) -> pd.DataFrame:
    """prev_date and pct_change at every date of a series sorted by date."""
    before = prices.shift()
    return pd.DataFrame({"prev_date": prices.index.to_series().shift(),
                         "pct_change": prices / before.where(before != 0) - 1})


def _update_series(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merges a series' new rows into its state and emits the changes that
    are new or revised. A change that no longer holds is emitted as NULL."""
    dates, prices, version = state.get if state.exists else ([], [], 0)
    known = pd.Series(list(prices), index=pd.DatetimeIndex(list(dates)), dtype=float)
    arrived = [pd.Series(pdf["zhvi_value"].to_numpy(float), index=pd.DatetimeIndex(pdf["date"])) for pdf in batches]
    merged = pd.concat([known, *arrived])
    merged = merged[merged.index.notna() & ~merged.index.duplicated(keep="last")].sort_index()
    state.update((list(merged.index.date), [None if pd.isna(v) else v for v in merged.tolist()], version + 1))

    now = _changes_of(merged)
    then = _changes_of(known).reindex(now.index)
    same = (now["pct_change"] == then["pct_change"]) & (now["prev_date"] == then["prev_date"])
    revised = now[~same & (now["pct_change"].notna() | then["pct_change"].notna())]
    yield pd.DataFrame({"metro_id": key[0], "home_type": key[1], "version": version + 1,
                        "date": revised.index.date, "prev_date": revised["prev_date"].dt.date.to_numpy(),
                        "pct_change": revised["pct_change"].to_numpy()})


def run_history_changes(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        max_files: int | None = None) -> None:
    """Streams fact rows into month-over-month changes per series.

    Each series keeps its prices in state (one series is at most a few
    hundred months). A batch emits only the changes it adds or revises, so
    a late row placed between two earlier ones also emits its successor's
    change again, under a higher version. Rows without a date have no place
    in a series and are left out. The file sink commits each batch exactly
    once."""
    ship_package(spark)
    rows = _stream(spark, source, HISTORY_SCHEMA, max_files)
    events = rows.groupBy("metro_id", "home_type").applyInPandasWithState(
        _update_series, CHANGE_EVENTS_SCHEMA, CHANGE_STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)
    _run(events.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint)


def read_history_changes(spark: SparkSession, sink: str) -> DataFrame:
    """The latest version of every change, without those that no longer hold."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(sink)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        events = spark.read.schema(CHANGE_EVENTS_SCHEMA).parquet(sink)
    else:  # the stream has not written yet
        events = spark.createDataFrame([], CHANGE_EVENTS_SCHEMA)
    latest = events.groupBy("metro_id", "home_type", "date").agg(
        F.max_by(F.struct("prev_date", "pct_change"), "version").alias("change"))
    return latest.select("metro_id", "home_type", "date", "change.*").where("pct_change IS NOT NULL")


# ---- accuracy of stored forecasts ----------------------------------------------

def run_forecast_monitor(spark: SparkSession, source: str, forecasts: DataFrame, sink: str, checkpoint: str,
                         max_files: int | None = None) -> None:
    """Streams fact rows into the realised error of every stored forecast.

    A forecast needs two values: that of its own month, and that of the month
    before its run began, which a no-change forecast would repeat. Each arriving
    value is joined to the forecasts that need it, and the state keeps what has
    arrived. A forecast is emitted when its second value comes, whichever that
    is, and so it is stored once."""
    dated = with_steps(forecasts).where(usable(F.col("predicted_zhvi")))
    needs = dated.select("metro_id", "model_version", "forecast_date", "step", "predicted_zhvi", F.inline(F.array(
        F.struct(F.col("forecast_date").alias("date"), F.lit("actual").alias("role")),
        F.struct(F.last_day(F.add_months("first_date", -1)).alias("date"), F.lit("start").alias("role")))))
    values = _stream(spark, source, HISTORY_SCHEMA, max_files).where(
        (F.col("home_type") == ALL_HOMES) & usable(F.col("zhvi_value"))).select("metro_id", "date", "zhvi_value")

    def value_of(role: str) -> Column:
        return F.max(F.when(F.col("role") == role, F.col("zhvi_value"))).alias(role)

    met = values.join(needs, ["metro_id", "date"]).groupBy(
        "metro_id", "model_version", "forecast_date", "step", "predicted_zhvi").agg(value_of("actual"), value_of("start"))
    stored = BatchSink(spark, sink, FORECAST_ERRORS_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stored.write(batch.where("actual IS NOT NULL AND start IS NOT NULL"), batch_id)

    _run(met.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def read_forecast_monitor(spark: SparkSession, sink: str) -> DataFrame:
    """Accuracy of every run and step, beside that of expecting no change."""
    error = F.col("predicted_zhvi") / F.col("actual") - 1
    return BatchSink(spark, sink, FORECAST_ERRORS_SCHEMA).read().groupBy("model_version", "step").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(F.abs(error)).alias("model_mape"), F.avg(error).alias("bias"),
        F.avg(F.abs(F.col("start") / F.col("actual") - 1)).alias("flat_mape"))


# ---- jobs over a data folder ---------------------------------------------------

def _workspace(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    base = place(spark, data_dir, name)
    return os.path.join(base, "sink"), os.path.join(base, "checkpoint")


def _source(spark: SparkSession, data_dir: str, table: str) -> str:
    """A folder as it is; a single file as a pattern, since streams read folders or patterns."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, table))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return table_path(data_dir, table) + ("" if fs.getFileStatus(path).isDirectory() else "*")


def stream_macro_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means of weekly series, maintained from a stream of envelopes."""
    sink, ckpt = _workspace(spark, data_dir, "macro-means")
    run_macro_monthly_means(spark, _source(spark, data_dir, "macro_series"), sink, ckpt)
    return read_macro_monthly_means(spark, sink)


def stream_series_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series counts and latest price, maintained from a stream of rows."""
    sink, ckpt = _workspace(spark, data_dir, "series-state")
    run_series_state(spark, _source(spark, data_dir, "home_value_history"), sink, ckpt)
    return read_series_state(spark, sink)


def stream_history_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month changes per series, revised as late rows arrive."""
    sink, ckpt = _workspace(spark, data_dir, "history-changes")
    run_history_changes(spark, _source(spark, data_dir, "home_value_history"), sink, ckpt)
    return read_history_changes(spark, sink)


def stream_forecast_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of every stored forecast run, kept up to date from a stream of home values."""
    sink, ckpt = _workspace(spark, data_dir, "forecast-monitor")
    run_forecast_monitor(spark, _source(spark, data_dir, "home_value_history"),
                         read_table(spark, data_dir, "forecast_history"), sink, ckpt)
    return read_forecast_monitor(spark, sink)


# DuckDB: accuracy of every run and step over the whole table.
STREAM_FORECAST_MONITOR_SQL = """
WITH v AS (SELECT metro_id, date, zhvi_value AS v FROM home_value_history
           WHERE home_type = 'all_homes' AND zhvi_value > 0 AND isfinite(zhvi_value)),
f AS (SELECT *, min(forecast_date) OVER (PARTITION BY metro_id, model_version) AS first_date FROM forecast_history),
e AS (SELECT model_version, CAST(date_diff('month', first_date, forecast_date) + 1 AS INTEGER) AS step,
             predicted_zhvi / a.v - 1 AS error, s.v / a.v - 1 AS flat
      FROM f JOIN v a ON a.metro_id = f.metro_id AND a.date = forecast_date
      JOIN v s ON s.metro_id = f.metro_id AND s.date = CAST(date_trunc('month', first_date) - INTERVAL 1 DAY AS DATE)
      WHERE predicted_zhvi > 0 AND isfinite(predicted_zhvi))
SELECT model_version, step, count(*) AS forecasts, avg(abs(error)) AS model_mape, avg(error) AS bias,
       avg(abs(flat)) AS flat_mape FROM e GROUP BY 1, 2"""

# DuckDB: per-series counts and latest price over the whole table.
STREAM_SERIES_STATE_SQL = """
SELECT metro_id, home_type, count(*) AS rows, count(zhvi_value) AS prices, min(date) AS first_date,
       max(date) AS last_date, arg_max_null(zhvi_value, date) AS last_price
FROM home_value_history GROUP BY 1, 2"""

# DuckDB: month-over-month changes of every stored series over the whole table.
STREAM_HISTORY_CHANGES_SQL = """
WITH c AS (SELECT metro_id, home_type, date, lag(date) OVER w AS prev_date, zhvi_value,
                  lag(zhvi_value) OVER w AS pv
           FROM home_value_history WINDOW w AS (PARTITION BY metro_id, home_type ORDER BY date))
SELECT metro_id, home_type, date, prev_date, zhvi_value / pv - 1 AS pct_change
FROM c WHERE pv <> 0 AND zhvi_value IS NOT NULL"""
