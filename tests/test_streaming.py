"""Streaming jobs: arrival order, late rows, repeated envelopes and
restarts must not change the final result."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from hearth.streaming import jobs as S
from oracle import assert_same


def _split_into_files(df, folder, parts, seed):
    """Writes the rows in a shuffled order as ``parts`` files, one per batch."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for p in range(parts):
        shuffled.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part-{p:03d}"))


def _run_in_two_halves(spark, run, table_df, parts=4):
    """Feeds half the files, stops, then restarts on the same checkpoint
    with the other half added."""
    base = tempfile.mkdtemp(prefix="stream-")
    staged, source = os.path.join(base, "staged"), os.path.join(base, "source")
    os.makedirs(source)
    _split_into_files(table_df, staged, parts, seed=11)
    sink, ckpt = os.path.join(base, "sink"), os.path.join(base, "ckpt")
    names = sorted(os.listdir(staged))
    for batch in (names[: parts // 2], names[parts // 2:]):
        for n in batch:
            for f in os.listdir(os.path.join(staged, n)):
                if f.endswith(".parquet"):
                    os.link(os.path.join(staged, n, f), os.path.join(source, f"{n}-{f}"))
        run(spark, source, sink, ckpt, max_files=1)
    return sink


def test_history_changes_with_late_rows_and_restart(spark, small_dir):
    table = spark.read.parquet(os.path.join(small_dir, "home_value_history.parquet"))
    sink = _run_in_two_halves(spark, S.run_history_changes, table)
    assert_same(S.read_history_changes(spark, sink), small_dir, S.STREAM_HISTORY_CHANGES_SQL)


def test_series_state_with_late_rows_and_restart(spark, small_dir):
    table = spark.read.parquet(os.path.join(small_dir, "home_value_history.parquet"))
    sink = _run_in_two_halves(spark, S.run_series_state, table)
    assert_same(S.read_series_state(spark, sink), small_dir, S.STREAM_SERIES_STATE_SQL)


@pytest.mark.parametrize("job,sql", [
    (S.stream_series_state, S.STREAM_SERIES_STATE_SQL),
    (S.stream_history_changes, S.STREAM_HISTORY_CHANGES_SQL),
])
def test_jobs_over_a_data_folder(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
