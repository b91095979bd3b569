"""Restartable Structured Streaming versions of three jobs.

Each job reads its table as a stream of files, keeps its progress and
state in a checkpoint folder, and writes to a sink that is safe to
replay, so that stopping and restarting neither loses nor repeats rows.
The final result read from the sink equals the batch job over the whole
table.
"""
