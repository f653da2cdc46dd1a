"""Structured Streaming versions of the ingestion, registry and fault-rate jobs.

Sources are folders where raw log lines land as Parquet files of
``(file_name, line)`` rows. Every stream keeps its progress in a checkpoint
folder, and every micro-batch writes its output partitions with a dynamic
overwrite keyed by the batch id, so a batch replayed after a failure
replaces its own output instead of duplicating it. A line belongs to its
file's day whenever it arrives, so results converge to the batch jobs' once
every file has been consumed.
"""
