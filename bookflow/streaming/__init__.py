"""Structured Streaming forms of the log-driven jobs.

Each stream reads an append-only Parquet folder with a fixed schema, keeps
its progress in a checkpoint folder and can be stopped and restarted; the
final result equals the batch form over the same rows.
"""
