"""Structured Streaming variants of landing, loading and monitoring.

Streams read the same tables as the batch jobs (a folder of Parquet files
that grows over time), keep their progress and state in a checkpoint under
the shared folder, and write through idempotent sinks, so a query stopped at
any point and restarted from its checkpoint neither loses nor doubles rows.
"""
