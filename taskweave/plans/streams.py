"""Streaming jobs over a folder of sync tables, run until caught up.

Each call starts from a fresh work folder under the shared folder; pass the
same `workdir` again to resume a stream from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskweave import storage
from taskweave.plans.jobs import seeded_warehouse
from taskweave.streaming import landed, pages
from taskweave.streaming.sources import landed_task_stream, page_log_stream


def _workdir(spark: SparkSession, kind: str, workdir: str | None) -> str:
    return workdir or storage.new_run_folder(spark, kind)


def streaming_overdue_totals(spark: SparkSession, tables_dir: str, workdir: str | None = None) -> DataFrame:
    wd = _workdir(spark, "streaming_overdue_totals", workdir)
    return landed.maintain_overdue_totals(spark, landed_task_stream(spark, tables_dir), wd)


def streaming_snapshot(spark: SparkSession, tables_dir: str, workdir: str | None = None) -> DataFrame:
    wd = _workdir(spark, "streaming_snapshot", workdir)
    return landed.maintain_snapshot(spark, landed_task_stream(spark, tables_dir), wd)


def streaming_task_upsert(spark: SparkSession, tables_dir: str, workdir: str | None = None) -> DataFrame:
    wd = _workdir(spark, "streaming_task_upsert", workdir)
    return landed.maintain_current_tasks(spark, landed_task_stream(spark, tables_dir), wd)


def streaming_fetch_errors(spark: SparkSession, tables_dir: str, workdir: str | None = None) -> DataFrame:
    wd = _workdir(spark, "streaming_fetch_errors", workdir)
    return pages.monitor_fetch_errors(spark, page_log_stream(spark, tables_dir), wd)


def streaming_page_landing(spark: SparkSession, tables_dir: str, workdir: str | None = None) -> DataFrame:
    wd = _workdir(spark, "streaming_page_landing", workdir)
    return pages.land_pages_continuously(spark, page_log_stream(spark, tables_dir), wd)


def continuous_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed the stored history, then load every run day whose task extract
    completes in the page stream; returns the snapshot table afterwards."""
    wh, run = seeded_warehouse(spark, tables_dir, "continuous_sync")
    return pages.sync_continuously(spark, page_log_stream(spark, tables_dir), wh, run)
