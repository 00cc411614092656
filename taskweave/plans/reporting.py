"""Reports over the landed extract of one day and over the stored snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from taskweave.operators import current_day, reports, snapshot, trends
from taskweave.plans.defaults import FILTER_LABEL, REPORT_DAY
from taskweave.conventions import ALL_PROJECTS_VALUE
from taskweave.sources import tables


def _day_tasks(spark: SparkSession, tables_dir: str, day) -> DataFrame:
    return snapshot.on_day(tables.landed_tasks(spark, tables_dir), day)


def daily_task_snapshot(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Tasks and overdue tasks per project, owner and status for one landed day."""
    return snapshot.daily_task_snapshot(tables.landed_tasks(spark, tables_dir), day)


def raw_tasks(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """A landed day's records as flat, typed current-state rows."""
    return snapshot.flatten_tasks(_day_tasks(spark, tables_dir, day))


def overdue_flags(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return snapshot.overdue_flags(tables.landed_tasks(spark, tables_dir), day)


def overdue_tasks(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return current_day.overdue_tasks(tables.landed_tasks(spark, tables_dir), day)


def owner_workload(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return current_day.owner_workload(tables.landed_tasks(spark, tables_dir), day)


def project_health(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return current_day.project_health(tables.landed_tasks(spark, tables_dir), day)


def overdue_aging_buckets(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return current_day.overdue_aging_buckets(tables.landed_tasks(spark, tables_dir), day)


def top_overdue_projects(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY, k: int = 10) -> DataFrame:
    return current_day.top_overdue_projects(tables.landed_tasks(spark, tables_dir), day, k)


def stale_open_tasks(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY, idle_days: int = 30) -> DataFrame:
    return current_day.stale_open_tasks(tables.landed_tasks(spark, tables_dir), day, idle_days)


def due_soon_tasks(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY, window_days: int = 7) -> DataFrame:
    return current_day.due_soon_tasks(tables.landed_tasks(spark, tables_dir), day, window_days)


def task_count_by_project_status(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Current tasks per project label and status, ordered by both."""
    return reports.ordered_counts(reports.label_status_counts(_day_tasks(spark, tables_dir, day)))


def distinct_projects(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return reports.distinct_labels(_day_tasks(spark, tables_dir, day))


def project_options(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return reports.project_options(_day_tasks(spark, tables_dir, day))


def project_filter(
    spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY, selected: str | None = FILTER_LABEL
) -> DataFrame:
    counts = reports.label_status_counts(_day_tasks(spark, tables_dir, day))
    return reports.ordered_counts(reports.filter_project(counts, selected))


def project_status_matrix(
    spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY, selected: str | None = ALL_PROJECTS_VALUE
) -> DataFrame:
    counts = reports.label_status_counts(_day_tasks(spark, tables_dir, day))
    return reports.project_status_matrix(reports.filter_project(counts, selected))


def project_status_pivot(
    spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY, selected: str | None = ALL_PROJECTS_VALUE
) -> DataFrame:
    counts = reports.label_status_counts(_day_tasks(spark, tables_dir, day))
    return reports.project_status_pivot(reports.filter_project(counts, selected))


def overdue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.overdue_trend(tables.snapshot_history(spark, tables_dir))


def overdue_trend_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.overdue_trend_by_project(tables.snapshot_history(spark, tables_dir))


def owner_overdue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.owner_overdue_trend(tables.snapshot_history(spark, tables_dir))


def overdue_trend_7day_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.overdue_trend_7day_average(tables.snapshot_history(spark, tables_dir))


def snapshot_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.snapshot_day_over_day(tables.snapshot_history(spark, tables_dir))


def missing_snapshot_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.missing_days(tables.snapshot_history(spark, tables_dir))
