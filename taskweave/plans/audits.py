"""Audits, project checks and approximate reports over the sync tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from taskweave.operators import approx, audits, projects, reports, trends
from taskweave.operators.snapshot import overdue_totals_by_run_date
from taskweave.plans.defaults import REPORT_DAY
from taskweave.sources import tables


def due_date_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.due_date_quality(tables.landed_tasks(spark, tables_dir))


def status_values_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.status_values_audit(tables.landed_tasks(spark, tables_dir))


def landed_duplicates_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.landed_duplicates_audit(tables.landed_tasks(spark, tables_dir))


def landing_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.landing_lateness(tables.landed_tasks(spark, tables_dir))


def raw_tasks_conformance(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return audits.raw_tasks_conformance(tables.landed_tasks(spark, tables_dir), day)


def snapshot_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.snapshot_reconciliation(
        tables.snapshot_history(spark, tables_dir), tables.landed_tasks(spark, tables_dir)
    )


def snapshot_rebuild_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.snapshot_rebuild_diff(
        tables.snapshot_history(spark, tables_dir), tables.landed_tasks(spark, tables_dir)
    )


def snapshot_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.snapshot_gap_fill(
        tables.snapshot_history(spark, tables_dir), tables.landed_tasks(spark, tables_dir)
    )


def task_count_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.label_status_counts_by_day(tables.landed_tasks(spark, tables_dir))


def overdue_trend_backfilled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.backfilled_overdue_trend(
        tables.snapshot_history(spark, tables_dir), overdue_totals_by_run_date(tables.landed_tasks(spark, tables_dir))
    )


def project_rename_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return projects.project_rename_log(tables.landed_projects(spark, tables_dir))


def owner_email_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return projects.owner_email_changes(tables.landed_tasks(spark, tables_dir))


def project_catalog_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return projects.project_catalog_current(tables.landed_projects(spark, tables_dir))


def project_name_collisions(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return projects.project_name_collisions(tables.landed_tasks(spark, tables_dir), day)


def unknown_project_refs(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return projects.unknown_project_refs(
        tables.landed_tasks(spark, tables_dir), tables.landed_projects(spark, tables_dir), day
    )


def tasks_in_archived_projects(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return projects.tasks_in_archived_projects(
        tables.landed_tasks(spark, tables_dir), tables.landed_projects(spark, tables_dir), day
    )


def projects_without_tasks(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return projects.projects_without_tasks(
        tables.landed_tasks(spark, tables_dir), tables.landed_projects(spark, tables_dir), day
    )


def approx_distinct_owners_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_owners_by_project(tables.landed_tasks(spark, tables_dir))


def approx_distinct_tasks_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_tasks_per_day(tables.landed_tasks(spark, tables_dir))


def approx_overdue_age_quantiles(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return approx.approx_overdue_age_quantiles(tables.landed_tasks(spark, tables_dir), day)
