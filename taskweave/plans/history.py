"""History reports over all landed extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskweave.operators import durations, history
from taskweave.sources import tables


def task_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.task_current_state(tables.landed_tasks(spark, tables_dir))


def incremental_task_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.incremental_task_upsert(tables.landed_tasks(spark, tables_dir))


def task_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.task_version_history(tables.landed_tasks(spark, tables_dir))


def task_deletions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.task_deletions(tables.landed_tasks(spark, tables_dir))


def status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.status_transition_counts(tables.landed_tasks(spark, tables_dir))


def owner_reassignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.owner_reassignments(tables.landed_tasks(spark, tables_dir))


def owner_reassignment_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.owner_reassignment_load(tables.landed_tasks(spark, tables_dir))


def due_date_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.due_date_changes(tables.landed_tasks(spark, tables_dir))


def daily_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.daily_flow(tables.landed_tasks(spark, tables_dir))


def daily_flow_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.daily_flow_by_project(tables.landed_tasks(spark, tables_dir))


def reopened_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.reopened_tasks(tables.landed_tasks(spark, tables_dir))


def completion_lag_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.completion_lag_by_project(tables.landed_tasks(spark, tables_dir))


def overdue_change_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.overdue_change_breakdown(tables.landed_tasks(spark, tables_dir))


def completion_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return durations.completion_survival(tables.landed_tasks(spark, tables_dir))


def time_in_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return durations.time_in_status(tables.landed_tasks(spark, tables_dir))


def backlog_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return durations.backlog_forecast(tables.landed_tasks(spark, tables_dir))


def overdue_risk_model(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    """Risk that each open task of the latest landed day becomes overdue
    within `horizon` days, from a model fitted on the earlier days."""
    from taskweave.operators import risk

    return risk.score_open_tasks(tables.landed_tasks(spark, tables_dir), horizon)
