"""Flattening, overdue flags and the daily task snapshot.

The snapshot counts a day's landed task rows per project, owner and status.
It is a single hash aggregation: partial counts are combined map-side before
the one shuffle on the group key, so a hot project or owner only produces a
handful of partial rows per input partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.dates import as_date
from taskweave.functions.temporal import due_date_sql
from taskweave.functions import (
    due_date_of,
    instant_of,
    is_overdue,
    snapshot_project_id,
    snapshot_project_name,
    whole_seconds,
)
from taskweave.schemas import DAILY_SNAPSHOT_COLUMNS, DAILY_SNAPSHOT_GROUP_KEY, RAW_TASKS_COLUMNS


def on_day(tasks: DataFrame, day: dt.date | str, column: str = "run_date") -> DataFrame:
    """Rows of one run day; the predicate reaches the Parquet scan."""
    return tasks.where(F.col(column) == F.lit(as_date(day)))


def flatten_tasks(tasks: DataFrame) -> DataFrame:
    """Nested task records to the flat, typed current-state columns.

    Owner and project fields are lifted (no sentinel: a missing project gives
    two nulls), the due date is parsed, and both instants are read as UTC and
    truncated to whole seconds.  No rows are filtered or deduplicated.
    """
    return tasks.select(
        F.col("id"),
        F.col("title"),
        F.col("description"),
        F.col("status"),
        due_date_of("due_date").alias("due_date"),
        F.col("owner.id").alias("owner_id"),
        F.col("owner.email").alias("owner_email"),
        F.col("project.id").alias("project_id"),
        F.col("project.name").alias("project_name"),
        whole_seconds(instant_of("created_at")).alias("created_at"),
        whole_seconds(instant_of("updated_at")).alias("updated_at"),
    ).select(*RAW_TASKS_COLUMNS)


def overdue_flags(tasks: DataFrame, day: dt.date | str) -> DataFrame:
    """Each landed row of `day` with its parsed due date and overdue flag."""
    d = as_date(day)
    return on_day(tasks, d).select(
        "id",
        "status",
        due_date_of("due_date").alias("due_date"),
        is_overdue(d).alias("overdue"),
    )


def snapshot_by_run_date(tasks: DataFrame) -> DataFrame:
    """Snapshot rows of every run day present, each day judged against itself.

    One row per (run_date, project, owner, status); `task_count` counts rows,
    repeats included, and `overdue_count` the open rows due before the day.
    """
    flat = tasks.select(
        F.col("run_date").alias("snapshot_date"),
        snapshot_project_id("project").alias("project_id"),
        snapshot_project_name("project").alias("project_name"),
        F.col("owner.id").alias("owner_id"),
        F.col("owner.email").alias("owner_email"),
        F.col("status"),
        is_overdue(F.col("run_date")).alias("overdue"),
    )
    return (
        flat.groupBy("snapshot_date", *DAILY_SNAPSHOT_GROUP_KEY)
        .agg(
            F.count(F.lit(1)).alias("task_count"),
            F.count_if("overdue").alias("overdue_count"),
        )
        .select(*DAILY_SNAPSHOT_COLUMNS)
    )


def daily_task_snapshot(tasks: DataFrame, day: dt.date | str) -> DataFrame:
    """The snapshot of one day's landed rows, stamped with that day."""
    return snapshot_by_run_date(on_day(tasks, day))


def overdue_totals_by_run_date(tasks: DataFrame) -> DataFrame:
    """Per run day: all rows and the overdue rows, judged against that day."""
    return tasks.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("task_rows"),
        F.count_if(is_overdue(F.col("run_date"))).alias("overdue"),
    )


# Check SQL (DuckDB) for the one-day snapshot, used by the tests.
DAILY_TASK_SNAPSHOT_SQL = f"""
SELECT DATE '{{day}}' AS snapshot_date,
       CASE WHEN project IS NULL THEN 0 ELSE project.id END AS project_id,
       CASE WHEN project IS NULL THEN '(no project)' ELSE project.name END AS project_name,
       owner.id AS owner_id, owner.email AS owner_email, status,
       count(*)::BIGINT AS task_count,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 'done'
             AND {due_date_sql("due_date")} < DATE '{{day}}')::BIGINT AS overdue_count
FROM landed_tasks WHERE run_date = DATE '{{day}}'
GROUP BY ALL
"""

RAW_TASKS_SQL = f"""
SELECT id, title, description, status, {due_date_sql('due_date')} AS due_date,
  owner.id AS owner_id, owner.email AS owner_email, project.id AS project_id, project.name AS project_name,
  date_trunc('second', TRY_CAST(created_at AS TIMESTAMPTZ)) AS created_at,
  date_trunc('second', TRY_CAST(updated_at AS TIMESTAMPTZ)) AS updated_at
FROM landed_tasks WHERE run_date = DATE '{{day}}'
"""

OVERDUE_FLAGS_SQL = f"""
SELECT id, status, {due_date_sql('due_date')} AS due_date,
  coalesce(status IS NOT NULL AND status <> 'done' AND {due_date_sql('due_date')} < DATE '{{day}}', false) AS overdue
FROM landed_tasks WHERE run_date = DATE '{{day}}'
"""

# The current-state table after replacing it with the day's rows, which only
# happens when every required column is filled and ids are non-negative.
REPLACE_RAW_TASKS_SQL = f"""
WITH n AS ({RAW_TASKS_SQL}),
bad AS (SELECT count(*) > 0 AS b FROM n WHERE id IS NULL OR id < 0 OR title IS NULL OR description IS NULL
        OR status IS NULL OR owner_id IS NULL OR owner_id < 0 OR owner_email IS NULL
        OR created_at IS NULL OR updated_at IS NULL)
SELECT * FROM n WHERE NOT (SELECT b FROM bad)
"""
