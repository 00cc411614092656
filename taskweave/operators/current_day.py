"""Reports over one day's landed extract: workload, health, ageing, due lists.

Per-owner and per-project figures are hash aggregations with map-side
partial aggregation, so the hot project and the hot owner stay cheap.
Per-task lists first pick each id's latest row of the day; that step
shuffles on the task id, which is never skewed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskweave.dates import as_date
from taskweave.functions import (
    due_date_of,
    instant_of,
    is_open,
    is_overdue,
    project_key,
    project_label,
    utc_midnight,
    whole_seconds,
)
from taskweave.conventions import NO_PROJECT_ID, NO_PROJECT_LABEL
from taskweave.operators.snapshot import on_day
from taskweave.functions.tasks import TIE_BREAK_SQL, newest_first
from taskweave.functions.temporal import due_date_sql, instant_sql


def latest_row_per_id(
    tasks: DataFrame, keys: tuple[str, ...] = ("id",), keep: list[str] | None = None
) -> DataFrame:
    """Keep each key's row with the latest updated_at instant (ties: any one),
    with the `keep` columns (default: all).

    An aggregation rather than a window, so repeated copies of one task
    collapse map-side before the shuffle; only `keep` and the ordering key
    travel through it.
    """
    others = keep or [c for c in tasks.columns if c not in keys]
    return (
        tasks.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), newest_first(instant_of("updated_at"), texts=not {"title", "description"}.isdisjoint(others))).alias("_r"))
        .select(*keys, "_r.*")
    )


def _judged(tasks: DataFrame, d: dt.date) -> DataFrame:
    due = due_date_of("due_date")
    return on_day(tasks, d).select(
        "*",
        due.alias("_due"),
        is_open("status").alias("_open"),
        is_overdue(d, "status", due).alias("_overdue"),
    )


def owner_workload(tasks: DataFrame, day: dt.date | str) -> DataFrame:
    """Per owner: rows, open rows, overdue rows, distinct emails and projects."""
    d = as_date(day)
    return (
        _judged(tasks, d)
        .groupBy(F.col("owner.id").alias("owner_id"))
        .agg(
            F.count(F.lit(1)).alias("tasks"),
            F.count_if("_open").alias("open_tasks"),
            F.count_if("_overdue").alias("overdue"),
            F.count_distinct(F.col("owner.email")).alias("emails"),
            F.count_distinct(project_key("project")).alias("projects"),
        )
    )


def project_health(tasks: DataFrame, day: dt.date | str) -> DataFrame:
    """Per project id (0 without project): open and overdue rows, overdue share,
    the earliest overdue due date and the smallest name seen that day."""
    d = as_date(day)
    key = project_key("project")
    agg = (
        _judged(tasks, d)
        .groupBy(key.alias("project_id"))
        .agg(
            F.min(F.col("project.name")).alias("_name"),
            F.count(F.lit(1)).alias("tasks"),
            F.count_if("_open").alias("open_tasks"),
            F.count_if("_overdue").alias("overdue"),
            F.min(F.when(F.col("_overdue"), F.col("_due"))).alias("oldest_overdue_due"),
        )
    )
    return agg.select(
        "project_id",
        F.when(F.col("project_id") == NO_PROJECT_ID, F.lit(NO_PROJECT_LABEL))
        .otherwise(F.col("_name"))
        .alias("project_name"),
        "tasks",
        "open_tasks",
        "overdue",
        F.when(F.col("open_tasks") > 0, F.col("overdue") / F.col("open_tasks")).alias("overdue_share"),
        "oldest_overdue_due",
    )


def overdue_rows(tasks: DataFrame, day: dt.date | str) -> DataFrame:
    """Every overdue row of the day, repeats kept, with its days overdue."""
    d = as_date(day)
    return (
        _judged(tasks, d)
        .where("_overdue")
        .select(
            "id",
            F.col("owner.id").alias("owner_id"),
            F.col("owner.email").alias("owner_email"),
            F.col("project.id").alias("project_id"),
            "status",
            F.col("_due").alias("due_date"),
            F.date_diff(F.lit(d), F.col("_due")).alias("days_overdue"),
            project_label("project").alias("_label"),
        )
    )


def overdue_tasks(tasks: DataFrame, day: dt.date | str) -> DataFrame:
    return overdue_rows(tasks, day).drop("_label")


def aging_bucket(days: F.Column) -> F.Column:
    """Overdue age bucket: 1-7, 8-30, 31-90 or 91+ days."""
    return (
        F.when(days <= 7, F.lit("1-7"))
        .when(days <= 30, F.lit("8-30"))
        .when(days <= 90, F.lit("31-90"))
        .otherwise(F.lit("91+"))
    )


def overdue_aging_buckets(tasks: DataFrame, day: dt.date | str) -> DataFrame:
    rows = overdue_rows(tasks, day)
    return rows.groupBy(
        F.col("_label").alias("project_name"), aging_bucket(F.col("days_overdue")).alias("bucket")
    ).agg(F.count(F.lit(1)).alias("tasks"))


def top_overdue_projects(tasks: DataFrame, day: dt.date | str, k: int = 10) -> DataFrame:
    """The k labels with most overdue rows (ties by label), ranked 1..k.

    The limit is the report itself; only k rows reach the final window.
    """
    d = as_date(day)
    per_label = (
        _judged(tasks, d)
        .groupBy(project_label("project").alias("project_name"))
        .agg(F.count_if("_overdue").alias("overdue"))
    )
    top = per_label.orderBy(F.col("overdue").desc(), F.col("project_name").asc()).limit(k)
    w = Window.orderBy(F.col("overdue").desc(), F.col("project_name").asc())
    return top.select(F.row_number().over(w).alias("rank"), "project_name", "overdue")


def stale_open_tasks(tasks: DataFrame, day: dt.date | str, idle_days: int = 30) -> DataFrame:
    """Open tasks whose latest row was last updated `idle_days` or more before
    00:00 UTC of the day, with the whole days since that update."""
    d = as_date(day)
    latest = latest_row_per_id(on_day(tasks, d), keep=["status", "owner", "project", "updated_at"])
    upd = whole_seconds(instant_of("updated_at"))
    midnight = utc_midnight(F.lit(d))
    idle_seconds = F.unix_seconds(midnight) - F.unix_seconds(instant_of("updated_at"))
    limit = F.timestamp_seconds(F.unix_seconds(midnight) - idle_days * 86400)
    return latest.where(is_open("status") & (instant_of("updated_at") <= limit)).select(
        "id",
        F.col("owner.id").alias("owner_id"),
        F.col("project.id").alias("project_id"),
        "status",
        upd.alias("updated_at"),
        F.floor(idle_seconds / F.lit(86400)).cast("int").alias("idle_days"),
    )


def due_soon_tasks(tasks: DataFrame, day: dt.date | str, window_days: int = 7) -> DataFrame:
    """Open tasks whose latest row falls due from the day through day + window - 1."""
    d = as_date(day)
    latest = latest_row_per_id(on_day(tasks, d), keep=["status", "owner", "project", "due_date"])
    due = due_date_of("due_date")
    return latest.where(
        is_open("status") & (due >= F.lit(d)) & (due <= F.lit(d + dt.timedelta(days=window_days - 1)))
    ).select(
        "id",
        F.col("owner.id").alias("owner_id"),
        F.col("project.id").alias("project_id"),
        due.alias("due_date"),
        F.date_diff(due, F.lit(d)).alias("days_left"),
    )


# Check SQL (DuckDB) for the current-day reports; `{day}` is the day.
_T = f"""WITH t AS (SELECT *, {due_date_sql('due_date')} AS due,
    (status IS NOT NULL AND status <> 'done') AS open,
    coalesce(status IS NOT NULL AND status <> 'done' AND {due_date_sql('due_date')} < DATE '{{day}}', false) AS overdue,
    COALESCE(project.name, '(no project)') AS label
  FROM landed_tasks WHERE run_date = DATE '{{day}}')
"""

OWNER_WORKLOAD_SQL = _T + """
SELECT owner.id AS owner_id, count(*)::BIGINT AS tasks, count(*) FILTER (WHERE open)::BIGINT AS open_tasks,
       count(*) FILTER (WHERE overdue)::BIGINT AS overdue, count(DISTINCT owner.email)::BIGINT AS emails,
       count(DISTINCT CASE WHEN project IS NULL THEN 0 ELSE project.id END)::BIGINT AS projects
FROM t GROUP BY 1
"""

PROJECT_HEALTH_SQL = _T + """
SELECT CASE WHEN project IS NULL THEN 0 ELSE project.id END AS project_id,
       CASE WHEN project IS NULL THEN '(no project)' ELSE min(project.name) END AS project_name,
       count(*)::BIGINT AS tasks, count(*) FILTER (WHERE open)::BIGINT AS open_tasks,
       count(*) FILTER (WHERE overdue)::BIGINT AS overdue,
       CASE WHEN count(*) FILTER (WHERE open) > 0
            THEN (count(*) FILTER (WHERE overdue))::DOUBLE / count(*) FILTER (WHERE open) END AS overdue_share,
       min(due) FILTER (WHERE overdue) AS oldest_overdue_due
FROM t GROUP BY 1, project IS NULL
"""

OVERDUE_TASKS_SQL = _T + """
SELECT id, owner.id AS owner_id, owner.email AS owner_email, project.id AS project_id, status,
       due AS due_date, (DATE '{day}' - due)::INT AS days_overdue
FROM t WHERE overdue
"""

OVERDUE_AGING_BUCKETS_SQL = _T + """
SELECT label AS project_name,
       CASE WHEN DATE '{day}' - due <= 7 THEN '1-7' WHEN DATE '{day}' - due <= 30 THEN '8-30'
            WHEN DATE '{day}' - due <= 90 THEN '31-90' ELSE '91+' END AS bucket,
       count(*)::BIGINT AS tasks
FROM t WHERE overdue GROUP BY 1, 2
"""

TOP_OVERDUE_PROJECTS_SQL = _T + """
SELECT (row_number() OVER (ORDER BY overdue DESC, project_name))::INT AS rank, project_name, overdue FROM (
  SELECT label AS project_name, count(*) FILTER (WHERE overdue)::BIGINT AS overdue FROM t GROUP BY 1)
ORDER BY rank LIMIT 10
"""

_LATEST = f"""WITH t AS (SELECT *, {instant_sql('updated_at')} AS ts, {due_date_sql('due_date')} AS due
  FROM landed_tasks WHERE run_date = DATE '{{day}}'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY {instant_sql('updated_at')} DESC, {TIE_BREAK_SQL}) = 1)
"""

STALE_OPEN_TASKS_SQL = _LATEST + """
SELECT id, owner.id AS owner_id, project.id AS project_id, status, date_trunc('second', ts) AS updated_at,
       floor((epoch(CAST(DATE '{day}' AS TIMESTAMP)) - epoch(ts)) / 86400)::INT AS idle_days
FROM t WHERE status IS NOT NULL AND status <> 'done'
  AND epoch(CAST(DATE '{day}' AS TIMESTAMP)) - epoch(ts) >= 30 * 86400
"""

DUE_SOON_TASKS_SQL = _LATEST + """
SELECT id, owner.id AS owner_id, project.id AS project_id, due AS due_date, (due - DATE '{day}')::INT AS days_left
FROM t WHERE status IS NOT NULL AND status <> 'done' AND due BETWEEN DATE '{day}' AND DATE '{day}' + 6
"""
