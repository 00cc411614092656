"""Project catalogue and the checks that tie tasks to projects.

Joins between a day's tasks and a day's project extract are on the project
id.  The project side is one row per project (thousands, not billions), so
Spark's adaptive execution broadcasts it at run time when its measured size
is under the broadcast threshold and falls back to a shuffle join otherwise.
The hot project (a tenth or more of the task rows) is therefore never
shuffled to a single reducer when the project side is broadcast, and AQE's
skew-join handling splits it when it is not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.conventions import NO_PROJECT_LABEL
from taskweave.dates import as_date
from taskweave.functions import instant_of, is_open
from taskweave.operators.joins import small_side
from taskweave.operators.snapshot import on_day


def project_rename_log(projects: DataFrame) -> DataFrame:
    """(id, name) pairs with first and last day, for ids seen under 2+ names."""
    pairs = projects.groupBy(F.col("id").alias("project_id"), "name").agg(
        F.min("run_date").alias("first_seen"), F.max("run_date").alias("last_seen")
    )
    renamed = pairs.groupBy("project_id").agg(F.count(F.lit(1)).alias("_names")).where(F.col("_names") >= 2)
    return pairs.join(renamed.select("project_id"), "project_id", "left_semi")


def owner_email_changes(tasks: DataFrame) -> DataFrame:
    """(owner id, email) pairs with first and last day and rows, for owners seen
    with two or more emails."""
    pairs = tasks.groupBy(F.col("owner.id").alias("owner_id"), F.col("owner.email").alias("owner_email")).agg(
        F.min("run_date").alias("first_seen"),
        F.max("run_date").alias("last_seen"),
        F.count(F.lit(1)).alias("task_rows"),
    )
    multi = (
        pairs.where(F.col("owner_email").isNotNull())
        .groupBy("owner_id")
        .agg(F.count(F.lit(1)).alias("_emails"))
        .where(F.col("_emails") >= 2)
    )
    return pairs.join(multi.select("owner_id"), pairs["owner_id"].eqNullSafe(multi["owner_id"]), "left_semi")


def project_catalog_current(projects: DataFrame) -> DataFrame:
    """Latest landed record of every project id with its first and last day."""
    row = F.struct("run_date", "name", "owner_id", "created_at", "archived_at")
    per = projects.groupBy(F.col("id").alias("project_id")).agg(
        F.max_by(row, F.col("run_date")).alias("_r"),
        F.min("run_date").alias("first_seen"),
        F.max("run_date").alias("last_seen"),
    )
    return per.select(
        "project_id",
        F.col("_r.name").alias("name"),
        F.col("_r.owner_id").alias("owner_id"),
        instant_of(F.col("_r.created_at")).alias("created_at"),
        F.col("_r.archived_at").isNotNull().alias("archived"),
        "first_seen",
        "last_seen",
    )


def project_name_collisions(tasks: DataFrame, day: dt.date | str) -> DataFrame:
    """Names on the day carried by two or more project ids.

    `(no project)` also counts the tasks without project as one more id, as
    label-based reports merge them with a real project of that name.
    """
    t = on_day(tasks, as_date(day))
    named = t.where(F.col("project").isNotNull() & F.col("project.name").isNotNull())
    per_name = named.groupBy(F.col("project.name").alias("project_name")).agg(
        F.count_distinct(F.col("project.id")).alias("_ids"), F.count(F.lit(1)).alias("_rows")
    )
    unassigned = t.where(F.col("project").isNull()).agg(F.count(F.lit(1)).alias("_free"))
    unassigned = unassigned.select(F.lit(NO_PROJECT_LABEL).alias("project_name"), "_free")
    j = per_name.join(unassigned, "project_name", "left")
    free = F.coalesce(F.col("_free"), F.lit(0))
    is_sentinel = F.col("project_name") == F.lit(NO_PROJECT_LABEL)
    ids = F.col("_ids") + F.when(is_sentinel & (free > 0), F.lit(1)).otherwise(F.lit(0))
    rows = F.col("_rows") + F.when(is_sentinel, free).otherwise(F.lit(0))
    return j.select("project_name", ids.cast("long").alias("project_ids"), rows.cast("long").alias("task_rows")).where(
        (F.col("project_ids") >= 2) | is_sentinel
    )


def unknown_project_refs(tasks: DataFrame, projects: DataFrame, day: dt.date | str) -> DataFrame:
    """Distinct (task id, project id) of day D whose project is not in D's
    project extract; a project without an id cannot be found, so it is listed."""
    d = as_date(day)
    t = (
        on_day(tasks, d)
        .where(F.col("project").isNotNull())
        .select("id", F.col("project.id").alias("project_id"))
        .distinct()
    )
    known = on_day(projects, d).select(F.col("id").alias("project_id")).distinct()
    return t.join(small_side(known), "project_id", "left_anti").select("id", "project_id")


def tasks_in_archived_projects(tasks: DataFrame, projects: DataFrame, day: dt.date | str) -> DataFrame:
    d = as_date(day)
    archived = (
        on_day(projects, d)
        .where(F.col("archived_at").isNotNull())
        .groupBy(F.col("id").alias("project_id"))
        .agg(F.min("archived_at").alias("archived_at"))
    )
    t = on_day(tasks, d).where(is_open("status")).select("id", F.col("project.id").alias("project_id")).distinct()
    return t.join(small_side(archived), "project_id", "inner").select("id", "project_id", "archived_at")


def projects_without_tasks(tasks: DataFrame, projects: DataFrame, day: dt.date | str) -> DataFrame:
    d = as_date(day)
    used = (
        on_day(tasks, d)
        .where(F.col("project.id").isNotNull())
        .select(F.col("project.id").alias("project_id"))
        .distinct()
    )
    listed = on_day(projects, d).groupBy(F.col("id").alias("project_id")).agg(F.min("name").alias("name"))
    return listed.join(used, "project_id", "left_anti")


PROJECT_RENAME_LOG_SQL = """
WITH p AS (SELECT id AS project_id, name, min(run_date) AS first_seen, max(run_date) AS last_seen
           FROM landed_projects GROUP BY id, name)
SELECT * FROM p WHERE project_id IN (SELECT project_id FROM p GROUP BY 1 HAVING count(*) >= 2)
"""

OWNER_EMAIL_CHANGES_SQL = """
WITH p AS (SELECT owner.id AS owner_id, owner.email AS owner_email, min(run_date) AS first_seen,
                  max(run_date) AS last_seen, count(*)::BIGINT AS task_rows FROM landed_tasks GROUP BY 1, 2)
SELECT * FROM p WHERE owner_id IN (SELECT owner_id FROM p GROUP BY 1 HAVING count(owner_email) >= 2)
"""

PROJECT_CATALOG_CURRENT_SQL = """
WITH r AS (SELECT * FROM landed_projects QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date DESC) = 1),
s AS (SELECT id, min(run_date) AS first_seen, max(run_date) AS last_seen FROM landed_projects GROUP BY id)
SELECT r.id AS project_id, r.name, r.owner_id, TRY_CAST(r.created_at AS TIMESTAMPTZ) AS created_at,
       r.archived_at IS NOT NULL AS archived, s.first_seen, s.last_seen
FROM r JOIN s USING (id)
"""

PROJECT_NAME_COLLISIONS_SQL = """
WITH t AS (SELECT * FROM landed_tasks WHERE run_date = DATE '{day}'),
n AS (SELECT project.name AS project_name, count(DISTINCT project.id) AS ids, count(*) AS rows
      FROM t WHERE project IS NOT NULL AND project.name IS NOT NULL GROUP BY 1),
f AS (SELECT count(*) AS free FROM t WHERE project IS NULL)
SELECT project_name,
       (ids + CASE WHEN project_name = '(no project)' AND free > 0 THEN 1 ELSE 0 END)::BIGINT AS project_ids,
       (rows + CASE WHEN project_name = '(no project)' THEN free ELSE 0 END)::BIGINT AS task_rows
FROM n, f WHERE ids + CASE WHEN project_name = '(no project)' AND free > 0 THEN 1 ELSE 0 END >= 2
             OR project_name = '(no project)'
"""

UNKNOWN_PROJECT_REFS_SQL = """
SELECT DISTINCT id, project.id AS project_id FROM landed_tasks
WHERE run_date = DATE '{day}' AND project IS NOT NULL
  AND (project.id IS NULL
       OR project.id NOT IN (SELECT id FROM landed_projects WHERE run_date = DATE '{day}' AND id IS NOT NULL))
"""

TASKS_IN_ARCHIVED_PROJECTS_SQL = """
WITH a AS (SELECT id AS project_id, min(archived_at) AS archived_at FROM landed_projects
           WHERE run_date = DATE '{day}' AND archived_at IS NOT NULL GROUP BY 1)
SELECT DISTINCT t.id, a.project_id, a.archived_at FROM landed_tasks t JOIN a ON t.project.id = a.project_id
WHERE t.run_date = DATE '{day}' AND t.status IS NOT NULL AND t.status <> 'done'
"""

PROJECTS_WITHOUT_TASKS_SQL = """
SELECT id AS project_id, min(name) AS name FROM landed_projects
WHERE run_date = DATE '{day}' AND id NOT IN (
  SELECT project.id FROM landed_tasks WHERE run_date = DATE '{day}' AND project.id IS NOT NULL)
GROUP BY id
"""
