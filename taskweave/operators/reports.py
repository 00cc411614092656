"""Dashboard reports over the current tasks: counts per project label and
status, the label list, the filter choices, the zero-filled grid and its
wide pivot.

Labels are project names with `(no project)` for tasks without one, so
projects sharing a name merge, exactly as the dashboard shows them.  Order is
ascending by code point, which is Spark's binary string order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.conventions import ALL_PROJECTS_LABEL, ALL_PROJECTS_VALUE
from taskweave.functions import project_label

def label_status_counts(tasks: DataFrame) -> DataFrame:
    """(project_name, status, task_count): rows per label and status."""
    return tasks.groupBy(
        project_label("project").alias("project_name"), F.col("status")
    ).agg(F.count(F.lit(1)).alias("task_count"))


def label_status_counts_by_day(tasks: DataFrame) -> DataFrame:
    """(run_date, project_name, status, task_count) for every landed day at once."""
    return tasks.groupBy(
        "run_date", project_label("project").alias("project_name"), F.col("status")
    ).agg(F.count(F.lit(1)).alias("task_count"))


def ordered_counts(counts: DataFrame) -> DataFrame:
    return counts.orderBy(F.col("project_name").asc(), F.col("status").asc())


def distinct_labels(tasks: DataFrame) -> DataFrame:
    return tasks.select(project_label("project").alias("project_name")).distinct().orderBy("project_name")


def project_options(tasks: DataFrame) -> DataFrame:
    """Filter choices: `All projects` at position 0, then each label in order.

    The distinct labels are sorted by range and numbered where they lie, each partition
    starting behind those before it, so no task sees all of them.
    """
    spark = tasks.sparkSession
    labels = tasks.select(project_label("project").alias("label")).distinct().orderBy("label")
    places = labels.rdd.zipWithIndex().map(lambda row: (row[1] + 1, row[0][0], row[0][0]))
    numbered = spark.createDataFrame(places, "position long, label string, value string")
    first = spark.createDataFrame(
        [(0, ALL_PROJECTS_LABEL, ALL_PROJECTS_VALUE)], "position int, label string, value string"
    )
    return first.unionByName(numbered.select(F.col("position").cast("int"), "label", "value")).orderBy(
        "position"
    )


def keeps_everything(selected: str | None) -> bool:
    return selected is None or selected == "" or selected == ALL_PROJECTS_VALUE


def filter_project(counts: DataFrame, selected: str | None) -> DataFrame:
    """Keep one label's rows; `__all__`, None and "" keep everything."""
    if keeps_everything(selected):
        return counts
    return counts.where(F.col("project_name") == F.lit(selected))


def project_status_matrix(counts: DataFrame) -> DataFrame:
    """Every observed label x every observed status, 0 where a pair has no tasks.

    The grid of pairs is the report itself; the counts are added to its zeros.
    """
    counts = counts.select("project_name", "status", F.col("task_count").cast("long").alias("task_count"))
    labels, statuses = counts.select("project_name").distinct(), counts.select("status").distinct()
    cells = labels.crossJoin(statuses).withColumn("task_count", F.lit(0).cast("long")).unionByName(counts)
    return cells.groupBy("project_name", "status").agg(F.sum("task_count").alias("task_count")).orderBy("project_name", "status")


def column_names(statuses: list[str | None], taken: str = "project_name") -> list[str]:
    """A distinct column name for each status.

    A null status is `(no status)`.  Column names ignore case, so a status whose
    name is taken gets the first free number behind it: `done`, `done (2)`.
    """
    names, used = [], {taken}
    for status in statuses:
        base = name = "(no status)" if status is None else status
        number = 1
        while name.lower() in used:
            number += 1
            name = f"{base} ({number})"
        used.add(name.lower())
        names.append(name)
    return names


def project_status_pivot(counts: DataFrame) -> DataFrame:
    """Wide grid: one row per label, one column per observed status, zeros in gaps.

    The statuses are the table's columns, so they are collected; they are ordered by
    code point with null first, and named by `column_names`.
    """
    statuses = [r["status"] for r in counts.select("status").distinct().collect()]
    statuses.sort(key=lambda s: (s is not None, s or ""))
    cells = [
        F.coalesce(F.sum(F.when(F.col("status").eqNullSafe(F.lit(s)), F.col("task_count"))), F.lit(0)).cast("long").alias(name)
        for s, name in zip(statuses, column_names(statuses))
    ]
    if not cells:
        return counts.select("project_name").distinct()
    return counts.groupBy("project_name").agg(*cells).orderBy("project_name")


_LABEL = "COALESCE(project.name, '(no project)')"

# Check SQL (DuckDB) for the reports; `{day}` is the current-tasks day.
TASK_COUNT_BY_PROJECT_STATUS_SQL = f"""
SELECT {_LABEL} AS project_name, status, count(*)::BIGINT AS task_count
FROM landed_tasks WHERE run_date = DATE '{{day}}'
GROUP BY {_LABEL}, status
ORDER BY 1, 2
"""

DISTINCT_PROJECTS_SQL = f"""
SELECT DISTINCT {_LABEL} AS project_name
FROM landed_tasks WHERE run_date = DATE '{{day}}' ORDER BY 1
"""

PROJECT_OPTIONS_SQL = f"""
SELECT 0 AS position, 'All projects' AS label, '__all__' AS value
UNION ALL
SELECT (row_number() OVER (ORDER BY label))::INT, label, label FROM (
  SELECT DISTINCT {_LABEL} AS label FROM landed_tasks WHERE run_date = DATE '{{day}}')
"""

PROJECT_FILTER_SQL = f"""
SELECT {_LABEL} AS project_name, status, count(*)::BIGINT AS task_count
FROM landed_tasks WHERE run_date = DATE '{{day}}'
GROUP BY {_LABEL}, status
HAVING {_LABEL} = '{{selected}}'
ORDER BY 1, 2
"""

PROJECT_STATUS_MATRIX_SQL = f"""
WITH counts AS (
  SELECT {_LABEL} AS project_name, status, count(*)::BIGINT AS task_count
  FROM landed_tasks WHERE run_date = DATE '{{day}}'
  GROUP BY {_LABEL}, status),
labels AS (SELECT DISTINCT project_name FROM counts),
statuses AS (SELECT DISTINCT status FROM counts)
SELECT l.project_name, s.status, COALESCE(c.task_count, 0)::BIGINT AS task_count
FROM labels l CROSS JOIN statuses s
LEFT JOIN counts c ON c.project_name = l.project_name AND c.status IS NOT DISTINCT FROM s.status
ORDER BY 1, 2
"""

TASK_COUNT_HISTORY_SQL = f"""
SELECT run_date, {_LABEL} AS project_name, status, count(*)::BIGINT AS task_count
FROM landed_tasks GROUP BY run_date, {_LABEL}, status
"""
