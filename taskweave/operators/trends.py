"""Trends over the stored snapshot table.

All of them read the pre-aggregated snapshot rows rather than task rows.
Per-day figures are hash aggregations; the trailing average and the
day-over-day change avoid single-partition windows by fanning each day out
to the days it contributes to and aggregating again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskweave.functions.temporal import due_date_sql


def overdue_trend(snapshots: DataFrame) -> DataFrame:
    """(snapshot_date, total_overdue) per stored day, in date order."""
    return (
        snapshots.groupBy("snapshot_date")
        .agg(F.sum("overdue_count").cast("long").alias("total_overdue"))
        .orderBy("snapshot_date")
    )


def backfilled_overdue_trend(snapshots: DataFrame, landed_totals: DataFrame) -> DataFrame:
    """The overdue trend as it reads once every landed day has been rebuilt:
    landed days from their extract's totals, other stored days as stored.

    `landed_totals` has (run_date, overdue), one row per landed day.
    """
    landed = landed_totals.select(
        F.col("run_date").alias("snapshot_date"), F.col("overdue").cast("long").alias("total_overdue")
    )
    stored = snapshots.groupBy("snapshot_date").agg(F.sum("overdue_count").cast("long").alias("total_overdue"))
    kept = stored.join(landed.select("snapshot_date"), "snapshot_date", "left_anti")
    return kept.unionByName(landed).orderBy("snapshot_date")


def overdue_trend_by_project(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("snapshot_date", "project_id", "project_name").agg(
        F.sum("task_count").cast("long").alias("total_tasks"),
        F.sum("overdue_count").cast("long").alias("total_overdue"),
    )


def owner_overdue_trend(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("snapshot_date", "owner_id").agg(
        F.sum("task_count").cast("long").alias("total_tasks"),
        F.sum("overdue_count").cast("long").alias("total_overdue"),
    )


def trailing_average(daily: DataFrame, value: str, days: int = 7) -> DataFrame:
    """Mean of `value` over the present dates in [d - days + 1, d], per present d.

    Each daily row is sent to the `days` dates it contributes to and summed
    there; the result is restricted to dates that are present.
    """
    fanned = daily.select(
        F.col("snapshot_date"), F.col(value).alias("_v"), F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k")
    ).select(F.date_add("snapshot_date", F.col("_k")).alias("snapshot_date"), "_v")
    windows = fanned.groupBy("snapshot_date").agg(
        F.avg("_v").alias(f"avg_{days}d"), F.count(F.lit(1)).cast("int").alias("days_in_window")
    )
    return daily.join(windows, "snapshot_date", "inner")


def overdue_trend_7day_average(snapshots: DataFrame) -> DataFrame:
    daily = snapshots.groupBy("snapshot_date").agg(F.sum("overdue_count").cast("long").alias("total_overdue"))
    return trailing_average(daily, "total_overdue", 7).select(
        "snapshot_date", "total_overdue", "avg_7d", "days_in_window"
    )


def previous_stored_day(days: DataFrame, column: str = "snapshot_date") -> DataFrame:
    """(day, prev_date) for a table of distinct days: the latest earlier day.

    The day list has one row per calendar day stored, so the window over it
    is bounded by the calendar, not by the data volume.
    """
    return days.select(
        F.col(column), F.lag(column).over(Window.orderBy(column)).alias("prev_date")
    )


def snapshot_day_over_day(snapshots: DataFrame) -> DataFrame:
    per = snapshots.groupBy("snapshot_date", "project_id").agg(
        F.sum("task_count").cast("long").alias("tasks"),
        F.sum("overdue_count").cast("long").alias("overdue"),
    )
    days = previous_stored_day(per.select("snapshot_date").distinct())
    cur = per.join(F.broadcast(days), "snapshot_date")
    prev = per.select(
        F.col("snapshot_date").alias("prev_date"),
        "project_id",
        F.col("tasks").alias("_pt"),
        F.col("overdue").alias("_po"),
    )
    j = cur.join(prev, ["prev_date", "project_id"], "left")
    has_prev = F.col("prev_date").isNotNull()
    return j.select(
        "snapshot_date",
        "project_id",
        "tasks",
        "overdue",
        "prev_date",
        F.when(has_prev, F.col("tasks") - F.coalesce("_pt", F.lit(0))).alias("delta_tasks"),
        F.when(has_prev, F.col("overdue") - F.coalesce("_po", F.lit(0))).alias("delta_overdue"),
    )


def missing_days(snapshots: DataFrame) -> DataFrame:
    """Calendar days strictly between the first and last stored day with no rows."""
    bounds = snapshots.agg(F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi"))
    calendar = bounds.where(F.date_diff("hi", "lo") >= 2).select(
        F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("snapshot_date")
    )
    present = snapshots.select("snapshot_date").distinct()
    return calendar.join(present, "snapshot_date", "left_anti").orderBy("snapshot_date")


OVERDUE_TREND_SQL = """
SELECT snapshot_date, sum(overdue_count)::BIGINT AS total_overdue
FROM snapshot_history GROUP BY 1 ORDER BY 1
"""

OVERDUE_TREND_BY_PROJECT_SQL = """
SELECT snapshot_date, project_id, project_name,
       sum(task_count)::BIGINT AS total_tasks, sum(overdue_count)::BIGINT AS total_overdue
FROM snapshot_history GROUP BY 1, 2, 3
"""

OWNER_OVERDUE_TREND_SQL = """
SELECT snapshot_date, owner_id,
       sum(task_count)::BIGINT AS total_tasks, sum(overdue_count)::BIGINT AS total_overdue
FROM snapshot_history GROUP BY 1, 2
"""

OVERDUE_TREND_7DAY_AVERAGE_SQL = """
WITH d AS (SELECT snapshot_date, sum(overdue_count)::BIGINT AS total_overdue FROM snapshot_history GROUP BY 1)
SELECT a.snapshot_date, a.total_overdue, avg(b.total_overdue)::DOUBLE AS avg_7d, count(*)::INT AS days_in_window
FROM d a JOIN d b ON b.snapshot_date BETWEEN a.snapshot_date - INTERVAL 6 DAY AND a.snapshot_date
GROUP BY 1, 2
"""

SNAPSHOT_DAY_OVER_DAY_SQL = """
WITH per AS (SELECT snapshot_date, project_id, sum(task_count)::BIGINT AS tasks,
                    sum(overdue_count)::BIGINT AS overdue FROM snapshot_history GROUP BY 1, 2),
days AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
         FROM (SELECT DISTINCT snapshot_date FROM per))
SELECT p.snapshot_date, p.project_id, p.tasks, p.overdue, d.prev_date,
       CASE WHEN d.prev_date IS NOT NULL THEN p.tasks - COALESCE(q.tasks, 0) END::BIGINT AS delta_tasks,
       CASE WHEN d.prev_date IS NOT NULL THEN p.overdue - COALESCE(q.overdue, 0) END::BIGINT AS delta_overdue
FROM per p JOIN days d USING (snapshot_date)
LEFT JOIN per q ON q.snapshot_date = d.prev_date AND q.project_id = p.project_id
"""

MISSING_SNAPSHOT_DAYS_SQL = """
WITH b AS (SELECT min(snapshot_date) AS lo, max(snapshot_date) AS hi FROM snapshot_history)
SELECT CAST(g.d AS DATE) AS snapshot_date
FROM b, generate_series(b.lo + INTERVAL 1 DAY, b.hi - INTERVAL 1 DAY, INTERVAL 1 DAY) g(d)
WHERE b.lo < b.hi AND CAST(g.d AS DATE) NOT IN (SELECT snapshot_date FROM snapshot_history)
ORDER BY 1
"""

OVERDUE_TREND_BACKFILLED_SQL = f"""
WITH l AS (SELECT run_date AS snapshot_date,
                  count(*) FILTER (WHERE status IS NOT NULL AND status <> 'done'
                                   AND {due_date_sql('due_date')} < run_date)::BIGINT AS total_overdue
           FROM landed_tasks GROUP BY 1)
SELECT snapshot_date, sum(overdue_count)::BIGINT AS total_overdue FROM snapshot_history
WHERE snapshot_date NOT IN (SELECT snapshot_date FROM l) GROUP BY 1
UNION ALL SELECT * FROM l ORDER BY 1
"""
