"""Data-quality audits of the landed extracts and the stored snapshots.

Each audit is one or two hash aggregations keyed by run day (a few hundred
keys at most), with partial aggregation before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.conventions import CLOSED_STATUS
from taskweave.dates import as_date
from taskweave.functions import due_date_form, is_closed, is_iso_instant, row_digest, utc_midnight
from taskweave.functions.temporal import due_date_sql
from taskweave.operators.snapshot import on_day, overdue_totals_by_run_date, snapshot_by_run_date
from taskweave.schemas import DAILY_SNAPSHOT_GROUP_KEY


def due_date_quality(tasks: DataFrame) -> DataFrame:
    form = due_date_form("due_date")
    return tasks.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("task_rows"),
        F.count_if(form == "null").alias("null_count"),
        F.count_if(form == "empty").alias("empty_count"),
        F.count_if(form == "iso").alias("iso_count"),
        F.count_if(form == "unpadded").alias("unpadded_count"),
        F.count_if(form == "invalid").alias("invalid_count"),
    )


def status_values_audit(tasks: DataFrame) -> DataFrame:
    """Every status spelling per day, with whether it closes a task and whether
    it merely looks closed once trimmed and lower-cased."""
    counts = tasks.groupBy("run_date", "status").agg(F.count(F.lit(1)).alias("task_rows"))
    return counts.select(
        "run_date",
        "status",
        "task_rows",
        is_closed("status").alias("closes"),
        F.coalesce(F.lower(F.trim(F.col("status"))) == F.lit(CLOSED_STATUS), F.lit(False)).alias("looks_done"),
    )


def landed_duplicates_audit(tasks: DataFrame) -> DataFrame:
    """Per day: rows, distinct ids, exact repeats and ids with conflicting versions.

    Rows are compared through a digest of all their columns, grouped within
    (run day, id), so the shuffle carries keys and digests, not long text.
    Grouping goes row version -> id -> day; each level shrinks the data.
    """
    digest = row_digest(*tasks.columns)
    whole = tasks.groupBy("run_date", "id", digest.alias("_row")).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = whole.groupBy("run_date", "id").agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows")
    )
    return per_id.groupBy("run_date").agg(
        F.sum("_rows").cast("long").alias("task_rows"),
        F.count(F.col("id")).alias("distinct_ids"),
        (F.sum("_rows") - F.sum("_versions")).cast("long").alias("exact_repeats"),
        F.count_if((F.col("_versions") >= 2) & F.col("id").isNotNull()).alias("conflicting_ids"),
    )


def landing_lateness(tasks: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """When each run day was landed, and whether later than `late_hours` after
    the end of the day (next midnight UTC)."""
    per = tasks.groupBy("run_date").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("task_rows")
    )
    end_of_day = utc_midnight(F.date_add("run_date", 1))
    lag = (F.unix_micros("landed_at") - F.unix_micros(end_of_day)) / F.lit(3_600_000_000.0)
    return per.select("run_date", "landed_at", "task_rows", lag.alias("lag_hours")).withColumn(
        "late", F.col("lag_hours") > F.lit(late_hours)
    )


CONFORMANCE_COLUMNS = [
    "id",
    "title",
    "description",
    "status",
    "owner_id",
    "owner_email",
    "created_at",
    "updated_at",
    "due_date",
    "project_id",
]


def conformance_violations(tasks: DataFrame) -> DataFrame:
    """Per checked column: rows breaking its rule, next to the row count.

    Rules: required columns are non-null; ids are non-negative; due dates are
    null, empty or a calendar date; instants are ISO-8601.  One aggregation
    pass counts all of them, then the wide row is unpivoted.
    """
    c = F.col
    rules = {
        "id": c("id").isNull() | (c("id") < 0),
        "title": c("title").isNull(),
        "description": c("description").isNull(),
        "status": c("status").isNull(),
        "owner_id": c("owner.id").isNull() | (c("owner.id") < 0),
        "owner_email": c("owner.email").isNull(),
        "created_at": ~is_iso_instant("created_at"),
        "updated_at": ~is_iso_instant("updated_at"),
        "due_date": due_date_form("due_date") == "invalid",
        "project_id": F.coalesce(c("project.id") < 0, F.lit(False)),
    }
    wide = tasks.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.coalesce(rules[name], F.lit(False))).alias(f"_v_{name}") for name in CONFORMANCE_COLUMNS],
    )
    cells = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.col(f"_v_{name}").alias("violations"))
            for name in CONFORMANCE_COLUMNS
        ]
    )
    return wide.select(F.inline(cells), "rows")


def raw_tasks_conformance(tasks: DataFrame, day: dt.date | str) -> DataFrame:
    return conformance_violations(on_day(tasks, as_date(day)))


def snapshot_reconciliation(snapshots: DataFrame, tasks: DataFrame) -> DataFrame:
    """Stored day totals next to the landed extract's totals for the same day."""
    stored = snapshots.groupBy("snapshot_date").agg(
        F.sum("task_count").cast("long").alias("stored_tasks"),
        F.sum("overdue_count").cast("long").alias("stored_overdue"),
    )
    landed = overdue_totals_by_run_date(tasks).select(
        F.col("run_date").alias("snapshot_date"),
        F.col("task_rows").alias("landed_rows"),
        F.col("overdue").alias("landed_overdue"),
    )
    j = stored.join(landed, "snapshot_date", "inner")
    return j.select(
        "snapshot_date",
        "stored_tasks",
        "landed_rows",
        "stored_overdue",
        "landed_overdue",
        ((F.col("stored_tasks") == F.col("landed_rows")) & (F.col("stored_overdue") == F.col("landed_overdue"))).alias(
            "matches"
        ),
    )


_OVERDUE_SQL = f"(status IS NOT NULL AND status <> 'done' AND {due_date_sql('due_date')} < run_date)"

DUE_DATE_QUALITY_SQL = f"""
SELECT run_date, count(*)::BIGINT AS task_rows,
  count(*) FILTER (WHERE due_date IS NULL)::BIGINT AS null_count,
  count(*) FILTER (WHERE due_date = '')::BIGINT AS empty_count,
  count(*) FILTER (WHERE regexp_full_match(due_date, '[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]')
                   AND {due_date_sql('due_date')} IS NOT NULL)::BIGINT AS iso_count,
  count(*) FILTER (WHERE NOT regexp_full_match(due_date, '[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]')
                   AND {due_date_sql('due_date')} IS NOT NULL)::BIGINT AS unpadded_count,
  count(*) FILTER (WHERE due_date <> '' AND {due_date_sql('due_date')} IS NULL)::BIGINT AS invalid_count
FROM landed_tasks GROUP BY run_date
"""

STATUS_VALUES_AUDIT_SQL = """
SELECT run_date, status, count(*)::BIGINT AS task_rows, coalesce(status = 'done', false) AS closes,
       coalesce(lower(trim(status)) = 'done', false) AS looks_done
FROM landed_tasks GROUP BY run_date, status
"""

LANDED_DUPLICATES_AUDIT_SQL = """
WITH w AS (SELECT run_date, id, count(*) AS copies FROM landed_tasks
           GROUP BY run_date, landed_at, id, title, description, status, due_date, owner, project, created_at, updated_at),
i AS (SELECT run_date, id, count(*) AS versions, sum(copies) AS n FROM w GROUP BY run_date, id)
SELECT run_date, sum(n)::BIGINT AS task_rows, count(id)::BIGINT AS distinct_ids,
       (sum(n) - sum(versions))::BIGINT AS exact_repeats,
       count(*) FILTER (WHERE versions >= 2 AND id IS NOT NULL)::BIGINT AS conflicting_ids
FROM i GROUP BY run_date
"""

LANDING_LATENESS_SQL = """
SELECT run_date, max(landed_at) AS landed_at, count(*)::BIGINT AS task_rows,
  (epoch_us(max(landed_at)) - epoch_us(CAST(run_date + 1 AS TIMESTAMP)))::DOUBLE / 3600000000.0 AS lag_hours,
  (epoch_us(max(landed_at)) - epoch_us(CAST(run_date + 1 AS TIMESTAMP)))::DOUBLE / 3600000000.0 > 24 AS late
FROM landed_tasks GROUP BY run_date
"""

SNAPSHOT_RECONCILIATION_SQL = f"""
WITH s AS (SELECT snapshot_date, sum(task_count)::BIGINT AS stored_tasks, sum(overdue_count)::BIGINT AS stored_overdue
           FROM snapshot_history GROUP BY 1),
l AS (SELECT run_date AS snapshot_date, count(*)::BIGINT AS landed_rows,
             count(*) FILTER (WHERE {_OVERDUE_SQL})::BIGINT AS landed_overdue FROM landed_tasks GROUP BY 1)
SELECT snapshot_date, stored_tasks, landed_rows, stored_overdue, landed_overdue,
       stored_tasks = landed_rows AND stored_overdue = landed_overdue AS matches
FROM s JOIN l USING (snapshot_date)
"""

RAW_TASKS_CONFORMANCE_SQL = f"""
WITH t AS (SELECT * FROM landed_tasks WHERE run_date = DATE '{{day}}'),
iso AS (SELECT *, regexp_full_match(created_at, '[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]T[0-9][0-9]:[0-9][0-9]:[0-9][0-9](\\.[0-9]+)?(Z|[+-][0-9][0-9]:[0-9][0-9])') AND TRY_CAST(created_at AS TIMESTAMPTZ) IS NOT NULL AS c_ok,
                  regexp_full_match(updated_at, '[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]T[0-9][0-9]:[0-9][0-9]:[0-9][0-9](\\.[0-9]+)?(Z|[+-][0-9][0-9]:[0-9][0-9])') AND TRY_CAST(updated_at AS TIMESTAMPTZ) IS NOT NULL AS u_ok
        FROM t)
SELECT column_name, violations::BIGINT AS violations, (SELECT count(*) FROM t)::BIGINT AS rows FROM (
  SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL OR id < 0) AS violations FROM iso
  UNION ALL SELECT 'title', count(*) FILTER (WHERE title IS NULL) FROM iso
  UNION ALL SELECT 'description', count(*) FILTER (WHERE description IS NULL) FROM iso
  UNION ALL SELECT 'status', count(*) FILTER (WHERE status IS NULL) FROM iso
  UNION ALL SELECT 'owner_id', count(*) FILTER (WHERE owner.id IS NULL OR owner.id < 0) FROM iso
  UNION ALL SELECT 'owner_email', count(*) FILTER (WHERE owner.email IS NULL) FROM iso
  UNION ALL SELECT 'created_at', count(*) FILTER (WHERE NOT coalesce(c_ok, false)) FROM iso
  UNION ALL SELECT 'updated_at', count(*) FILTER (WHERE NOT coalesce(u_ok, false)) FROM iso
  UNION ALL SELECT 'due_date', count(*) FILTER (WHERE due_date <> '' AND {due_date_sql('due_date')} IS NULL) FROM iso
  UNION ALL SELECT 'project_id', count(*) FILTER (WHERE project.id < 0) FROM iso)
"""


def snapshot_rebuild_diff(snapshots: DataFrame, tasks: DataFrame) -> DataFrame:
    """Groups whose stored counts differ from a rebuild from the landed extract,
    on days both stored and landed: what a reload of those days would change.

    Both sides are reduced to one row per (day, group) before a full outer
    join on the whole group key (null-safe, since names and statuses can be
    null), so no key is hot in the join.
    """
    days = snapshots.select("snapshot_date").distinct().join(
        tasks.select(F.col("run_date").alias("snapshot_date")).distinct(), "snapshot_date"
    )
    key = ["snapshot_date", *DAILY_SNAPSHOT_GROUP_KEY]
    stored = snapshots.join(days, "snapshot_date", "left_semi").groupBy(*key).agg(
        F.sum("task_count").cast("long").alias("stored_tasks"),
        F.sum("overdue_count").cast("long").alias("stored_overdue"),
    )
    landed = tasks.join(days.withColumnRenamed("snapshot_date", "run_date"), "run_date", "left_semi")
    rebuilt = snapshot_by_run_date(landed).select(
        *[F.col(k).alias(f"_r_{k}") for k in key],
        F.col("task_count").alias("rebuilt_tasks"),
        F.col("overdue_count").alias("rebuilt_overdue"),
    )
    cond = [stored[k].eqNullSafe(rebuilt[f"_r_{k}"]) for k in key]
    j = stored.join(rebuilt, cond, "full_outer")
    zero = F.lit(0).cast("long")
    out = j.select(
        *[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in key],
        F.coalesce("stored_tasks", zero).alias("stored_tasks"),
        F.coalesce("rebuilt_tasks", zero).alias("rebuilt_tasks"),
        F.coalesce("stored_overdue", zero).alias("stored_overdue"),
        F.coalesce("rebuilt_overdue", zero).alias("rebuilt_overdue"),
    )
    return out.where(
        (F.col("stored_tasks") != F.col("rebuilt_tasks")) | (F.col("stored_overdue") != F.col("rebuilt_overdue"))
    )


SNAPSHOT_REBUILD_DIFF_SQL = f"""
WITH days AS (SELECT DISTINCT snapshot_date FROM snapshot_history
              WHERE snapshot_date IN (SELECT run_date FROM landed_tasks)),
s AS (SELECT snapshot_date, project_id, project_name, owner_id, owner_email, status,
             sum(task_count)::BIGINT AS stored_tasks, sum(overdue_count)::BIGINT AS stored_overdue
      FROM snapshot_history WHERE snapshot_date IN (SELECT snapshot_date FROM days) GROUP BY ALL),
r AS (SELECT run_date AS snapshot_date, CASE WHEN project IS NULL THEN 0 ELSE project.id END AS project_id,
             CASE WHEN project IS NULL THEN '(no project)' ELSE project.name END AS project_name,
             owner.id AS owner_id, owner.email AS owner_email, status, count(*)::BIGINT AS rebuilt_tasks,
             count(*) FILTER (WHERE {_OVERDUE_SQL})::BIGINT AS rebuilt_overdue
      FROM landed_tasks WHERE run_date IN (SELECT snapshot_date FROM days) GROUP BY ALL)
SELECT coalesce(s.snapshot_date, r.snapshot_date) AS snapshot_date, coalesce(s.project_id, r.project_id) AS project_id,
       CASE WHEN s.snapshot_date IS NOT NULL THEN s.project_name ELSE r.project_name END AS project_name,
       coalesce(s.owner_id, r.owner_id) AS owner_id,
       CASE WHEN s.snapshot_date IS NOT NULL THEN s.owner_email ELSE r.owner_email END AS owner_email,
       CASE WHEN s.snapshot_date IS NOT NULL THEN s.status ELSE r.status END AS status,
       coalesce(s.stored_tasks, 0)::BIGINT AS stored_tasks, coalesce(r.rebuilt_tasks, 0)::BIGINT AS rebuilt_tasks,
       coalesce(s.stored_overdue, 0)::BIGINT AS stored_overdue, coalesce(r.rebuilt_overdue, 0)::BIGINT AS rebuilt_overdue
FROM s FULL OUTER JOIN r ON s.snapshot_date = r.snapshot_date AND s.project_id = r.project_id
  AND s.project_name IS NOT DISTINCT FROM r.project_name AND s.owner_id = r.owner_id
  AND s.owner_email IS NOT DISTINCT FROM r.owner_email AND s.status IS NOT DISTINCT FROM r.status
WHERE coalesce(s.stored_tasks, 0) <> coalesce(r.rebuilt_tasks, 0)
   OR coalesce(s.stored_overdue, 0) <> coalesce(r.rebuilt_overdue, 0)
"""


def snapshot_gap_fill(snapshots: DataFrame, tasks: DataFrame) -> DataFrame:
    """Calendar days without stored snapshot rows, from the first stored day
    through the last stored or landed day, with what a rebuild would add.

    A day with a landed extract can be filled: the row shows how many snapshot
    rows (groups), tasks and overdue tasks its rebuild would store.  A day
    without one (a failed run) stays listed with `rebuildable` false and null
    figures, so the hole in the history remains visible.

    The day lists hold one row per calendar day, so they are broadcast; only
    the landed rows of missing days reach the snapshot aggregation, selected
    by a broadcast semi-join on the run day.
    """
    stored_days = snapshots.select("snapshot_date").distinct()
    landed_days = tasks.select(F.col("run_date").alias("snapshot_date")).distinct()
    bounds = (
        stored_days.withColumn("_stored", F.lit(True))
        .unionByName(landed_days.withColumn("_stored", F.lit(False)))
        .agg(F.min(F.when(F.col("_stored"), F.col("snapshot_date"))).alias("lo"), F.max("snapshot_date").alias("hi"))
    )
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("snapshot_date")
    )
    missing = calendar.join(F.broadcast(stored_days), "snapshot_date", "left_anti")
    landed = tasks.join(F.broadcast(missing.withColumnRenamed("snapshot_date", "run_date")), "run_date", "left_semi")
    per_day = snapshot_by_run_date(landed).groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("snapshot_rows"),
        F.sum("task_count").cast("long").alias("task_count"),
        F.sum("overdue_count").cast("long").alias("overdue_count"),
    )
    return (
        missing.join(F.broadcast(per_day), "snapshot_date", "left")
        .select(
            "snapshot_date",
            F.col("snapshot_rows").isNotNull().alias("rebuildable"),
            "snapshot_rows",
            "task_count",
            "overdue_count",
        )
        .orderBy("snapshot_date")
    )


SNAPSHOT_GAP_FILL_SQL = f"""
WITH b AS (SELECT (SELECT min(snapshot_date) FROM snapshot_history) AS lo,
                  greatest((SELECT max(snapshot_date) FROM snapshot_history),
                           (SELECT max(run_date) FROM landed_tasks)) AS hi),
cal AS (SELECT CAST(g.d AS DATE) AS snapshot_date FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)
        WHERE b.lo IS NOT NULL),
m AS (SELECT snapshot_date FROM cal WHERE snapshot_date NOT IN (SELECT snapshot_date FROM snapshot_history)),
r AS (SELECT run_date AS snapshot_date, CASE WHEN project IS NULL THEN 0 ELSE project.id END AS project_id,
             CASE WHEN project IS NULL THEN '(no project)' ELSE project.name END AS project_name,
             owner.id AS owner_id, owner.email AS owner_email, status, count(*) AS n,
             count(*) FILTER (WHERE {_OVERDUE_SQL}) AS o
      FROM landed_tasks WHERE run_date IN (SELECT snapshot_date FROM m) GROUP BY ALL),
d AS (SELECT snapshot_date, count(*)::BIGINT AS snapshot_rows, sum(n)::BIGINT AS task_count,
             sum(o)::BIGINT AS overdue_count FROM r GROUP BY 1)
SELECT m.snapshot_date, d.snapshot_date IS NOT NULL AS rebuildable, d.snapshot_rows, d.task_count, d.overdue_count
FROM m LEFT JOIN d USING (snapshot_date) ORDER BY 1
"""
