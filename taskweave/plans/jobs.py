"""Load jobs and page-log reports over a folder of sync tables.

Jobs that write run against a fresh warehouse under the shared folder, seeded
with the stored snapshot history as it stood before the run, and return the
table they leave behind.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from taskweave import storage
from taskweave.functions.temporal import due_date_sql
from taskweave.operators.snapshot import daily_task_snapshot, flatten_tasks, on_day
from taskweave.plans import erasure, landing
from taskweave.plans.export import JdbcTarget, export_raw_tasks, export_snapshot_days
from taskweave.plans.defaults import DROP_DAY, ERASED_OWNERS, RELOAD_DAY, REPORT_DAY, SYNC_DAY
from taskweave.plans.sync import DailySync, SyncInterrupted, backfill_snapshots
from taskweave.plans.warehouse import LoadRejected, Warehouse
from taskweave.sources import pages as P
from taskweave.sources import tables

log = logging.getLogger(__name__)


def fresh_warehouse(spark: SparkSession, kind: str) -> tuple[Warehouse, str]:
    run = storage.new_run_folder(spark, kind)
    return Warehouse(spark, storage.new_name("taskweave"), run), run


def seeded_warehouse(spark: SparkSession, tables_dir: str, kind: str) -> tuple[Warehouse, str]:
    """A fresh warehouse whose snapshot table holds the stored history."""
    wh, run = fresh_warehouse(spark, kind)
    wh.append_snapshots(tables.snapshot_history(spark, tables_dir))
    return wh, run


def ensure_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create both stored tables if absent (twice, to show it keeps data)."""
    wh, _ = seeded_warehouse(spark, tables_dir, "ensure_tables")
    wh.ensure_tables()
    wh.ensure_tables()
    return wh.snapshots()


def drop_snapshot_day(spark: SparkSession, tables_dir: str, day: dt.date = DROP_DAY) -> DataFrame:
    wh, _ = seeded_warehouse(spark, tables_dir, "drop_snapshot_day")
    wh.drop_snapshot_day(day)
    return wh.snapshots()


def replace_snapshot_day(spark: SparkSession, tables_dir: str, day: dt.date = RELOAD_DAY) -> DataFrame:
    """Reload one stored day from its landed extract."""
    wh, _ = seeded_warehouse(spark, tables_dir, "replace_snapshot_day")
    rows = daily_task_snapshot(tables.landed_tasks(spark, tables_dir), day)
    try:
        wh.replace_snapshot_day(rows, day)
    except LoadRejected as rejected:
        log.warning("snapshot load for %s rejected: %s", day, rejected.violations)
    return wh.snapshots()


def replace_raw_tasks(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Replace the current-state table with a landed day's rows, if they pass
    the required-column checks; otherwise the table keeps its content."""
    wh, _ = fresh_warehouse(spark, "replace_raw_tasks")
    wh.ensure_raw_tasks_table()
    rows = flatten_tasks(on_day(tables.landed_tasks(spark, tables_dir), day))
    try:
        wh.replace_raw_tasks(rows)
    except LoadRejected as rejected:
        log.warning("current tasks load for %s rejected: %s", day, rejected.violations)
    return wh.raw_tasks()


def snapshot_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = seeded_warehouse(spark, tables_dir, "snapshot_backfill")
    backfill_snapshots(wh, tables.landed_tasks(spark, tables_dir))
    return wh.snapshots()


def daily_sync(spark: SparkSession, tables_dir: str, day: dt.date = SYNC_DAY) -> DataFrame:
    """One day's sync from the recorded pages; returns the snapshot table after it."""
    wh, run = seeded_warehouse(spark, tables_dir, "daily_sync")
    DailySync(spark, wh, f"{run}/landed").run(tables.api_pages(spark, tables_dir), day)
    return wh.snapshots()


def daily_sync_rerun(spark: SparkSession, tables_dir: str, day: dt.date = SYNC_DAY) -> DataFrame:
    """The sync for a day stopped after each step in turn, then run to the end
    twice; the tables end as after one clean run."""
    wh, run = seeded_warehouse(spark, tables_dir, "daily_sync_rerun")
    job = DailySync(spark, wh, f"{run}/landed")
    pages = tables.api_pages(spark, tables_dir)
    for stop in ("land", "validate", "raw_tasks", "snapshot", None, None):
        try:
            job.run(pages, day, stop_after=stop)
        except SyncInterrupted as stopped:
            log.info("%s", stopped)
    return wh.snapshots()


def erase_owner_data(spark: SparkSession, tables_dir: str, owners: tuple[int, ...] = ERASED_OWNERS) -> DataFrame:
    """Erase owners' emails and names from a store that holds the folder's tables; returns the snapshot table after it."""
    wh, run = seeded_warehouse(spark, tables_dir, "erase_owner_data")
    for name, schema in erasure.STORED.items():
        tables.read_table(spark, tables_dir, name, schema).hint("rebalance", "run_date").write.partitionBy("run_date").parquet(tables.table_path(run, name))
    erasure.erase_owners(wh, run, list(owners))
    return wh.snapshots()


def warehouse_export(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Export the current tasks of `day` and every stored snapshot day into a
    SQL warehouse over JDBC, twice (a rerun must not double a day), and read
    the exported snapshot table back.

    The target here is an embedded Derby database in the run folder, which
    lives inside the Spark JVM; a real deployment passes its warehouse URL.
    """
    run = storage.new_run_folder(spark, "warehouse_export").removeprefix("file:")
    target = JdbcTarget(f"jdbc:derby:{run}/derby;create=true", "org.apache.derby.jdbc.EmbeddedDriver", connections=1)
    history = tables.snapshot_history(spark, tables_dir)
    days = sorted(r["snapshot_date"] for r in history.select("snapshot_date").distinct().collect())
    raw = flatten_tasks(on_day(tables.landed_tasks(spark, tables_dir), day))
    for _ in range(2):
        export_raw_tasks(target, raw)
        export_snapshot_days(spark, target, history, days)
    exported = target.read(spark, "DAILY_TASK_SNAPSHOT")
    return exported.select(*history.columns)


def land_task_pages(spark: SparkSession, tables_dir: str, day: dt.date = SYNC_DAY) -> DataFrame:
    run = storage.new_run_folder(spark, "land_task_pages")
    landed = landing.land_tasks(spark, tables.api_pages(spark, tables_dir), f"{run}/landed", day)
    return landed.drop("landed_at")


def linked_page_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the task records of each run day by following the next links of all its lists."""
    run = storage.new_run_folder(spark, "linked_page_landing")
    return landing.land_linked_tasks(spark, tables.api_responses(spark, tables_dir), run)


def land_project_pages(spark: SparkSession, tables_dir: str, day: dt.date = SYNC_DAY) -> DataFrame:
    run = storage.new_run_folder(spark, "land_project_pages")
    return landing.land_projects(
        spark, tables.api_pages(spark, tables_dir), f"{run}/landed", f"{run}/staging/projects", day
    )


def ingest_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = storage.new_run_folder(spark, "ingest_projects")
    return landing.infer_projects(spark, tables.api_pages(spark, tables_dir), f"{run}/staging/projects")


def ingest_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.ingest_tasks(tables.api_pages(spark, tables_dir))


def page_unnest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.page_unnest(tables.api_pages(spark, tables_dir))


def page_fetch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.fetch_audit(tables.api_pages(spark, tables_dir))


def extract_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.extract_completeness(tables.api_pages(spark, tables_dir))


def bad_page_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every bad fetch to a quarantine table partitioned by run day and
    return the table; reruns replace the days they cover."""
    run = storage.new_run_folder(spark, "quarantine")
    path = f"{run}/bad_fetches"
    bad = P.bad_fetches(tables.api_pages(spark, tables_dir))
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)
    stored = spark.read.schema(bad.schema).parquet(path)
    return stored.select(*bad.columns)


# Check SQL (DuckDB) for the load jobs' end states, used by the tests.
_due = due_date_sql
_LOG = P.PAGE_LOG_SQL
_TYPED = P.TYPED_TASK_SQL

_SNAPSHOT_OF = """SELECT {day} AS snapshot_date,
       CASE WHEN project IS NULL THEN 0 ELSE project.id END AS project_id,
       CASE WHEN project IS NULL THEN '(no project)' ELSE project.name END AS project_name,
       owner.id AS owner_id, owner.email AS owner_email, status, count(*)::BIGINT AS task_count,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 'done' AND {due} < {day})::BIGINT AS overdue_count
FROM {src} GROUP BY ALL"""

ENSURE_TABLES_SQL = "SELECT * FROM snapshot_history"

DROP_SNAPSHOT_DAY_SQL = "SELECT * FROM snapshot_history WHERE snapshot_date <> DATE '{day}'"

REPLACE_SNAPSHOT_DAY_SQL = (
    "WITH n AS ("
    + _SNAPSHOT_OF.format(day="DATE '{day}'", due=_due("due_date"), src="landed_tasks WHERE run_date = DATE '{day}'")
    + "), bad AS (SELECT count(*) > 0 AS b FROM n WHERE project_name IS NULL OR owner_id IS NULL "
    "OR owner_email IS NULL OR status IS NULL OR project_id IS NULL) "
    "SELECT * FROM snapshot_history WHERE snapshot_date <> DATE '{day}' OR (SELECT b FROM bad) "
    "OR NOT EXISTS (SELECT 1 FROM n) "
    "UNION ALL SELECT * FROM n WHERE NOT (SELECT b FROM bad)"
)

SNAPSHOT_BACKFILL_SQL = (
    "SELECT * FROM snapshot_history WHERE snapshot_date NOT IN (SELECT run_date FROM landed_tasks) UNION ALL "
    + _SNAPSHOT_OF.format(day="run_date", due=_due("due_date"), src="landed_tasks")
)

DAILY_SYNC_SQL = (
    _LOG
    + f", d AS (SELECT run_date, {_TYPED} FROM e WHERE resource = 'tasks' AND run_date = DATE '{{day}}') "
    + "SELECT * FROM snapshot_history WHERE snapshot_date <> DATE '{day}' UNION ALL "
    + _SNAPSHOT_OF.format(day="DATE '{day}'", due=_due("due_date"), src="d")
)

LAND_TASK_PAGES_SQL = _LOG + f"""
SELECT run_date, {_TYPED} FROM e WHERE resource = 'tasks' AND run_date = DATE '{{day}}'
"""

LAND_PROJECT_PAGES_SQL = _LOG + """
SELECT run_date, json_extract(rec, '$.id')::BIGINT AS id, json_extract_string(rec, '$.name') AS name,
  json_extract(rec, '$.owner_id')::BIGINT AS owner_id, json_extract_string(rec, '$.created_at') AS created_at,
  json_extract_string(rec, '$.archived_at') AS archived_at
FROM e WHERE resource = 'projects' AND run_date = DATE '{day}'
"""
