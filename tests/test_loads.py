"""Load jobs and page-log reports: check SQL and load semantics."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from taskweave import schemas, storage
from taskweave.plans import jobs, landing
from taskweave.plans.defaults import DROP_DAY, RELOAD_DAY, REPORT_DAY, SYNC_DAY
from taskweave.sources import pages as P
from taskweave.sources import tables
from tests.compare import assert_same_rows, spark_rows

CASES = [
    (jobs.ensure_tables, jobs.ENSURE_TABLES_SQL, None),
    (jobs.drop_snapshot_day, jobs.DROP_SNAPSHOT_DAY_SQL, DROP_DAY),
    (jobs.replace_snapshot_day, jobs.REPLACE_SNAPSHOT_DAY_SQL, RELOAD_DAY),
    (jobs.snapshot_backfill, jobs.SNAPSHOT_BACKFILL_SQL, None),
    (jobs.daily_sync, jobs.DAILY_SYNC_SQL, SYNC_DAY),
    (jobs.daily_sync_rerun, jobs.DAILY_SYNC_SQL, SYNC_DAY),
    (jobs.land_task_pages, jobs.LAND_TASK_PAGES_SQL, SYNC_DAY),
    (jobs.land_project_pages, jobs.LAND_PROJECT_PAGES_SQL, SYNC_DAY),
    (jobs.ingest_tasks, P.INGEST_TASKS_SQL, None),
    (jobs.ingest_projects, P.INGEST_PROJECTS_SQL, None),
    (jobs.page_fetch_audit, P.PAGE_FETCH_AUDIT_SQL, None),
    (jobs.extract_completeness, P.EXTRACT_COMPLETENESS_SQL, None),
    (jobs.bad_page_quarantine, P.BAD_PAGE_QUARANTINE_SQL, None),
]


@pytest.mark.parametrize("fn, sql, day", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, duck, fn, sql, day):
    assert_same_rows(fn(spark, tables_dir), duck, sql.format(day=day.isoformat() if day else ""))


def test_page_unnest_keys_and_records(spark, tables_dir, duck):
    df = jobs.page_unnest(spark, tables_dir)
    assert_same_rows(df.drop("record"), duck, P.PAGE_UNNEST_KEYS_SQL)
    assert_same_rows(df, duck, P.PAGE_UNNEST_SQL)
    # Each record is the page element itself: its id parses back out of the text.
    bad = df.where(F.get_json_object("record", "$.id").cast("long") != F.col("id")).count()
    assert bad == 0


def test_replace_raw_tasks_matches_flat_rows(spark, tables_dir, duck):
    from taskweave.operators.snapshot import REPLACE_RAW_TASKS_SQL

    assert_same_rows(jobs.replace_raw_tasks(spark, tables_dir), duck, REPLACE_RAW_TASKS_SQL.format(day=REPORT_DAY))


# -- load semantics on small tables built here ---------------------------------

D = dt.date(2026, 7, 15)


def _snap(spark, rows):
    return spark.createDataFrame(rows, schemas.DAILY_SNAPSHOT)


def _row(day, status="todo", n=1):
    return (day, 0, "(no project)", 1, "a@example.com", status, n, 0)


def _raw(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_TASKS)


def _task(i, owner=1):
    ts = dt.datetime(2026, 6, 1, 10, 0, 0)
    return (i, f"Task {i}", "", "todo", None, owner, "a@example.com", None, None, ts, ts)


def test_incomplete_extract_fails_without_writing(spark, tables_dir):
    pages = tables.api_pages(spark, tables_dir)
    run = storage.new_run_folder(spark, "test")
    with pytest.raises(landing.ExtractIncomplete):
        landing.land_tasks(spark, pages, f"{run}/landed", dt.date(2026, 7, 16))
    assert not os.path.exists(f"{run}/landed".removeprefix("file:"))


def test_sync_rerun_tables_equal_one_clean_run(spark, tables_dir):
    once = spark_rows(jobs.daily_sync(spark, tables_dir))
    again = spark_rows(jobs.daily_sync_rerun(spark, tables_dir))
    assert sorted(once, key=repr) == sorted(again, key=repr)
