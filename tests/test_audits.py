"""Audits, project checks and current-day lists against check SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from taskweave import schemas
from taskweave.operators import audits as A
from taskweave.operators import current_day as C
from taskweave.operators import projects as P
from taskweave.operators import reports as R
from taskweave.operators import snapshot as S
from taskweave.operators import trends as T
from taskweave.plans import audits, reporting
from taskweave.plans.defaults import REPORT_DAY
from tests.compare import assert_same_rows

DAY = REPORT_DAY.isoformat()

CASES = [
    (reporting.raw_tasks, S.RAW_TASKS_SQL),
    (reporting.overdue_flags, S.OVERDUE_FLAGS_SQL),
    (reporting.owner_workload, C.OWNER_WORKLOAD_SQL),
    (reporting.project_health, C.PROJECT_HEALTH_SQL),
    (reporting.overdue_tasks, C.OVERDUE_TASKS_SQL),
    (reporting.overdue_aging_buckets, C.OVERDUE_AGING_BUCKETS_SQL),
    (reporting.top_overdue_projects, C.TOP_OVERDUE_PROJECTS_SQL),
    (reporting.stale_open_tasks, C.STALE_OPEN_TASKS_SQL),
    (reporting.due_soon_tasks, C.DUE_SOON_TASKS_SQL),
    (audits.due_date_quality, A.DUE_DATE_QUALITY_SQL),
    (audits.status_values_audit, A.STATUS_VALUES_AUDIT_SQL),
    (audits.landed_duplicates_audit, A.LANDED_DUPLICATES_AUDIT_SQL),
    (audits.landing_lateness, A.LANDING_LATENESS_SQL),
    (audits.raw_tasks_conformance, A.RAW_TASKS_CONFORMANCE_SQL),
    (audits.snapshot_reconciliation, A.SNAPSHOT_RECONCILIATION_SQL),
    (audits.snapshot_rebuild_diff, A.SNAPSHOT_REBUILD_DIFF_SQL),
    (audits.snapshot_gap_fill, A.SNAPSHOT_GAP_FILL_SQL),
    (audits.task_count_history, R.TASK_COUNT_HISTORY_SQL),
    (audits.overdue_trend_backfilled, T.OVERDUE_TREND_BACKFILLED_SQL),
    (audits.project_rename_log, P.PROJECT_RENAME_LOG_SQL),
    (audits.owner_email_changes, P.OWNER_EMAIL_CHANGES_SQL),
    (audits.project_catalog_current, P.PROJECT_CATALOG_CURRENT_SQL),
    (audits.project_name_collisions, P.PROJECT_NAME_COLLISIONS_SQL),
    (audits.unknown_project_refs, P.UNKNOWN_PROJECT_REFS_SQL),
    (audits.tasks_in_archived_projects, P.TASKS_IN_ARCHIVED_PROJECTS_SQL),
    (audits.projects_without_tasks, P.PROJECTS_WITHOUT_TASKS_SQL),
]


@pytest.mark.parametrize("fn, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, duck, fn, sql):
    assert_same_rows(fn(spark, tables_dir), duck, sql.format(day=DAY))


def test_gap_fill_lists_every_missing_day_and_what_a_rebuild_adds(spark):
    day = [dt.date(2026, 6, n) for n in range(1, 8)]

    def stored(d):
        return (d, 1, "P", 1, "a@example.com", "todo", 3, 1)

    def landed(d, i, status="todo", due=None, project=None):
        return (d, dt.datetime.combine(d, dt.time(1)), i, "t", "", status, due, (1, "a@example.com", "A"), project,
                "2026-05-01T00:00:00Z", "2026-05-01T00:00:00Z")

    snaps = spark.createDataFrame([stored(day[0]), stored(day[1]), stored(day[3])], schemas.DAILY_SNAPSHOT)
    tasks = spark.createDataFrame(
        [
            landed(day[3], 1),  # a stored day with an extract is not a gap
            landed(day[4], 1, due="2026-06-01"), landed(day[4], 1, due="2026-06-01"),  # repeats count twice
            landed(day[4], 2, "done", project=(5, "Q")),
            landed(day[6], 1, due="2026-6-9"),
            # 2026-06-03 and 2026-06-06 have no extract
        ],
        schemas.LANDED_TASKS,
    )
    got = [tuple(r) for r in A.snapshot_gap_fill(snaps, tasks).collect()]
    assert got == [
        (day[2], False, None, None, None),
        (day[4], True, 2, 3, 2),
        (day[5], False, None, None, None),
        (day[6], True, 1, 1, 0),
    ]


def test_gap_fill_without_stored_days_is_empty(spark):
    snaps = spark.createDataFrame([], schemas.DAILY_SNAPSHOT)
    tasks = spark.read.schema(schemas.LANDED_TASKS).parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "landed_tasks.parquet"))
    assert A.snapshot_gap_fill(snaps, tasks).count() == 0


def test_unknown_project_refs_lists_missing_and_id_less_projects(spark):
    d = dt.date(2026, 7, 14)

    def task(i, project):
        return (d, dt.datetime(2026, 7, 15), i, "t", "", "todo", None, (1, "a@example.com", "A"), project,
                "2026-05-01T00:00:00Z", "2026-05-01T00:00:00Z")

    tasks = spark.createDataFrame(
        [task(1, (5, "Known")), task(2, (6, "Gone")), task(2, (6, "Gone")), task(3, (None, "No id")), task(4, None)],
        schemas.LANDED_TASKS,
    )
    projects = spark.createDataFrame(
        [(d, 5, "Known", None, "2026-01-01T00:00:00Z", None), (dt.date(2026, 7, 13), 6, "Gone", None,
                                                               "2026-01-01T00:00:00Z", None)],
        schemas.LANDED_PROJECTS,
    )
    got = {(r["id"], r["project_id"]) for r in P.unknown_project_refs(tasks, projects, d).collect()}
    assert got == {(2, 6), (3, None)}
