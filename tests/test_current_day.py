"""Current-day reports against check SQL on the sf0.01 tables."""

from __future__ import annotations


import pytest

from taskweave.operators import reports, snapshot, trends
from taskweave.plans import reporting
from taskweave.plans.defaults import FILTER_LABEL, REPORT_DAY
from tests.compare import assert_same_rows

DAY = REPORT_DAY.isoformat()


def test_daily_task_snapshot_matches_sql(spark, tables_dir, duck):
    df = reporting.daily_task_snapshot(spark, tables_dir)
    assert df.columns == [
        "snapshot_date", "project_id", "project_name", "owner_id",
        "owner_email", "status", "task_count", "overdue_count",
    ]
    assert_same_rows(df, duck, snapshot.DAILY_TASK_SNAPSHOT_SQL.format(day=DAY))


@pytest.mark.parametrize(
    "fn, sql",
    [
        (reporting.task_count_by_project_status, reports.TASK_COUNT_BY_PROJECT_STATUS_SQL),
        (reporting.distinct_projects, reports.DISTINCT_PROJECTS_SQL),
        (reporting.project_options, reports.PROJECT_OPTIONS_SQL),
        (reporting.project_status_matrix, reports.PROJECT_STATUS_MATRIX_SQL),
    ],
)
def test_label_reports_match_sql(spark, tables_dir, duck, fn, sql):
    assert_same_rows(fn(spark, tables_dir), duck, sql.format(day=DAY, selected=FILTER_LABEL))


def test_project_filter_matches_sql(spark, tables_dir, duck):
    df = reporting.project_filter(spark, tables_dir)
    assert_same_rows(df, duck, reports.PROJECT_FILTER_SQL.format(day=DAY, selected=FILTER_LABEL))


@pytest.mark.parametrize(
    "fn, sql",
    [
        (reporting.overdue_trend, trends.OVERDUE_TREND_SQL),
        (reporting.overdue_trend_by_project, trends.OVERDUE_TREND_BY_PROJECT_SQL),
        (reporting.owner_overdue_trend, trends.OWNER_OVERDUE_TREND_SQL),
        (reporting.overdue_trend_7day_average, trends.OVERDUE_TREND_7DAY_AVERAGE_SQL),
        (reporting.snapshot_day_over_day, trends.SNAPSHOT_DAY_OVER_DAY_SQL),
        (reporting.missing_snapshot_days, trends.MISSING_SNAPSHOT_DAYS_SQL),
    ],
)
def test_trends_match_sql(spark, tables_dir, duck, fn, sql):
    assert_same_rows(fn(spark, tables_dir), duck, sql)
