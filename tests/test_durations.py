"""Durations against check SQL, and the forecast against a day-by-day convolution."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from taskweave import schemas
from taskweave.operators import durations, reports
from taskweave.operators import history as operators_history
from taskweave.plans import history, reporting
from taskweave.plans.defaults import REPORT_DAY
from tests.compare import assert_same_rows, spark_rows
from tests.test_plans import plan_text

DAY = dt.date(2026, 8, 1)


def _tasks(spark, rows):
    """Made-up landed rows from (id, day number, status, project)."""
    full = [
        (DAY + dt.timedelta(days=d), None, i, "t", "", s, None, (1, "a@example.com", "A"), p and (p, "P"), "2026-07-30T23:30:00-02:00", "2026-08-01T00:00:00Z")
        for i, d, s, p in rows
    ]
    return spark.createDataFrame(full, schemas.LANDED_TASKS)


def test_recorded_history_matches_sql(spark, tables_dir, duck):
    assert_same_rows(history.completion_survival(spark, tables_dir), duck, durations.COMPLETION_SURVIVAL_SQL)
    assert_same_rows(history.overdue_change_breakdown(spark, tables_dir), duck, operators_history.OVERDUE_CHANGE_BREAKDOWN_SQL)
    assert_same_rows(history.time_in_status(spark, tables_dir), duck, durations.TIME_IN_STATUS_SQL)


def test_survival_of_late_and_unfinished_tasks(spark):
    # Created on July 31st UTC. 1 is done at age 3; 2 is seen to age 4; 3 enters at age 3, done at 5; 4 was done on entry.
    rows = [(1, 0, "todo", 1), (1, 2, "done", 1), (2, 0, "todo", 1), (2, 3, "Done", 1), (3, 2, "todo", 1), (3, 4, "done", 1), (3, 5, "todo", 1), (4, 0, "done", 1)]
    assert sorted(spark_rows(durations.completion_survival(_tasks(spark, rows)))) == [(3, 2, 1, 0.5), (5, 1, 1, 0.0)]


def test_stays_with_missing_days_and_reopened_tasks(spark):
    rows = [(9, d, "todo", None) for d in (0, 1, 2, 3, 5, 6)]  # the table has no fourth day
    rows += [(1, 1, " Todo", 7), (1, 2, "todo", 8), (1, 3, "done", 8), (1, 5, "todo ", None), (1, 6, "done", 7)]
    rows += [(2, 0, "todo", 7), (2, 1, "done", 7), (3, 1, "todo", 7), (3, 3, "done", 7)]  # from the first day; not seen to leave
    assert sorted(spark_rows(durations.time_in_status(_tasks(spark, rows)))) == [(0, "todo", 1, 1.0, 1, 1), (7, "todo", 1, 2.0, 2, 2), (8, "done", 1, 2.0, 2, 2)]


def _chance(backlog, counts, days):
    """The chance that the daily draws reach the backlog, one day after the other."""
    sums = np.ones(1)
    for _ in range(days):
        sums = np.convolve(sums, np.bincount(counts) / len(counts))[:backlog]
    return 1 - sums.sum() if days else 0.0


def test_forecast_days(monkeypatch):
    draw = random.Random(4)
    cases = [(1, [0, 0, 1]), (30, [7]), (200, [0] * 40 + [1]), (60, [0, 10, 20])]
    cases += [(draw.randint(1, 300), [draw.choice([0, 0, 1, 2, 3, 12]) for _ in range(9)] + [1]) for _ in range(12)]
    cases += [(20_011, [0, 0, 411, 970, 1203])]
    exact = durations.days_until(25_000, [0, 1, 2])
    for cells in (1 << 20, 2000):
        monkeypatch.setattr(durations, "FORECAST_CELLS", cells)
        for backlog, counts in cases:
            for odds, day in zip(durations.ODDS, durations.days_until(backlog, counts)):
                assert _chance(backlog, counts, day) >= odds - 0.02 and _chance(backlog, counts, day - 1) < odds + 0.02
    assert np.allclose(durations.days_until(25_000, [0, 1, 2]), exact, atol=2)  # now by the normal distribution
    assert durations.days_until(5, [0, 0]) == [None, None]
    assert durations.days_until(10**9, [10**7, 3 * 10**7 + 1])[0] in (50, 51)


def test_backlog_forecast(spark):
    rows = [(i, d, "done" if i < 5 * d else "todo", 3) for i in range(20) for d in range(3)] + [(99, 2, "todo", None), (98, 0, "done", None)]
    assert sorted(spark_rows(durations.backlog_forecast(_tasks(spark, rows)))) == [(0, 1, None, None), (3, 10, 2, 2)]
    assert durations.backlog_forecast(_tasks(spark, [])).collect() == []


def test_filter_choices_are_numbered_without_one_big_task(spark, tables_dir, duck):
    found = reporting.project_options(spark, tables_dir)
    assert_same_rows(found, duck, reports.PROJECT_OPTIONS_SQL.format(day=REPORT_DAY.isoformat()))
    assert "Window" not in plan_text(found)
