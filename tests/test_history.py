"""History reports against check SQL on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt

import pytest

from taskweave import schemas
from taskweave.operators import history as H
from taskweave.plans import history
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "fn, sql",
    [
        (history.task_current_state, H.TASK_CURRENT_STATE_SQL),
        (history.incremental_task_upsert, H.INCREMENTAL_TASK_UPSERT_SQL),
        (history.task_deletions, H.TASK_DELETIONS_SQL),
        (history.status_transition_counts, H.STATUS_TRANSITION_COUNTS_SQL),
        (history.owner_reassignments, H.OWNER_REASSIGNMENTS_SQL),
        (history.owner_reassignment_load, H.OWNER_REASSIGNMENT_LOAD_SQL),
        (history.due_date_changes, H.DUE_DATE_CHANGES_SQL),
        (history.daily_flow_by_project, H.DAILY_FLOW_BY_PROJECT_SQL),
        (history.daily_flow, H.DAILY_FLOW_SQL),
        (history.reopened_tasks, H.REOPENED_TASKS_SQL),
        (history.completion_lag_by_project, H.COMPLETION_LAG_BY_PROJECT_SQL),
        (history.task_version_history, H.TASK_VERSION_HISTORY_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_history_matches_sql(spark, tables_dir, duck, fn, sql):
    assert_same_rows(fn(spark, tables_dir), duck, sql)


def _day_rows(day, rows):
    landed = dt.datetime.combine(day, dt.time(1))
    return [
        (day, landed, i, f"Task {i}", "", status, None, (owner, f"o{owner}@example.com", "Owner"), None,
         "2026-06-01T10:00:00Z", stamp)
        for i, status, owner, stamp in rows
    ]


def test_reassignment_load_counts_open_hand_offs_per_side(spark):
    d1, d2, d3, d4 = (dt.date(2026, 6, n) for n in (1, 2, 3, 5))
    rows = (
        _day_rows(d1, [(1, "todo", 10, "2026-06-01T10:00:00Z"), (2, "done", 10, "2026-06-01T10:00:00Z"),
                       (3, "todo", 10, "2026-06-01T10:00:00Z"), (4, None, 10, "2026-06-01T10:00:00Z")])
        + _day_rows(d2, [
            (1, "todo", 20, "2026-06-02T10:00:00Z"),  # open hand-off 10 -> 20
            (1, "todo", 10, "2026-06-01T10:00:00Z"),  # stale copy of the same task
            (2, "done", 20, "2026-06-02T10:00:00Z"),  # a closed task moving counts for nobody
            (3, "done", 20, "2026-06-02T10:00:00Z"),  # open before, closed after: lost only
            (4, "todo", 20, "2026-06-02T10:00:00Z"),  # null status before: gained only
        ])
        + _day_rows(d3, [(1, "todo", 30, "2026-06-03T10:00:00Z")])
        # No extract on 06-04; 06-03 -> 06-05 are still consecutive landed days.
        + _day_rows(d4, [(1, "todo", 40, "2026-06-05T10:00:00Z")])
    )
    got = {
        (r["run_date"], r["owner_id"]): (r["open_gained"], r["open_lost"], r["net_open"])
        for r in H.owner_reassignment_load(spark.createDataFrame(rows, schemas.LANDED_TASKS)).collect()
    }
    assert got == {
        (d2, 10): (0, 2, -2),
        (d2, 20): (2, 0, 2),
        (d3, 20): (0, 1, -1),
        (d3, 30): (1, 0, 1),
        (d4, 30): (0, 1, -1),
        (d4, 40): (1, 0, 1),
    }


def test_due_date_changes_compare_parsed_dates_on_consecutive_days(spark):
    def row(day, i, due, project=None):
        d = dt.date(2026, 6, day)
        return (d, dt.datetime.combine(d, dt.time(1)), i, "t", "", "todo", due, (1, "a@example.com", "A"), project,
                "2026-05-01T00:00:00Z", f"2026-06-{day:02d}T00:00:00Z")

    rows = [
        row(1, 1, "2026-07-01"), row(2, 1, "2026-7-1"),  # same date, unpadded: no change
        row(3, 1, "2026-07-04", (5, "P")),  # postponed by three days
        row(1, 2, "2026-07-10"), row(2, 2, ""),  # empty text clears the date
        row(3, 2, "not a date"),  # still no date: no change
        row(4, 2, "2026-07-08"),  # set again
        row(1, 3, "2026-07-10"), row(3, 3, "2026-07-02"),  # absent on 06-02: not consecutive
        row(4, 3, "2026-06-30"),  # pulled in by two days
    ]
    got = {
        (r["id"], r["changed_on"].day): (r["project_id"], r["from_due"], r["to_due"], r["shift_days"])
        for r in H.due_date_changes(spark.createDataFrame(rows, schemas.LANDED_TASKS)).collect()
    }
    assert got == {
        (1, 3): (5, dt.date(2026, 7, 1), dt.date(2026, 7, 4), 3),
        (2, 2): (0, dt.date(2026, 7, 10), None, None),
        (2, 4): (0, None, dt.date(2026, 7, 8), None),
        (3, 4): (0, dt.date(2026, 7, 2), dt.date(2026, 6, 30), -2),
    }


def test_project_flow_carries_totals_over_and_sums_to_the_daily_flow(spark, tables_dir):
    rows = history.daily_flow_by_project(spark, tables_dir).collect()
    days = sorted({r["run_date"] for r in rows})
    total = {(r["run_date"], r["project_id"]): r["total_tasks"] for r in rows}
    for r in rows:
        if r["run_date"] == days[0]:
            assert r["new_tasks"] is None and r["moved_in"] is None
            continue
        before = total.get((days[days.index(r["run_date"]) - 1], r["project_id"]), 0)
        assert r["total_tasks"] == before + r["new_tasks"] + r["moved_in"] - r["moved_out"] - r["gone"]
    flow = {r["run_date"]: r for r in history.daily_flow(spark, tables_dir).collect()}
    for day in days:
        mine = [r for r in rows if r["run_date"] == day]
        for col in ("total_tasks", "open_tasks", "new_tasks", "closed", "gone"):
            assert (None if day == days[0] and col not in ("total_tasks", "open_tasks")
                    else sum(r[col] for r in mine)) == flow[day][col]
        if day != days[0]:
            assert sum(r["moved_in"] for r in mine) == sum(r["moved_out"] for r in mine)
