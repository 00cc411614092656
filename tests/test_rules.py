"""Snapshot, flattening and report rules on small task rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from taskweave import schemas
from taskweave.operators import reports, snapshot
from taskweave.operators.current_day import overdue_rows
from tests.compare import spark_rows

D = dt.date(2026, 7, 15)


def task(i, status="todo", due=None, owner=(1, "owner@example.com", "Owner Name"), project=None,
         created="2026-06-01T10:00:00Z", updated="2026-06-01T10:00:00Z"):
    return (D, dt.datetime(2026, 7, 16), i, f"Task {i}", "", status, due, owner, project, created, updated)


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED_TASKS)


def flags(spark, rows):
    return {r["id"]: r["overdue"] for r in snapshot.overdue_flags(frame(spark, rows), D).collect()}


def test_overdue_cases(spark):
    got = flags(spark, [
        task(1, due="2026-07-01"),
        task(2, "done", due="2026-07-01"),
        task(3, due=None),
        task(4, due="2026-07-15"),  # due on the day itself is not overdue
        task(5, due="2026-08-01"),
        task(6, "Done", due="2026-07-01"),  # only the exact `done` closes
        task(7, None, due="2026-07-01"),  # a null status is never overdue
        task(8, due="2026-7-1"),  # unpadded month and day
        task(9, due=""),
        task(10, due="nope"),
        task(11, "done ", due="2026-07-01"),
    ])
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False, 6: True, 7: False, 8: True, 9: False,
                   10: False, 11: True}


def test_due_date_forms_parse(spark):
    rows = snapshot.overdue_flags(frame(spark, [task(1, due="2026-7-1"), task(2, due=""), task(3, due="2026-02-30")]), D)
    assert {r["id"]: r["due_date"] for r in rows.collect()} == {1: dt.date(2026, 7, 1), 2: None, 3: None}


def test_snapshot_groups_and_sentinel(spark):
    rows = [
        task(1), task(1),  # the same task twice counts twice
        task(2, project=(5, "Proj")), task(3, project=(5, "Proj"), due="2026-07-01"),
        task(4, "done", project=(5, "Proj")),
        task(5, project=(7, None)),  # a null name is not the sentinel
    ]
    snap = {(r["project_id"], r["project_name"], r["status"]): (r["task_count"], r["overdue_count"])
            for r in snapshot.daily_task_snapshot(frame(spark, rows), D).collect()}
    assert snap == {
        (0, "(no project)", "todo"): (2, 0),
        (5, "Proj", "todo"): (2, 1),
        (5, "Proj", "done"): (1, 0),
        (7, None, "todo"): (1, 0),
    }


def test_task_created_after_the_day_still_counts(spark):
    rows = [task(1, created="2026-07-20T00:00:00Z", updated="2026-07-20T00:00:00Z")]
    assert snapshot.daily_task_snapshot(frame(spark, rows), D).collect()[0]["task_count"] == 1


def test_flat_rows_keep_nulls_and_read_offsets(spark):
    rows = [task(1, owner=(3, "dev@example.com", "Dev"), project=(9, "Proj"),
                 created="2026-06-01T10:00:00.987654+03:00", updated="2026-06-01T10:00:00Z"),
            task(2)]
    flat = {r["id"]: r for r in snapshot.flatten_tasks(frame(spark, rows)).collect()}
    assert flat[1]["owner_id"] == 3 and flat[1]["owner_email"] == "dev@example.com"
    assert (flat[1]["project_id"], flat[1]["project_name"]) == (9, "Proj")
    assert (flat[2]["project_id"], flat[2]["project_name"]) == (None, None)
    stamp = snapshot.flatten_tasks(frame(spark, rows)).where("id = 1").select(
        F.date_format(F.col("created_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")
    ).first()["t"]
    assert stamp == "2026-06-01 07:00:00.000000"


def test_empty_input_keeps_every_column(spark):
    empty = frame(spark, [])
    assert snapshot.daily_task_snapshot(empty, D).columns == schemas.DAILY_SNAPSHOT_COLUMNS
    assert snapshot.flatten_tasks(empty).columns == schemas.RAW_TASKS_COLUMNS
    assert snapshot.daily_task_snapshot(empty, D).count() == 0


def test_labels_merge_and_sort_by_code_point(spark):
    rows = [task(1), task(2, project=(3, "(no project)")), task(3, project=(4, "alpha")),
            task(4, project=(5, "Beta")), task(5, "done", project=(5, "Beta"))]
    counts = reports.ordered_counts(reports.label_status_counts(frame(spark, rows)))
    assert spark_rows(counts) == [("(no project)", "todo", 2), ("Beta", "done", 1), ("Beta", "todo", 1),
                                  ("alpha", "todo", 1)]
    options = spark_rows(reports.project_options(frame(spark, rows)))
    assert options == [(0, "All projects", "__all__"), (1, "(no project)", "(no project)"),
                       (2, "Beta", "Beta"), (3, "alpha", "alpha")]
    assert spark_rows(reports.project_options(frame(spark, []))) == [(0, "All projects", "__all__")]


def test_matrix_fills_zeros_after_the_filter(spark):
    rows = [task(1, project=(1, "Web")), task(2, "done", project=(1, "Web")), task(3, "todo")]
    counts = reports.label_status_counts(frame(spark, rows))
    grid = spark_rows(reports.project_status_matrix(counts))
    assert grid == [("(no project)", "done", 0), ("(no project)", "todo", 1), ("Web", "done", 1), ("Web", "todo", 1)]
    only = spark_rows(reports.project_status_matrix(reports.filter_project(counts, "(no project)")))
    assert only == [("(no project)", "todo", 1)]
    assert spark_rows(reports.filter_project(counts, "Unknown")) == []
    assert len(spark_rows(reports.filter_project(counts, ""))) == 3


def test_overdue_days(spark):
    rows = overdue_rows(frame(spark, [task(1, due="2026-07-05")]), D).collect()
    assert rows[0]["days_overdue"] == 10
