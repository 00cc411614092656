"""Invariants on generated task rows, checked against a plain-Python model.

Rows mix every awkward form the extracts carry: look-alike statuses, null
status, unpadded, empty and invalid due dates, null projects and null
project names, repeated records and several run days.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from taskweave import schemas
from taskweave.operators import history, snapshot

DAYS = [dt.date(2026, 7, 1), dt.date(2026, 7, 2), dt.date(2026, 7, 4)]
STATUSES = ["todo", "in_progress", "done", "Done", "done ", None]
DUES = [None, "", "2026-06-30", "2026-7-1", "2026-07-03", "2026-02-30", "soon"]
PROJECTS = [None, (1, "Support Inbox"), (2, None), (3, "(no project)"), (4, "support inbox")]
OWNERS = [(1, "triage-bot@example.com", "Bot"), (2, "a@example.com", "A"), (2, "a2@example.com", "A")]
STAMPS = ["2026-06-01T10:00:00Z", "2026-06-01T15:30:00+05:30", "2026-06-02T00:00:00.123456Z"]

row = st.tuples(
    st.sampled_from(DAYS),
    st.integers(1, 6),
    st.sampled_from(STATUSES),
    st.sampled_from(DUES),
    st.sampled_from(PROJECTS),
    st.sampled_from(OWNERS),
    st.sampled_from(STAMPS),
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    landed = [
        (day, dt.datetime.combine(day, dt.time(1)), i, f"Task {i}", "", status, due, owner, project,
         "2026-05-01T00:00:00Z", stamp)
        for day, i, status, due, project, owner, stamp in rows
    ]
    return spark.createDataFrame(landed, schemas.LANDED_TASKS)


def parse_due(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{1,2}-\d{1,2}", text):
        return None
    y, m, d = (int(p) for p in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def overdue(status, due_text, day):
    due = parse_due(due_text)
    return status is not None and status != "done" and due is not None and due < day


@SETTINGS
@given(rows=st.lists(row, max_size=25))
def test_snapshot_matches_the_rules(spark, rows):
    want = Counter()
    for day, _, status, due, project, owner, _ in rows:
        pid, pname = (0, "(no project)") if project is None else project
        key = (day, pid, pname, owner[0], owner[1], status)
        want[key + ("rows",)] += 1
        want[key + ("overdue",)] += overdue(status, due, day)
    got = Counter()
    for r in snapshot.snapshot_by_run_date(frame(spark, rows)).collect():
        key = (r["snapshot_date"], r["project_id"], r["project_name"], r["owner_id"], r["owner_email"], r["status"])
        got[key + ("rows",)] += r["task_count"]
        got[key + ("overdue",)] += r["overdue_count"]
    assert +got == +want
    assert sum(v for k, v in got.items() if k[-1] == "rows") == len(rows)


@SETTINGS
@given(rows=st.lists(row, min_size=1, max_size=25))
def test_daily_flow_counts_distinct_ids_and_their_moves(spark, rows):
    ids = {d: {r[1] for r in rows if r[0] == d} for d in DAYS}
    landed = [d for d in DAYS if ids[d]]
    got = {r["run_date"]: r for r in history.daily_flow(frame(spark, rows)).collect()}
    assert sorted(got) == landed
    for n, d in enumerate(landed):
        assert got[d]["total_tasks"] == len(ids[d])
        if n == 0:
            assert got[d]["new_tasks"] is None and got[d]["gone"] is None
        else:
            prev = ids[landed[n - 1]]
            assert got[d]["new_tasks"] == len(ids[d] - prev)
            assert got[d]["gone"] == len(prev - ids[d])


@SETTINGS
@given(rows=st.lists(row, max_size=25))
def test_current_state_keeps_one_row_per_id_from_its_last_day(spark, rows):
    last = {}
    for day, i, *_ in rows:
        last[i] = max(last.get(i, day), day)
    got = history.task_current_state(frame(spark, rows)).collect()
    assert Counter(r["id"] for r in got) == Counter(list(last))
    newest = max(last.values(), default=None)
    for r in got:
        assert r["last_run_date"] == last[r["id"]]
        assert r["in_last_extract"] == (last[r["id"]] == newest)
