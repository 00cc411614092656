"""Physical plan properties that matter at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from taskweave.plans import audits, history, jobs, reporting


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_snapshot_is_one_exchange_with_pushdown_and_pruning(spark, tables_dir):
    plan = plan_text(reporting.daily_task_snapshot(spark, tables_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    assert "EqualTo(run_date," in plan
    read = re.search(r"ReadSchema: (.*)", plan).group(1)
    assert "title" not in read and "description" not in read and "full_name" not in read
    assert "partial_count" in plan


PY_EVAL = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize(
    "fn",
    [
        reporting.daily_task_snapshot, reporting.raw_tasks, reporting.owner_workload,
        reporting.project_health, reporting.task_count_by_project_status, history.task_current_state,
        history.task_version_history, history.daily_flow, audits.landed_duplicates_audit,
        audits.due_date_quality, jobs.ingest_tasks, jobs.page_fetch_audit,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_in_the_plan(spark, tables_dir, fn):
    plan = plan_text(fn(spark, tables_dir))
    assert not any(op in plan for op in PY_EVAL)


HISTORY_BY_ID = [
    history.daily_flow, history.task_deletions, history.status_transition_counts, history.owner_reassignment_load,
    history.due_date_changes, history.daily_flow_by_project,
]


@pytest.mark.parametrize("fn", HISTORY_BY_ID, ids=lambda f: f.__name__)
def test_history_shuffles_task_rows_by_id_once(spark, tables_dir, fn):
    plan = plan_text(fn(spark, tables_dir))
    assert len(re.findall(r"hashpartitioning\(id#\d+L, \d+\), REPARTITION_BY_COL", plan)) == 1


@pytest.mark.parametrize("fn", HISTORY_BY_ID, ids=lambda f: f.__name__)
def test_history_keeps_python_out_and_text_out_of_the_pick(spark, tables_dir, fn):
    plan = plan_text(fn(spark, tables_dir))
    assert not any(op in plan for op in PY_EVAL)
    pick = re.search(r"Functions \[1\]: \[partial_max_by\((.*)", plan).group(1)
    assert "title#" not in pick.split("md5")[0] and "description#" not in pick.split("md5")[0]


@pytest.mark.parametrize("fn", [history.task_current_state, history.task_version_history, history.incremental_task_upsert], ids=lambda f: f.__name__)
def test_rows_are_shuffled_before_the_pick_sorts_them(spark, tables_dir, fn):
    plan = plan_text(fn(spark, tables_dir))
    shuffle = re.search(r"^\((\d+)\) Exchange\n.*\nArguments: hashpartitioning\(id#\d+L, \d+\), REPARTITION_BY_COL", plan, re.M)
    picks = re.findall(r"^\((\d+)\) SortAggregate\n.*\nKeys.*\nFunctions.*partial_max_by", plan, re.M)
    assert picks and all(int(shuffle.group(1)) < int(pick) for pick in picks)
