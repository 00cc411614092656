"""Learned and approximate reports: held-out accuracy and error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from taskweave.functions import due_date_of, is_overdue, project_label
from taskweave.operators import risk
from taskweave.plans import audits, history
from taskweave.plans.defaults import REPORT_DAY
from taskweave.sources import tables


def test_risk_model_beats_chance_on_held_out_days(spark, tables_dir):
    auc, train, test = risk.held_out_auc(tables.landed_tasks(spark, tables_dir))
    assert train > 0 and test > 0
    assert auc > 0.75


def test_risk_scores_are_probabilities_for_open_tasks(spark, tables_dir):
    rows = history.overdue_risk_model(spark, tables_dir).collect()
    assert rows and all(0.0 <= r["risk"] <= 1.0 and r["days_to_due"] >= 0 for r in rows)
    assert len({r["id"] for r in rows}) == len(rows)


def test_distinct_estimates_within_bounds(spark, tables_dir):
    t = tables.landed_tasks(spark, tables_dir)
    exact = {
        r[0]: r[1]
        for r in t.groupBy("run_date").agg(F.count_distinct("id")).collect()
    }
    for r in audits.approx_distinct_tasks_per_day(spark, tables_dir).collect():
        assert abs(r["tasks_estimate"] - exact[r["run_date"]]) <= 0.02 * exact[r["run_date"]]
    exact_owners = {
        r[0]: r[1]
        for r in t.groupBy(project_label("project")).agg(F.count_distinct(F.col("owner.id"))).collect()
    }
    got = {r["project_name"]: r["owners"] for r in audits.approx_distinct_owners_by_project(spark, tables_dir).collect()}
    assert set(got) == set(exact_owners)
    for k, v in got.items():
        assert abs(v - exact_owners[k]) <= 0.05 * exact_owners[k]


def test_age_quantiles_within_rank_error(spark, tables_dir):
    t = tables.landed_tasks(spark, tables_dir).where(F.col("run_date") == F.lit(REPORT_DAY))
    due = due_date_of("due_date")
    days = t.where(is_overdue(REPORT_DAY, "status", due)).select(
        project_label("project").alias("p"), F.date_diff(F.lit(REPORT_DAY), due).alias("d")
    )
    by_label: dict[str, list[int]] = {}
    for r in days.collect():
        by_label.setdefault(r["p"], []).append(r["d"])
    for r in audits.approx_overdue_age_quantiles(spark, tables_dir).collect():
        values = sorted(by_label[r["project_name"]])
        n = len(values)
        assert r["overdue"] == n
        for q, got in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
