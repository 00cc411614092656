"""Page-log rules on a small multi-shard log built here (made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from taskweave import schemas, storage
from taskweave.plans import landing
from taskweave.sources import pages as P

D = dt.date(2026, 8, 1)
T0 = dt.datetime(2026, 8, 2, 0, 10)


def _task(i, owner=1, status="todo", due="2026-7-30", project=True):
    rec = {
        "id": i, "title": f"Task {i}", "description": "", "status": status, "due_date": due,
        "owner": {"id": owner, "email": f"u{owner}@example.com", "full_name": "U"},
        "created_at": "2026-07-01T10:00:00+02:00", "updated_at": "2026-07-02T10:00:00.5Z",
        "priority": "high",
    }
    if project:
        rec["project"] = {"id": 7, "name": "Seven"}
    return rec


def _page(results, nxt):
    return json.dumps({"count": 3, "next": nxt, "previous": None, "results": results})


def _log(spark, rows):
    full = []
    for n, (shard, attempt, page, status, body) in enumerate(rows):
        full.append((shard * 1000 + attempt * 100 + page, D, "tasks", shard, attempt, page, f"https://t.example.com/api/tasks/?page={page}&shard={shard}",
                     T0 + dt.timedelta(seconds=n), status, body))
    return spark.createDataFrame(full, schemas.API_PAGES)


GOOD = [
    (0, 1, 1, 200, _page([_task(1), _task(2, project=False)], "next")),
    (0, 1, 2, 200, _page([_task(3, status="done")], None)),
    (1, 1, 1, 200, _page([_task(10)], "next")),
    (1, 1, 2, 502, "<html>bad gateway</html>"),
    (1, 2, 1, 200, _page([_task(10)], "next")),
    (1, 2, 2, 200, _page([_task(11, due="")], None)),
]


def test_completeness_needs_every_shard(spark):
    log = _log(spark, GOOD)
    audit = {(r["shard"]): r for r in P.fetch_audit(log).collect()}
    assert audit[0]["complete_attempt"] == 1 and audit[1]["complete_attempt"] == 2
    assert audit[1]["bad_fetches"] == 1 and audit[1]["records"] == 2
    (day,) = P.extract_completeness(log).collect()
    assert (day["shards"], day["complete_shards"], day["records"], day["loadable"]) == (2, 2, 5, True)
    # Repeated log rows (same fetch id) count once.
    doubled = log.unionByName(log)
    assert P.extract_completeness(doubled).collect()[0]["records"] == 5


def test_failed_attempts_contribute_nothing(spark):
    recs = P.page_unnest(_log(spark, GOOD)).collect()
    assert sorted(r["id"] for r in recs) == [1, 2, 3, 10, 11]


def test_incomplete_shard_fails_landing(spark):
    rows = GOOD[:4]  # shard 1 never completes
    run = storage.new_run_folder(spark, "test_multishard")
    with pytest.raises(landing.ExtractIncomplete):
        landing.land_tasks(spark, _log(spark, rows), f"{run}/landed", D)


def test_staged_pages_are_read_for_the_touched_days_only(spark):
    from taskweave.streaming.pages import PageStage
    from tests.test_plans import plan_text

    stage = PageStage(spark, storage.new_run_folder(spark, "test_stage"))
    other_day = _log(spark, GOOD).withColumn("run_date", F.lit(D - dt.timedelta(days=9))).withColumn("fetch_id", F.col("fetch_id") + 5000)
    stage.stage(other_day, 0)
    staged = stage.stage(_log(spark, GOOD[:1]), 1)
    assert [r["run_date"] for r in staged.collect()] == [D]
    partition_filters = [line for line in plan_text(staged).splitlines() if "PartitionFilters" in line]
    assert any("run_date" in line and str(D) in line for line in partition_filters)


def test_page_landing_releases_an_attempt_only_when_complete(spark):
    from taskweave.streaming.pages import land_pages_continuously
    from taskweave.streaming.sources import page_log_stream

    run = storage.new_run_folder(spark, "test_page_landing")
    inbox = f"{run}/inbox"

    def landed_ids():
        df = land_pages_continuously(spark, page_log_stream(spark, inbox, file_glob="*.parquet"), run)
        return sorted((r["shard"], r["id"]) for r in df.collect())

    _log(spark, GOOD[:1] + GOOD[2:4]).write.mode("append").parquet(inbox)
    assert landed_ids() == []  # shard 0 has not reached its last page, shard 1 failed
    _log(spark, GOOD[:2]).write.mode("append").parquet(inbox)
    assert landed_ids() == [(0, 1), (0, 2), (0, 3)]
    retry = _log(spark, GOOD).where("attempt = 2")
    retry.write.mode("append").parquet(inbox)
    retry.write.mode("append").parquet(inbox)  # the same fetches logged twice
    assert landed_ids() == [(0, 1), (0, 2), (0, 3), (1, 10), (1, 11)]
