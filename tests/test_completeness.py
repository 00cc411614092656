"""Results are whole when data is late, split over files, miscounted or oddly named."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from taskweave import schemas
from taskweave.operators import reports
from taskweave.sources.rest import TrackerApiReader
from taskweave.storage import new_name, new_run_folder
from taskweave.streaming.pages import monitor_fetch_errors
from taskweave.streaming.sources import page_log_stream


def page(fetch_id: int, fetched_at: dt.datetime, status: int = 200, body: str = '{"count": 0, "next": null, "results": []}') -> tuple:
    return (fetch_id, dt.date(2026, 7, 15), "tasks", 0, 1, 1, "u", fetched_at, status, body)


@pytest.mark.parametrize("files", [1, 3])
def test_late_and_repeated_fetches_count_once(spark, files):
    now = dt.datetime(2026, 7, 15, 9, 30)
    folder = new_run_folder(spark, "test_fetches")
    first = [page(1, now), page(2, now, 502, "bad gateway"), page(2, now, 502, "bad gateway")]
    spark.createDataFrame(first, schemas.API_PAGES).repartition(files).write.parquet(f"{folder}/in/api_pages.parquet")
    workdir = f"{folder}/work"
    monitor_fetch_errors(spark, page_log_stream(spark, f"{folder}/in"), workdir)
    late = [page(3, now - dt.timedelta(days=5)), page(1, now)]
    spark.createDataFrame(late, schemas.API_PAGES).write.parquet(f"{folder}/in/api_pages-0002.parquet")
    found = monitor_fetch_errors(spark, page_log_stream(spark, f"{folder}/in"), workdir).collect()
    assert sorted((r.fetches, r.bad) for r in found) == [(1, 0), (2, 1)]


def test_rest_scan_reads_on_when_the_count_is_too_low(monkeypatch):
    class Pages:
        def login(self, *args):
            return "token"

        def get(self, url, token):
            number = int(url.partition("page=")[2] or 1)
            return 200, json.dumps({"count": 2, "next": f"http://api/tasks/?page={number + 1}" if number < 5 else None, "results": [{"id": number}]})

    monkeypatch.setattr("taskweave.sources.rest.make_transport", lambda spec: Pages())
    reader = TrackerApiReader({"base_url": "http://api"})
    assert [row[1] for part in reader.partitions() for row in reader.read(part)] == [1, 2, 3, 4, 5]


def test_status_grid_and_pivot_take_any_statuses(spark):
    statuses = ["done", "Done", "done ", None, "(no status)", "project_name"] + [f"s{i}" for i in range(1100)]
    counts = spark.createDataFrame([("a", s, 2) for s in statuses] + [("b", "done", 1)], "project_name string, status string, task_count long")
    assert reports.project_status_matrix(counts).count() == 2 * len(statuses)
    path = new_run_folder(spark, "test_pivot")
    few = counts.where("status is null or status not like 's%'")
    reports.project_status_pivot(few).write.parquet(path)
    row = {r["project_name"]: r.asDict() for r in spark.read.parquet(path).collect()}["b"]
    assert row == {"project_name": "b", "(no status)": 0, "(no status) (2)": 0, "Done": 0, "done (2)": 1, "done ": 0, "project_name (2)": 0}
