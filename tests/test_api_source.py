"""The tracker API source, replaying pages recorded from the page log."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from taskweave import storage
from taskweave.plans import api
from taskweave.plans.defaults import SYNC_DAY
from taskweave.sources import pages as P
from taskweave.sources import tables
from taskweave.sources.rest import url_key
from tests.compare import spark_rows


def test_scan_returns_the_complete_extract(spark, tables_dir):
    got = api.rest_paged_scan(spark, tables_dir)
    want = P.ingest_tasks(tables.api_pages(spark, tables_dir)).where(F.col("run_date") == F.lit(SYNC_DAY))
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(want.select(*got.columns)), key=repr)


def _recorded(spark, tables_dir, day):
    log = tables.api_pages(spark, tables_dir).where(
        (F.col("run_date") == F.lit(day)) & (F.col("resource") == "tasks")
    )
    folder = storage.new_run_folder(spark, "test_recording")
    api.record_pages(log, folder)
    return folder


def _write_list(spark, folder, shard, numbers, count, last=None):
    """Made-up pages of one record each, numbered as given, recorded like real ones."""
    start = f"https://tracker.example.com/api/tasks/?shard={shard}"
    urls = [start, *(f"{start}&page={n}" for n in numbers[1:])]
    rows = [
        (url_key(url), 200, json.dumps({"count": count, "next": following, "results": [{"id": n}]}))
        for url, following, n in zip(urls, [*urls[1:], last and start], numbers)
    ]
    spark.createDataFrame(rows, "page_key string, http_status int, body string").write.mode("append").partitionBy("page_key").json(folder)


def _scan(spark, folder, lists):
    # Made-up credentials: the recorded transport accepts any login.
    options = dict(lists=lists, transport=f"recorded:{folder}", email="x@example.com", password="made-up")
    return api.read_api_pages(spark, "https://tracker.example.com", "tasks", **options)


def test_pages_follow_the_links_whatever_counts_and_numbers_say(spark):
    folder = storage.new_run_folder(spark, "test_recording")
    lists = {0: ([1, 2, 3, 4, 5], 7), 1: ([1, 2, 4, 5], 4), 2: ([1], None), 3: ([1, 2, 3], 1)}
    for shard, (numbers, count) in lists.items():
        _write_list(spark, folder, shard, numbers, count)
    scan = _scan(spark, folder, "\n".join(f"shard={s}" for s in lists))
    assert scan.rdd.getNumPartitions() == 4  # a task for each list
    found = sorted((r.shard, r.page_no, r.id) for r in api.typed_task_pages(scan, SYNC_DAY).collect())
    assert found == [(s, k + 1, n) for s, (numbers, _) in lists.items() for k, n in enumerate(numbers)]


def test_a_link_back_fails_the_scan(spark):
    folder = storage.new_run_folder(spark, "test_recording")
    _write_list(spark, folder, 0, [1, 2, 3], 3, last="back to the start")
    with pytest.raises(Exception, match="leads back"):
        _scan(spark, folder, "shard=0").collect()


def test_missing_page_fails_the_scan(spark, tables_dir):
    # The 2026-07-16 shard never completed, so its later pages were never recorded.
    folder = _recorded(spark, tables_dir, dt.date(2026, 7, 16))
    with pytest.raises(Exception):
        api.read_api_pages(
            spark, "https://tracker.example.com", "tasks", params="shard=0", transport=f"recorded:{folder}"
        ).collect()
