"""Streams: final state against check SQL, and resume from a checkpoint."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskweave import storage
from taskweave.plans import streams
from taskweave.sources import tables
from taskweave.streaming import landed as L
from taskweave.streaming import pages as SP
from taskweave.streaming.sinks import KeyedUpsertLog
from tests.compare import assert_same_rows
from tests.test_plans import plan_text

CASES = [
    (streams.streaming_overdue_totals, L.STREAMING_OVERDUE_TOTALS_SQL),
    (streams.streaming_snapshot, L.STREAMING_SNAPSHOT_SQL),
    (streams.streaming_task_upsert, L.STREAMING_TASK_UPSERT_SQL),
    (streams.streaming_fetch_errors, SP.STREAMING_FETCH_ERRORS_SQL),
    (streams.streaming_page_landing, SP.STREAMING_PAGE_LANDING_SQL),
    (streams.continuous_sync, SP.CONTINUOUS_SYNC_SQL),
]


@pytest.mark.parametrize("fn, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_state_matches_sql(spark, tables_dir, duck, fn, sql):
    assert_same_rows(fn(spark, tables_dir), duck, sql)


def test_snapshot_stream_resumes_without_doubling(spark, tables_dir, duck):
    """Feed the landed rows in two rounds of files (days out of order, days
    split across both rounds); the resumed stream equals the batch answer."""
    from taskweave.streaming.sources import landed_task_stream

    src = tables.landed_tasks(spark, tables_dir)
    inbox = storage.new_run_folder(spark, "test_inbox")
    work = storage.new_run_folder(spark, "test_stream")
    late = (F.col("run_date") >= F.lit("2026-07-01").cast("date")) | (F.col("id") % 2 == 0)
    src.where(late).repartition(3).write.parquet(inbox)
    first = L.maintain_snapshot(spark, landed_task_stream(spark, inbox, file_glob="*.parquet"), work)
    assert first.count() > 0
    src.where(~late).repartition(2).write.mode("append").parquet(inbox)
    resumed = L.maintain_snapshot(spark, landed_task_stream(spark, inbox, file_glob="*.parquet"), work)
    assert_same_rows(resumed, duck, L.STREAMING_SNAPSHOT_SQL)


def test_page_landing_replay_is_idempotent(spark, tables_dir, duck):
    work = storage.new_run_folder(spark, "test_landing")
    streams.streaming_page_landing(spark, tables_dir, workdir=work)
    again = streams.streaming_page_landing(spark, tables_dir, workdir=work)
    assert_same_rows(again, duck, SP.STREAMING_PAGE_LANDING_SQL)


def test_upsert_log_fold_keeps_the_newest_row_per_key_and_skips_old_batches(spark):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    log = KeyedUpsertLog(storage.new_run_folder(spark, "upsert_log_test"), ["k"], schema)
    batches = {
        0: [(1, "a0"), (2, "b0"), (None, "null key 0")],
        1: [(1, "a1")],
        2: [(3, "c2"), (None, "null key 2")],
    }
    for batch_id, rows in batches.items():
        log.write(spark.createDataFrame(rows, schema), batch_id)
    log.write(spark.createDataFrame([(3, "c2")], schema), 2)  # a replayed batch rewrites its folder
    assert not log.compact(spark, min_batches=4)
    assert log.compact(spark, min_batches=3)
    assert log.committed_base(spark)[0] == 2

    batches[3] = [(2, "b3"), (4, "d3")]
    log.write(spark.createDataFrame(batches[3], schema), 3)
    newest = {}
    for batch_id in sorted(batches):
        rows = [(3, "c2")] if batch_id == 2 else batches[batch_id]
        newest.update({k: v for k, v in rows})
    assert {(r["k"], r["v"]) for r in log.current(spark).collect()} == set(newest.items())

    read = plan_text(log.current(spark))
    assert "batch_id#" in read and "> 2)" in read  # folders up to the base are pruned at the scan
    assert not log.compact(spark, min_batches=2)


def test_a_micro_batch_is_limited_by_bytes(spark):
    from taskweave.streaming.sinks import run_until_caught_up
    from taskweave.streaming.sources import table_stream

    folder, batches = storage.new_run_folder(spark, "test_batches"), []
    spark.range(30).repartition(3).write.parquet(f"{folder}/numbers.parquet")
    stream = table_stream(spark, folder, "numbers", "id long", max_bytes_per_trigger=1)
    run_until_caught_up(stream, f"{folder}/checkpoint", lambda rows, _: batches.append(rows.count()), "append")
    assert len(batches) == 3 and sum(batches) == 30
