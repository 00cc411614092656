"""Streams over landed task extracts: per-day snapshot, running totals and
the current-state upsert.

Each is a stateful streaming aggregation: Spark keeps the running value of
every group in its state store (checkpointed), emits the groups a
micro-batch changed (update mode), and the keyed upsert log stores them.
Days may arrive in several batches and out of order; the aggregates are
sums and arg-maxes, so the final state is the same whatever the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskweave import schemas
from taskweave.functions import instant_of, is_overdue, snapshot_project_id, snapshot_project_name
from taskweave.functions.tasks import TIE_BREAK_SQL, tie_break
from taskweave.functions.temporal import due_date_sql
from taskweave.operators.history import flat_state
from taskweave.streaming.sinks import KeyedUpsertLog, run_until_caught_up

_RECORD = ["title", "description", "status", "due_date", "owner", "project", "created_at", "updated_at"]


def snapshot_updates(stream: DataFrame) -> DataFrame:
    """Running snapshot rows per (run day, project, owner, status)."""
    return stream.groupBy(
        F.col("run_date").alias("snapshot_date"),
        snapshot_project_id("project").alias("project_id"),
        snapshot_project_name("project").alias("project_name"),
        F.col("owner.id").alias("owner_id"),
        F.col("owner.email").alias("owner_email"),
        F.col("status"),
    ).agg(
        F.count(F.lit(1)).alias("task_count"),
        F.count_if(is_overdue(F.col("run_date"))).alias("overdue_count"),
    )


def overdue_total_updates(stream: DataFrame) -> DataFrame:
    """Running (run_date, task_rows, overdue) per run day."""
    return stream.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("task_rows"),
        F.count_if(is_overdue(F.col("run_date"))).alias("overdue"),
    )


def newest_version_updates(stream: DataFrame) -> DataFrame:
    """Running newest row per id: latest updated_at, then latest run day."""
    row = F.struct("run_date", *_RECORD)
    order = F.struct(instant_of("updated_at"), F.col("run_date"), *tie_break())
    return stream.groupBy("id").agg(F.max_by(row, order).alias("_r")).select("id", "_r.*")


SNAPSHOT_KEY = ["snapshot_date", *schemas.DAILY_SNAPSHOT_GROUP_KEY]
_VERSION = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("run_date", T.DateType())]
    + [f for f in schemas.TASK_RECORD.fields if f.name in _RECORD]
)
_TOTALS = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("task_rows", T.LongType()),
        T.StructField("overdue", T.LongType()),
    ]
)


def maintain_snapshot(spark: SparkSession, stream: DataFrame, workdir: str) -> DataFrame:
    sink = KeyedUpsertLog(f"{workdir}/snapshot", SNAPSHOT_KEY, schemas.DAILY_SNAPSHOT)
    run_until_caught_up(snapshot_updates(stream), f"{workdir}/checkpoint/snapshot", sink.write)
    sink.compact(spark)
    return sink.current(spark)


def maintain_overdue_totals(spark: SparkSession, stream: DataFrame, workdir: str) -> DataFrame:
    sink = KeyedUpsertLog(f"{workdir}/totals", ["run_date"], _TOTALS)
    run_until_caught_up(overdue_total_updates(stream), f"{workdir}/checkpoint/totals", sink.write)
    sink.compact(spark)
    return sink.current(spark)


def maintain_current_tasks(spark: SparkSession, stream: DataFrame, workdir: str) -> DataFrame:
    """Upsert the newest version of every task id; ids are never deleted."""
    sink = KeyedUpsertLog(f"{workdir}/tasks", ["id"], _VERSION)
    run_until_caught_up(newest_version_updates(stream), f"{workdir}/checkpoint/tasks", sink.write)
    sink.compact(spark)
    current = sink.current(spark)
    return current.select(*flat_state(current), F.col("run_date").alias("version_run_date"))


# Check SQL (DuckDB): the final state each stream must reach.
_due = due_date_sql

STREAMING_OVERDUE_TOTALS_SQL = f"""
SELECT run_date, count(*)::BIGINT AS task_rows,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 'done' AND {_due('due_date')} < run_date)::BIGINT AS overdue
FROM landed_tasks GROUP BY run_date
"""

STREAMING_SNAPSHOT_SQL = f"""
SELECT run_date AS snapshot_date, CASE WHEN project IS NULL THEN 0 ELSE project.id END AS project_id,
       CASE WHEN project IS NULL THEN '(no project)' ELSE project.name END AS project_name,
       owner.id AS owner_id, owner.email AS owner_email, status, count(*)::BIGINT AS task_count,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 'done' AND {_due('due_date')} < run_date)::BIGINT AS overdue_count
FROM landed_tasks GROUP BY ALL
"""

STREAMING_TASK_UPSERT_SQL = f"""
SELECT id, title, description, status, {_due('due_date')} AS due_date, owner.id AS owner_id, owner.email AS owner_email,
       project.id AS project_id, project.name AS project_name,
       date_trunc('second', TRY_CAST(created_at AS TIMESTAMPTZ)) AS created_at,
       date_trunc('second', TRY_CAST(updated_at AS TIMESTAMPTZ)) AS updated_at, run_date AS version_run_date
FROM landed_tasks
QUALIFY row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(updated_at AS TIMESTAMPTZ) DESC, run_date DESC, {TIE_BREAK_SQL}) = 1
"""
