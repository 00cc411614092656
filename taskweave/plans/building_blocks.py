"""Each building block of the pipeline on its own, applied to one landed day.

These are the steps the snapshot, the flat table and the reports are made
of; exposing them separately lets a data team inspect one step's output
(for example every parsed due date, or every owner a day's rows flatten
to) without reading a whole report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskweave import storage
from taskweave.functions import (
    due_date_of,
    instant_of,
    project_label as label_of,
    snapshot_project_id,
    snapshot_project_name,
)
from taskweave.functions.temporal import due_date_sql
from taskweave.operators.snapshot import daily_task_snapshot, flatten_tasks, on_day, snapshot_by_run_date
from taskweave.plans.defaults import REPORT_DAY
from taskweave.plans.warehouse import Warehouse, conform
from taskweave import schemas
from taskweave.sources import tables


def _day(spark: SparkSession, tables_dir: str, day) -> DataFrame:
    return on_day(tables.landed_tasks(spark, tables_dir), day)


def parquet_scan(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """A landed day read with the declared nested schema, nothing changed."""
    return _day(spark, tables_dir, day)


def flatten_owner(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Owner id and email lifted from the owner struct (the full name is dropped)."""
    return _day(spark, tables_dir, day).select(
        "id", F.col("owner.id").alias("owner_id"), F.col("owner.email").alias("owner_email")
    )


def flatten_project_sentinel(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Project fields as the snapshot stores them: a missing project is (0, '(no project)')."""
    return _day(spark, tables_dir, day).select(
        "id",
        snapshot_project_id("project").alias("project_id"),
        snapshot_project_name("project").alias("project_name"),
    )


def flatten_project_nullable(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Project fields as the current-state table stores them: nulls when missing."""
    return _day(spark, tables_dir, day).select(
        "id", F.col("project.id").alias("project_id"), F.col("project.name").alias("project_name")
    )


def parse_due_date(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Every due-date text of the day next to the calendar date it parses to."""
    return _day(spark, tables_dir, day).select(
        "id", F.col("due_date").alias("due_date_text"), due_date_of("due_date").alias("due_date")
    )


def parse_timestamps(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Creation and update instants read from ISO-8601 text, offsets applied."""
    return _day(spark, tables_dir, day).select(
        "id", instant_of("created_at").alias("created_at"), instant_of("updated_at").alias("updated_at")
    )


def project_label(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """The report label of each row: project name, or '(no project)'."""
    return _day(spark, tables_dir, day).select("id", label_of("project").alias("project_name"))


def conform_to_table(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """A day's flat rows conformed to the current-state table's types."""
    return conform(flatten_tasks(_day(spark, tables_dir, day)), schemas.RAW_TASKS)


def empty_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot of the day after the last landed day: no rows, every column."""
    t = tables.landed_tasks(spark, tables_dir)
    last = t.agg(F.max("run_date")).first()[0]
    after = (last or dt.date(1970, 1, 1)) + dt.timedelta(days=1)
    return daily_task_snapshot(t, after)


def clustered_write(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """A day's snapshot written to a stored table range-partitioned and sorted
    on (snapshot_date, project_id, owner_id, status), then read back."""
    wh = Warehouse(spark, storage.new_name("clustered"), storage.new_run_folder(spark, "clustered_write"))
    wh.ensure_snapshot_table()
    wh.replace_snapshot_days(snapshot_by_run_date(_day(spark, tables_dir, day)))
    return wh.snapshots()


_D = "WHERE run_date = DATE '{day}'"

PARQUET_SCAN_SQL = "SELECT * FROM landed_tasks " + _D
FLATTEN_OWNER_SQL = "SELECT id, owner.id AS owner_id, owner.email AS owner_email FROM landed_tasks " + _D
FLATTEN_PROJECT_SENTINEL_SQL = (
    "SELECT id, CASE WHEN project IS NULL THEN 0 ELSE project.id END AS project_id, "
    "CASE WHEN project IS NULL THEN '(no project)' ELSE project.name END AS project_name FROM landed_tasks " + _D
)
FLATTEN_PROJECT_NULLABLE_SQL = (
    "SELECT id, project.id AS project_id, project.name AS project_name FROM landed_tasks " + _D
)
PARSE_DUE_DATE_SQL = (
    f"SELECT id, due_date AS due_date_text, {due_date_sql('due_date')} AS due_date FROM landed_tasks " + _D
)
PARSE_TIMESTAMPS_SQL = (
    "SELECT id, TRY_CAST(created_at AS TIMESTAMPTZ) AS created_at, TRY_CAST(updated_at AS TIMESTAMPTZ) AS updated_at "
    "FROM landed_tasks " + _D
)
PROJECT_LABEL_SQL = "SELECT id, COALESCE(project.name, '(no project)') AS project_name FROM landed_tasks " + _D
EMPTY_INPUT_SQL = (
    "SELECT run_date AS snapshot_date, 0::BIGINT AS project_id, '' AS project_name, 0::BIGINT AS owner_id, "
    "'' AS owner_email, status, 0::BIGINT AS task_count, 0::BIGINT AS overdue_count FROM landed_tasks "
    "WHERE run_date > (SELECT max(run_date) FROM landed_tasks)"
)
