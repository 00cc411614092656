"""Approximate aggregates: sketches that merge map-side and never hold a
group's values in one place.

Distinct counts use HyperLogLog++ (`approx_count_distinct`), whose relative
standard deviation is set well inside the required error; quantiles use the
Greenwald-Khanna summary behind `percentile_approx`, whose rank error is
1 / accuracy of the group's size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.dates import as_date
from taskweave.functions import due_date_of, is_overdue, project_label
from taskweave.operators.snapshot import on_day


def approx_distinct_owners_by_project(tasks: DataFrame, rsd: float = 0.01) -> DataFrame:
    return tasks.groupBy(project_label("project").alias("project_name")).agg(
        F.approx_count_distinct(F.col("owner.id"), rsd).alias("owners")
    )


def approx_distinct_tasks_per_day(tasks: DataFrame, rsd: float = 0.005) -> DataFrame:
    return tasks.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("task_rows"),
        F.approx_count_distinct("id", rsd).alias("tasks_estimate"),
    )


def approx_overdue_age_quantiles(tasks: DataFrame, day: dt.date | str, accuracy: int = 10000) -> DataFrame:
    """Per label: exact overdue count, approximate median and 90th percentile
    of days overdue."""
    d = as_date(day)
    due = due_date_of("due_date")
    rows = on_day(tasks, d).where(is_overdue(d, "status", due)).select(
        project_label("project").alias("project_name"), F.date_diff(F.lit(d), due).alias("_days")
    )
    return rows.groupBy("project_name").agg(
        F.count(F.lit(1)).alias("overdue"),
        F.percentile_approx("_days", [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "project_name",
        "overdue",
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    )
