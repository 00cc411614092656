"""Risk of becoming overdue, learned from past landed days.

Examples are (task, run day R) pairs where the task is open with a due date
on or after R.  The label says whether, on some landed day within
`horizon` days after R, the same task is overdue.  Features are what is
known on R: days left until due, age, days since the last update, status,
whether it has a project, and the open load and overdue share of its owner
and of its project that day.

Everything is computed with Spark: the per-task future uses a window over
the task's own days (task ids are never skewed), owner and project figures
are hash aggregations joined back on (day, key), and the model is MLlib
logistic regression, trained on the executors.

The figures are not counted up front: they derive from the full per-task
shuffle, and an eager size check would run that shuffle twice.  Adaptive
execution measures each aggregate once its shuffle has run and broadcasts
it only when it is under the broadcast threshold; larger ones stay shuffle
joins, where skew splitting handles a hot owner or project.  The newest `horizon` days have no
known outcome yet and are only scored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskweave import storage
from taskweave.functions import due_date_of, instant_of, is_open, is_overdue, project_key, utc_date_of
from taskweave.operators.history import id_days

NUMERIC = ["days_to_due", "age_days", "idle_days", "has_project", "owner_open", "owner_overdue_share",
           "project_open", "project_overdue_share"]


def examples(tasks: DataFrame, horizon: int = 7) -> DataFrame:
    """(id, run_date, features..., label) for open tasks not yet overdue;
    `label` is null where the horizon reaches past the last landed day."""
    days = id_days(tasks, keep=["status", "owner", "project", "due_date", "created_at", "updated_at"])
    due = due_date_of("due_date")
    rows = days.select(
        "id",
        "run_date",
        "last_day",
        F.col("status"),
        F.col("owner.id").alias("owner_id"),
        project_key("project").alias("project_id"),
        due.alias("due"),
        is_open("status").alias("open"),
        is_overdue(F.col("run_date"), "status", due).alias("overdue"),
        F.date_diff(F.col("run_date"), utc_date_of(instant_of("created_at"))).alias("age_days"),
        F.date_diff(F.col("run_date"), utc_date_of(instant_of("updated_at"))).alias("idle_days"),
        F.col("project").isNotNull().cast("double").alias("has_project"),
    )
    ahead = Window.partitionBy("id").orderBy(F.unix_date("run_date")).rangeBetween(1, horizon)
    rows = rows.withColumn("_soon", F.max(F.col("overdue").cast("int")).over(ahead))
    owner = rows.groupBy("run_date", "owner_id").agg(
        F.count_if("open").alias("owner_open"),
        (F.count_if("overdue") / F.greatest(F.count_if("open"), F.lit(1))).alias("owner_overdue_share"),
    )
    project = rows.groupBy("run_date", "project_id").agg(
        F.count_if("open").alias("project_open"),
        (F.count_if("overdue") / F.greatest(F.count_if("open"), F.lit(1))).alias("project_overdue_share"),
    )
    cand = rows.where(F.col("open") & (F.col("due") >= F.col("run_date")))
    known = F.date_add("run_date", horizon) <= F.col("last_day")
    return (
        cand.join(owner, ["run_date", "owner_id"], "left")
        .join(project, ["run_date", "project_id"], "left")
        .select(
            "id",
            "run_date",
            "owner_id",
            "project_id",
            F.col("due").alias("due_date"),
            F.col("status"),
            F.date_diff("due", "run_date").cast("double").alias("days_to_due"),
            F.col("age_days").cast("double"),
            F.col("idle_days").cast("double"),
            "has_project",
            F.col("owner_open").cast("double"),
            "owner_overdue_share",
            F.col("project_open").cast("double"),
            "project_overdue_share",
            F.when(known, F.coalesce(F.col("_soon"), F.lit(0)).cast("double")).alias("label"),
        )
    )


def pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="status", outputCol="status_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["status_idx"], outputCols=["status_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=NUMERIC + ["status_vec"], outputCol="features", handleInvalid="keep"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def materialized_examples(tasks: DataFrame, horizon: int = 7) -> DataFrame:
    """The example table written once under the shared folder and read back,
    so fitting, scoring and evaluation do not each recompute its lineage."""
    path = storage.new_run_folder(tasks.sparkSession, "risk_examples")
    ex = examples(tasks, horizon)
    ex.write.parquet(path)
    return tasks.sparkSession.read.schema(ex.schema).parquet(path)


def held_out_auc(tasks: DataFrame, horizon: int = 7, test_days: int = 7) -> tuple[float, int, int]:
    """Train on earlier labelled days, return (AUC, train rows, test rows) on
    the last `test_days` labelled days."""
    ex = materialized_examples(tasks, horizon).where(F.col("label").isNotNull())
    last = ex.agg(F.max("run_date")).first()[0]
    if last is None:
        return float("nan"), 0, 0
    cutoff = last - dt.timedelta(days=test_days - 1)
    train = ex.where(F.col("run_date") < F.lit(cutoff))
    test = ex.where(F.col("run_date") >= F.lit(cutoff))
    model = pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    return auc, train.count(), test.count()


def score_open_tasks(tasks: DataFrame, horizon: int = 7) -> DataFrame:
    """Fit on every labelled day and score the open tasks of the latest day."""
    ex = materialized_examples(tasks, horizon)
    model = pipeline().fit(ex.where(F.col("label").isNotNull()))
    latest = ex.join(tasks.agg(F.max("run_date").alias("run_date")), "run_date", "left_semi")
    scored = model.transform(latest)
    return scored.select(
        "id",
        "run_date",
        "owner_id",
        "project_id",
        "status",
        "due_date",
        F.col("days_to_due").cast("int").alias("days_to_due"),
        vector_to_array("probability")[1].alias("risk"),
    )
