"""Landing: turn a run day's recorded pages into the landed extract (K1).

Each resource lands as `<landing_root>/<resource>/run_date=<day>`, written
with a path overwrite so that a rerun for the same day replaces the earlier
landing, and an empty extract still leaves a typed, empty dataset.  Tasks
land with the declared nested schema; projects are typed by inference over
all of the day's records, staged as JSON lines in the shared folder so the
inference job runs on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskweave import schemas
from taskweave.dates import as_date
from taskweave.sources import linked_pages as L
from taskweave.sources import pages as P
from taskweave.storage import written

# Columns of the landed project extract, in order; further keys follow.
PROJECT_COLUMNS = ["id", "name", "owner_id", "created_at", "archived_at"]


class ExtractIncomplete(RuntimeError):
    """Some shard of the run day has no complete attempt; nothing was written."""


def day_path(landing_root: str, resource: str, day: dt.date) -> str:
    return f"{landing_root.rstrip('/')}/{resource}/run_date={day.isoformat()}"


def require_complete(pages: DataFrame, resource: str, day: dt.date) -> None:
    """Fail when any shard with fetches for (day, resource) lacks a complete attempt."""
    day_pages = pages.where((F.col("run_date") == F.lit(day)) & (F.col("resource") == resource))
    missing = P.fetch_audit(day_pages).where(F.col("complete_attempt").isNull()).select("shard").collect()
    if missing:
        shards = sorted(r["shard"] for r in missing)
        raise ExtractIncomplete(f"{resource} extract of {day} is incomplete in shards {shards}")


def task_extract(pages: DataFrame, day: dt.date | str) -> DataFrame:
    """The day's task records from complete attempts, typed, in landed order."""
    d = as_date(day)
    day_pages = pages.where((F.col("run_date") == F.lit(d)) & (F.col("resource") == "tasks"))
    recs = P.ingest_tasks(day_pages)
    return recs.select("run_date", *[f.name for f in schemas.TASK_RECORD.fields])


def land_tasks(spark: SparkSession, pages: DataFrame, landing_root: str, day: dt.date | str) -> DataFrame:
    """Validate completeness, write the day's landed task extract, return it."""
    d = as_date(day)
    require_complete(pages, "tasks", d)
    return land_extract(spark, task_extract(pages, d), landing_root, d)


def land_extract(spark: SparkSession, extract: DataFrame, landing_root: str, day: dt.date | str) -> DataFrame:
    """Make the typed records of `extract` the landed day, replacing an earlier landing."""
    d = as_date(day)
    stamped = extract.withColumn("landed_at", F.current_timestamp())
    stamped.select("landed_at", *schemas.TASK_RECORD.fieldNames()).write.mode("overwrite").parquet(day_path(landing_root, "tasks", d))
    return read_landed_tasks(spark, landing_root, d)


_LANDED_FILE = T.StructType([T.StructField("landed_at", T.TimestampType())] + schemas.TASK_RECORD.fields)


def read_landed_tasks(spark: SparkSession, landing_root: str, day: dt.date | str) -> DataFrame:
    """One landed day in the landed_tasks layout (run_date, landed_at, record fields)."""
    d = as_date(day)
    df = spark.read.schema(_LANDED_FILE).parquet(day_path(landing_root, "tasks", d))
    return df.select(F.lit(d).alias("run_date"), *[c for c in _LANDED_FILE.fieldNames()])


def project_lines(pages: DataFrame) -> DataFrame:
    """Project records of complete attempts as JSON lines keyed by their place."""
    recs = P.page_records(pages.where(F.col("resource") == "projects"))
    key = F.to_json(F.struct("run_date", "shard", "page_no", "position"))
    return recs.select(F.concat(F.lit('{"_k":'), key, F.lit(',"record":'), F.col("record"), F.lit("}")).alias("value"))


def infer_projects(spark: SparkSession, pages: DataFrame, staging: str) -> DataFrame:
    """Project records typed by a schema inferred over every record.

    Returns run_date, shard, page_no, position and the record's columns:
    the known ones first, in their declared types, then any others as inferred.
    """
    project_lines(pages).write.mode("overwrite").text(staging)
    raw = spark.read.option("samplingRatio", 1.0).json(staging)
    if "record" not in raw.columns:
        rec_fields: list[str] = []
    else:
        rec_fields = raw.schema["record"].dataType.fieldNames()
    kinds = {name: "long" if name in ("id", "owner_id") else "string" for name in PROJECT_COLUMNS}
    cols = [
        (F.col(f"record.`{name}`") if name in rec_fields else F.lit(None)).cast(kind).alias(name)
        for name, kind in kinds.items()
    ]
    extra = [F.col(f"record.`{n}`").alias(n) for n in rec_fields if n not in PROJECT_COLUMNS]
    if "_k" not in raw.columns:
        return spark.createDataFrame(
            [], "run_date date, shard int, page_no int, position int, " + ", ".join(f"{n} {kind}" for n, kind in kinds.items())
        )
    return raw.select(
        F.col("_k.run_date").cast("date").alias("run_date"),
        F.col("_k.shard").cast("int").alias("shard"),
        F.col("_k.page_no").cast("int").alias("page_no"),
        F.col("_k.position").cast("int").alias("position"),
        *cols,
        *extra,
    )


def land_projects(
    spark: SparkSession, pages: DataFrame, landing_root: str, staging: str, day: dt.date | str
) -> DataFrame:
    """Validate completeness, land the day's project extract typed by inference."""
    d = as_date(day)
    require_complete(pages, "projects", d)
    day_pages = pages.where(F.col("run_date") == F.lit(d))
    typed = infer_projects(spark, day_pages, staging).drop("run_date", "shard", "page_no", "position")
    path = day_path(landing_root, "projects", d)
    typed.write.mode("overwrite").parquet(path)
    return spark.read.schema(typed.schema).parquet(path).select(F.lit(d).alias("run_date"), *typed.columns)


def land_linked_tasks(spark: SparkSession, responses: DataFrame, landing_root: str) -> DataFrame:
    """Land the task records of every run day whose lists all reach their end, and return them.

    Each such day replaces an earlier landing of it, also when it has no records; days with a
    broken list keep theirs.  The broken lists are written to `<landing_root>/broken_lists`
    with the URL where each broke.
    """
    on_list = L.list_pages(responses)
    report = f"{landing_root.rstrip('/')}/broken_lists"
    broken = L.broken_lists(responses, on_list)
    broken.write.mode("overwrite").parquet(report)
    broken = spark.read.schema(broken.schema).parquet(report)
    records = written(L.linked_task_records(responses, on_list, broken), "linked_records")
    root = f"{landing_root.rstrip('/')}/linked_tasks"
    records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(root)
    complete = responses.select("run_date").distinct().join(broken, "run_date", "left_anti")
    for day in complete.join(records, "run_date", "left_anti").collect():
        records.drop("run_date").limit(0).write.mode("overwrite").parquet(f"{root}/run_date={day['run_date'].isoformat()}")
    landed = spark.read.schema(records.schema).parquet(root).join(F.broadcast(complete), "run_date", "left_semi")
    return landed.select(*records.columns)
