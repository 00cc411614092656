"""Reading the tracker's API as a Spark source, and replaying recorded pages."""

from __future__ import annotations

import datetime as dt

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskweave import schemas, storage
from taskweave.dates import as_date
from taskweave.plans.defaults import SYNC_DAY
from taskweave.plans.sync import DailySync
from taskweave.sources import pages as P
from taskweave.sources import rest
from taskweave.sources import tables


def register(spark: SparkSession) -> None:
    """Register the `tracker_api` source, shipping its module by value so
    executors need no installed copy of this library."""
    cloudpickle.register_pickle_by_value(rest)
    spark.dataSource.register(rest.TrackerApiDataSource)


def read_api_pages(spark: SparkSession, base_url: str, resource: str, **options: str) -> DataFrame:
    register(spark)
    return spark.read.format("tracker_api").option("base_url", base_url).option("resource", resource).options(
        **options
    ).load()


def record_pages(pages: DataFrame, folder: str) -> None:
    """Write each good page of the complete attempts as a replayable response,
    one small file per URL, for the `recorded:` transport."""
    kept = P.extract_pages(pages).select("request_url", "http_status", "body")
    key = F.sha1(
        F.concat(
            F.regexp_extract("request_url", r"^[a-z]+://[^/]+([^?]*)", 1),
            F.lit("?"),
            F.array_join(F.array_sort(F.split(F.regexp_extract("request_url", r"\?(.*)$", 1), "&")), "&"),
        )
    )
    kept.select(key.alias("page_key"), F.col("http_status"), F.col("body")).write.mode("overwrite").partitionBy(
        "page_key"
    ).json(folder)


def shard_of(params: str) -> Column:
    """The shard that a list's query string names; null without one."""
    return F.expr(f"try_cast(regexp_extract({params}, '(^|&)shard=([0-9]+)', 2) as int)")


def typed_task_pages(raw: DataFrame, day: dt.date) -> DataFrame:
    """Type the records of raw API pages by the declared task schema."""
    env = F.from_json("body", P.envelope_schema(schemas.TASK_RECORD))
    return raw.select("list", "page_no", F.posexplode(env.getField("results")).alias("position", "record")).select(
        F.lit(day).alias("run_date"),
        shard_of("list").alias("shard"),
        "page_no",
        F.col("position").cast("int").alias("position"),
        *[F.col("record").getField(f.name).alias(f.name) for f in schemas.TASK_RECORD.fields],
    )


def rest_paged_scan(
    spark: SparkSession, tables_dir: str, day: dt.date = SYNC_DAY, resource: str = "tasks",
    base_url: str = "https://tracker.example.com",
) -> DataFrame:
    """Read every shard of one resource through the API source, replaying the
    day's recorded pages, and type the records."""
    d = as_date(day)
    log = tables.api_pages(spark, tables_dir).where((F.col("run_date") == F.lit(d)) & (F.col("resource") == resource))
    folder = storage.new_run_folder(spark, "api_recording")
    record_pages(log, folder)
    shards = [r["shard"] for r in log.select("shard").distinct().collect()]
    if not shards:
        return typed_task_pages(spark.createDataFrame([], rest.PAGE_SCHEMA), d)
    # Made-up credentials: the recorded transport accepts any login.
    raw = read_api_pages(
        spark, base_url, resource, lists="\n".join(f"shard={s}" for s in sorted(shards)), transport=f"recorded:{folder}",
        email="reader@example.com", password="not-a-real-password",
    )
    return typed_task_pages(raw, d)


def api_page_log(
    spark: SparkSession,
    base_url: str,
    resource: str,
    run_date: dt.date | str,
    shards: list[int] | None = None,
    **options: str,
) -> DataFrame:
    """Fetch a resource through the API source as page-log rows (one attempt
    per shard), in the layout of the recorded page log.  A page's number is its
    place among the linked pages."""
    d = as_date(run_date)
    if shards:
        options["lists"] = "\n".join(f"shard={s}" for s in shards)
    return read_api_pages(spark, base_url, resource, **options).select(
        F.xxhash64(F.lit(d.isoformat()), F.col("url")).alias("fetch_id"),
        F.lit(d).alias("run_date"),
        F.lit(resource).alias("resource"),
        F.coalesce(shard_of("list"), F.lit(0)).alias("shard"),
        F.lit(1).alias("attempt"),
        F.col("page_no"),
        F.col("url").alias("request_url"),
        F.current_timestamp().alias("fetched_at"),
        F.col("http_status"),
        F.col("body"),
    )


def sync_from_api(
    spark: SparkSession,
    warehouse,
    work_folder: str,
    base_url: str,
    day: dt.date | str,
    shards: list[int] | None = None,
    **options: str,
) -> dict:
    """Run the daily sync for `day` straight from the API.

    The fetched pages are written once to `<work_folder>/pages` and the sync
    reads them back, so a retried task never sees a different extract.
    """
    d = as_date(day)
    path = f"{work_folder.rstrip('/')}/pages/run_date={d.isoformat()}"
    api_page_log(spark, base_url, "tasks", d, shards, **options).drop("run_date").write.mode("overwrite").parquet(path)
    fetched = spark.read.parquet(path).select(F.lit(d).alias("run_date"), "*").select(*schemas.API_PAGES.fieldNames())
    return DailySync(spark, warehouse, f"{work_folder.rstrip('/')}/landed").run(fetched, d)
