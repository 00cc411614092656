"""Streams over the page log: fetch-error monitoring, continuous landing of
complete attempts, and the continuous daily sync.

The page log arrives late and with repeated rows.  Landing must never expose
a record of an attempt before that attempt is complete, so landing streams
stage each micro-batch's fetches (partitioned by run day, written under the
batch id so a replayed batch overwrites itself), recompute attempt status
only for the extract shards the batch touched, and record what they landed
in a ledger that later batches consult.  Every write of batch n is keyed by
n, and decisions read only batches before n, so replaying a batch after a
stop reproduces exactly the same output.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskweave import schemas
from taskweave.functions.temporal import due_date_sql
from taskweave.operators.joins import small_side
from taskweave.operators.snapshot import flatten_tasks, snapshot_by_run_date
from taskweave.plans.sync import SYNC_REQUIRED
from taskweave.plans.warehouse import Warehouse
from taskweave.sources import pages as P
from taskweave.streaming.sinks import KeyedUpsertLog, run_until_caught_up

log = logging.getLogger(__name__)


def fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """(fetch_id, window_start, resource, shard, good) of each logged fetch, by the UTC hour it was made in."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("fetched_at") / 3600) * 3600)
    return P.classify(fetches).select("fetch_id", hour.alias("window_start"), "resource", "shard", "good")


_OUTCOMES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("resource", T.StringType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("good", T.BooleanType()),
    ]
)


def monitor_fetch_errors(spark: SparkSession, stream: DataFrame, workdir: str) -> DataFrame:
    """(hour window, resource, shard) -> distinct fetches and bad fetches, however late they were logged.

    The log keeps one small row per fetch id, so repeated rows count once without a
    watermark, and no state grows in the stream.
    """
    sink = KeyedUpsertLog(f"{workdir}/fetch_errors", ["fetch_id"], _OUTCOMES)
    run_until_caught_up(fetch_outcomes(stream), f"{workdir}/checkpoint/fetch_errors", sink.write)
    sink.compact(spark)
    return sink.current(spark).groupBy("window_start", "resource", "shard").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if(~F.col("good")).alias("bad")
    )


_STAGED = T.StructType(schemas.API_PAGES.fields + [T.StructField("batch_id", T.LongType())])
_LEDGER = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("resource", T.StringType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
_RECORDS = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
    ]
    + schemas.TASK_RECORD.fields
    + [T.StructField("batch_id", T.LongType())]
)


class _BatchStore:
    """A dataset partitioned by batch id; batch n's part is overwritten whole."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str] | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by or []
        empty = spark.createDataFrame([], schema).drop("batch_id")
        self._write(empty, -1)

    def _write(self, df: DataFrame, batch_id: int) -> None:
        w = df.write.mode("overwrite")
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.parquet(f"{self.path}/batch_id={batch_id}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._write(df.select(*[c for c in self.schema.fieldNames() if c != "batch_id"]), batch_id)

    def before(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path).where(F.col("batch_id") < batch_id)

    def upto(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path).where(F.col("batch_id") <= batch_id)


class PageStage:
    """Stages a micro-batch's fetches and finds newly complete extract shards."""

    def __init__(self, spark: SparkSession, workdir: str):
        self.pages = _BatchStore(spark, f"{workdir}/pages", _STAGED, ["run_date"])
        self.ledger = _BatchStore(spark, f"{workdir}/ledger", _LEDGER)

    def stage(self, batch: DataFrame, batch_id: int, scope: list[str] | None = None) -> DataFrame:
        """Stage the batch; return every staged fetch (this batch and earlier
        ones) that shares a `scope` key with the batch: by default the extract
        shards it touched, or e.g. whole run days for day-level decisions."""
        scope = scope or P.EXTRACT_KEY
        self.pages.write(batch.dropDuplicates(["fetch_id"]), batch_id)
        staged = self.pages.upto(batch_id)
        touched = staged.where(F.col("batch_id") == batch_id).select(*scope).distinct()
        # Staged pages lie in a folder for each run day, so naming the days limits the scan to theirs.
        days = [r["run_date"] for r in touched.select("run_date").distinct().collect()]
        return staged.where(F.col("run_date").isin(days)).drop("batch_id").join(touched, scope, "left_semi")


class PageLanding:
    """Lands task records of each extract shard once its attempt completes."""

    def __init__(self, spark: SparkSession, workdir: str, resource: str = "tasks"):
        self.spark = spark
        self.resource = resource
        self.stage = PageStage(spark, workdir)
        self.records = _BatchStore(spark, f"{workdir}/records", _RECORDS)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        staged = self.stage.stage(batch.where(F.col("resource") == self.resource), batch_id)
        chosen = P.complete_attempts(P.attempt_summary(P.fetch_metadata(staged))).select(*P.ATTEMPT_KEY)
        landed_before = self.stage.ledger.before(batch_id).select(*P.EXTRACT_KEY)
        new = chosen.join(landed_before, P.EXTRACT_KEY, "left_anti")
        kept = staged.join(small_side(new), P.ATTEMPT_KEY, "left_semi")
        pages = P.classify(P.distinct_fetches(kept), schemas.TASK_RECORD)
        recs = pages.select(
            "run_date", "shard", "page_no", F.posexplode("_env.results").alias("position", "record")
        ).select(
            "run_date",
            "shard",
            "page_no",
            F.col("position").cast("int").alias("position"),
            *[F.col("record").getField(f.name).alias(f.name) for f in schemas.TASK_RECORD.fields],
        )
        self.records.write(recs, batch_id)
        self.stage.ledger.write(new, batch_id)

    def landed(self) -> DataFrame:
        return self.records.upto(1 << 62).drop("batch_id")


def land_pages_continuously(spark: SparkSession, stream: DataFrame, workdir: str) -> DataFrame:
    landing = PageLanding(spark, workdir)
    run_until_caught_up(stream, f"{workdir}/checkpoint/landing", landing.handle, output_mode="append")
    return landing.landed()


_SYNCED_DAYS = T.StructType(
    [T.StructField("run_date", T.DateType()), T.StructField("attempts", T.LongType()), T.StructField("batch_id", T.LongType())]
)
_STORED_BEFORE = T.StructType(schemas.DAILY_SNAPSHOT.fields + [T.StructField("batch_id", T.LongType())])


class ContinuousSync:
    """Keeps each run day loaded for as long as every shard's task extract is complete.

    Per micro-batch: stage the fetches and judge the run days they touch.  A day that has
    become complete, or is complete with other attempts than before, is landed and replaces
    its snapshot day; a complete day without records leaves none.  A day that is no longer
    complete, because a further shard has turned up, gets back the snapshot rows that were
    stored before its first load.  The current-state table holds the newest loaded day.

    The ledger has the digest of the attempts loaded per day (null once taken back), so a
    restart never loads the same extract twice.  Stored rows are put aside, and marked as
    saved, before anything of the day is replaced; a replayed batch keeps the first copy.
    What the driver holds is one value a run day.
    """

    def __init__(self, spark: SparkSession, warehouse: Warehouse, workdir: str):
        self.spark = spark
        self.warehouse = warehouse
        self.landing_root = f"{workdir}/landed/tasks"
        self.stage = PageStage(spark, workdir)
        self.ledger = _BatchStore(spark, f"{workdir}/synced_days", _SYNCED_DAYS)
        self.stored_before = _BatchStore(spark, f"{workdir}/stored_before", _STORED_BEFORE)
        self.saved = _BatchStore(spark, f"{workdir}/saved_days", _SYNCED_DAYS)

    def _landed(self) -> DataFrame:
        fields = [T.StructField("landed_at", T.TimestampType())] + schemas.TASK_RECORD.fields + [T.StructField("run_date", T.DateType())]
        return self.spark.read.schema(T.StructType(fields)).parquet(self.landing_root)

    def _days(self, days: dict) -> DataFrame:
        return self.spark.createDataFrame([(d, a) for d, a in days.items()], "run_date date, attempts long")

    def _keep_stored(self, days: set, batch_id: int) -> None:
        """Put aside the snapshot rows of days that are replaced for the first time."""
        new = days - {r["run_date"] for r in self.saved.upto(batch_id).collect()}
        if new:
            self.stored_before.write(self.warehouse.snapshots().where(F.col("snapshot_date").isin(list(new))), batch_id)
            self.saved.write(self._days(dict.fromkeys(new)), batch_id)

    def _load(self, pages: DataFrame, chosen: DataFrame, empty: set, days: set) -> None:
        kept = pages.join(small_side(chosen.where(F.col("run_date").isin(list(days))).select(*P.ATTEMPT_KEY)), P.ATTEMPT_KEY, "left_semi")
        records = P.classify(P.distinct_fetches(kept), schemas.TASK_RECORD).select(
            "run_date", F.posexplode("_env.results").alias("_pos", "record")
        ).select(
            F.current_timestamp().alias("landed_at"),
            *[F.col("record").getField(f.name).alias(f.name) for f in schemas.TASK_RECORD.fields],
            "run_date",
        )
        self.warehouse.check_raw_tasks(flatten_tasks(records), SYNC_REQUIRED)
        records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(self.landing_root)
        for day in empty:
            records.drop("run_date").limit(0).write.mode("overwrite").parquet(f"{self.landing_root}/run_date={day.isoformat()}")
            self.warehouse.drop_snapshot_day(day)
        self.warehouse.replace_snapshot_days(snapshot_by_run_date(self._landed().where(F.col("run_date").isin(list(days)))))

    def _restore(self, days: set) -> None:
        for day in days:
            self.warehouse.drop_snapshot_day(day)
        rows = self.stored_before.upto(1 << 62).where(F.col("snapshot_date").isin(list(days)))
        self.warehouse.replace_snapshot_days(rows.drop("batch_id"))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        # A day is loadable only when all of its shards are complete, so every
        # shard of each touched day is re-examined, not only the touched ones.
        staged = self.stage.stage(batch.where(F.col("resource") == "tasks"), batch_id, ["run_date", "resource"])
        summary = P.attempt_summary(P.fetch_metadata(staged))
        chosen = P.complete_attempts(summary)
        judged = summary.select(*P.EXTRACT_KEY).distinct().join(chosen, P.EXTRACT_KEY, "left").groupBy("run_date").agg(
            (F.count(F.lit(1)) == F.count("attempt")).alias("complete"),
            F.bit_xor(F.xxhash64("shard", "attempt")).alias("attempts"),
            F.sum("records").alias("records"),
        ).collect()
        newest = self.ledger.before(batch_id).groupBy("run_date").agg(F.max_by("attempts", "batch_id").alias("attempts"))
        before = {r["run_date"]: r["attempts"] for r in newest.collect() if r["attempts"] is not None}
        loads = {r["run_date"]: r["attempts"] for r in judged if r["complete"] and before.get(r["run_date"]) != r["attempts"]}
        ended = {r["run_date"] for r in judged if not r["complete"]} & before.keys()
        if loads or ended:
            self.warehouse.ensure_tables()
        if loads:
            self._keep_stored(set(loads), batch_id)
            self._load(staged, chosen, {r["run_date"] for r in judged if r["run_date"] in loads and not r["records"]}, set(loads))
        if ended:
            self._restore(ended)
        last = max((before.keys() | loads.keys()) - ended, default=None)
        if last in loads or (ended and max(ended) >= max(before)):
            self.warehouse.replace_raw_tasks(flatten_tasks(self._landed().where(F.col("run_date") == F.lit(last))), SYNC_REQUIRED)
        if loads or ended:
            log.info("continuous sync loaded %s and took back %s", sorted(loads), sorted(ended))
        self.ledger.write(self._days(loads | dict.fromkeys(ended)), batch_id)


def sync_continuously(spark: SparkSession, stream: DataFrame, warehouse: Warehouse, workdir: str) -> DataFrame:
    job = ContinuousSync(spark, warehouse, workdir)
    run_until_caught_up(stream, f"{workdir}/checkpoint/sync", job.handle, output_mode="append")
    return warehouse.snapshots()


# Check SQL (DuckDB): the final state each stream must reach.
STREAMING_FETCH_ERRORS_SQL = P.PAGE_LOG_SQL + """
SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start, resource, shard,
       count(*)::BIGINT AS fetches, count(*) FILTER (WHERE NOT good)::BIGINT AS bad
FROM g GROUP BY ALL
"""

STREAMING_PAGE_LANDING_SQL = P.INGEST_TASKS_SQL

CONTINUOUS_SYNC_SQL = P.PAGE_LOG_SQL + f"""
, s AS (SELECT DISTINCT run_date, shard FROM a WHERE resource = 'tasks'),
ld AS (SELECT s.run_date FROM s LEFT JOIN c ON c.run_date = s.run_date AND c.shard = s.shard AND c.resource = 'tasks'
       GROUP BY s.run_date HAVING count(*) = count(c.attempt)),
d AS (SELECT run_date, {P.TYPED_TASK_SQL} FROM e WHERE resource = 'tasks' AND run_date IN (SELECT run_date FROM ld))
SELECT * FROM snapshot_history WHERE snapshot_date NOT IN (SELECT run_date FROM ld)
UNION ALL
SELECT run_date AS snapshot_date, CASE WHEN project IS NULL THEN 0 ELSE project.id END AS project_id,
       CASE WHEN project IS NULL THEN '(no project)' ELSE project.name END AS project_name,
       owner.id AS owner_id, owner.email AS owner_email, status, count(*)::BIGINT AS task_count,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 'done' AND {due_date_sql('due_date')} < run_date)::BIGINT AS overdue_count
FROM d GROUP BY ALL
"""
