"""The recorded page log: which fetches are good, which attempts completed,
and the records those attempts returned.

A fetch is good when the tracker answered 200 with a JSON object holding a
`results` array.  An attempt of a (run day, resource, shard) is complete
when its pages 1..n are all good and page n has no `next` link; only
complete attempts contribute records, so a failed attempt's good pages never
leak into an extract.  Log rows repeating a fetch id are copies and count once.

Plan shape: each log row's metadata (good or not, whether it ends the
attempt, its record count) is derived where the row is read; only that
metadata is deduplicated and aggregated into attempt bookkeeping.  The
chosen attempts (one row per run day, resource and shard) are broadcast to
select their pages, and only those pages' bodies are deduplicated and
exploded into records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskweave.operators.joins import small_side
from taskweave.schemas import OWNER, PROJECT, TASK_RECORD

ATTEMPT_KEY = ["run_date", "resource", "shard", "attempt"]
EXTRACT_KEY = ["run_date", "resource", "shard"]


def envelope_schema(record_type: T.DataType = T.StringType()) -> T.StructType:
    """Page envelope with records typed as `record_type` (raw JSON text by default)."""
    return T.StructType(
        [
            T.StructField("next", T.StringType()),
            T.StructField("results", T.ArrayType(record_type)),
        ]
    )


def distinct_fetches(pages: DataFrame) -> DataFrame:
    """One row per fetch id; repeated log rows are exact copies.

    A deduplication is an aggregation, so copies collapse map-side first.
    """
    return pages.dropDuplicates(["fetch_id"])


def classify(fetches: DataFrame, record_type: T.DataType = T.StringType()) -> DataFrame:
    """Add the parsed envelope (`_env`) and the `good` flag to each fetch."""
    env = F.from_json("body", envelope_schema(record_type))
    with_env = fetches.withColumn("_env", env)
    good = (F.col("http_status") == 200) & F.col("_env.results").isNotNull()
    return with_env.withColumn("good", F.coalesce(good, F.lit(False)))


def bad_reason(http_status: Column, body: Column) -> Column:
    """Why a fetch is bad, the first that applies; null for a good fetch."""
    env = F.from_json(body, envelope_schema())
    good = (http_status == 200) & env.getField("results").isNotNull()
    return (
        F.when(good, F.lit(None).cast("string"))
        .when(http_status != 200, F.lit("http_status"))
        .when(F.try_parse_json(body).isNull(), F.lit("unparseable"))
        .when(env.getField("results").isNull(), F.lit("no_results"))
    )


def fetch_metadata(pages: DataFrame) -> DataFrame:
    """One row per fetch id with what the bookkeeping needs and no body.

    Bodies are parsed where the log rows are read, and only the small
    metadata rows are deduplicated, so audits never shuffle page bodies.
    Copies of a fetch are identical, so any copy's metadata is the fetch's.
    """
    classified = classify(pages)
    meta = classified.select(
        "fetch_id",
        *EXTRACT_KEY,
        "attempt",
        "page_no",
        "fetched_at",
        "http_status",
        "good",
        F.col("_env.next").isNull().alias("ends"),
        F.when(F.col("good"), F.size("_env.results")).alias("n_results"),
        bad_reason(F.col("http_status"), F.col("body")).alias("reason"),
    )
    return distinct_fetches(meta)


def attempt_summary(meta: DataFrame) -> DataFrame:
    """Per attempt: pages, good pages, records and whether it completed."""
    s = meta.groupBy(*ATTEMPT_KEY).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(~F.col("good")).alias("bad_fetches"),
        F.count_distinct("page_no").alias("pages"),
        F.min("page_no").alias("_first_page"),
        F.max("page_no").alias("_last_page"),
        F.coalesce(F.max_by(F.col("ends"), F.col("page_no")), F.lit(False)).alias("_ends"),
        F.sum("n_results").alias("records"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    complete = (
        (F.col("bad_fetches") == 0)
        & (F.col("_first_page") == 1)
        & (F.col("pages") == F.col("_last_page"))
        & (F.col("fetches") == F.col("pages"))
        & F.col("_ends")
    )
    return s.withColumn("complete", complete).drop("_first_page", "_last_page", "_ends")


def complete_attempts(summary: DataFrame) -> DataFrame:
    """The completed attempt of each (run day, resource, shard); the latest one
    if several completed.  One row per extract shard."""
    return (
        summary.where("complete")
        .groupBy(*EXTRACT_KEY)
        .agg(F.max_by(F.struct("attempt", "pages", "records"), F.col("attempt")).alias("_a"))
        .select(*EXTRACT_KEY, "_a.attempt", "_a.pages", "_a.records")
    )


def extract_pages(pages: DataFrame, record_type: T.DataType = T.StringType()) -> DataFrame:
    """Pages of complete attempts only (one row per fetch), with the envelope
    parsed as `record_type` records.

    The chosen attempts (one row per extract shard) are size-checked and
    broadcast, so selecting their pages is a map-side semi-join even when one
    shard holds most of the log; only the selected pages are deduplicated.
    The size check counts the log's distinct extract shards, which bound the
    chosen attempts, so no body is parsed for it.
    """
    chosen = complete_attempts(attempt_summary(fetch_metadata(pages))).select(*ATTEMPT_KEY)
    shards = pages.select(*EXTRACT_KEY).distinct()
    kept = pages.join(small_side(chosen, bound=shards), ATTEMPT_KEY, "left_semi")
    return classify(distinct_fetches(kept), record_type).where("good")


def page_records(pages: DataFrame, record_type: T.DataType = T.StringType()) -> DataFrame:
    """One row per record of the complete attempts: run_date, resource, shard,
    page_no, position (0-based within the page) and `record`."""
    kept = extract_pages(pages, record_type)
    return kept.select(
        *EXTRACT_KEY, "page_no", F.posexplode("_env.results").alias("position", "record")
    ).withColumn("position", F.col("position").cast("int"))


def page_unnest(pages: DataFrame) -> DataFrame:
    """Every record of every complete attempt as JSON text with its id."""
    recs = page_records(pages)
    return recs.select(
        *EXTRACT_KEY,
        "page_no",
        "position",
        F.get_json_object("record", "$.id").cast("long").alias("id"),
        "record",
    )


def ingest_tasks(pages: DataFrame) -> DataFrame:
    """Task records of the complete attempts typed by the declared nested schema.

    Missing keys give null, unknown keys are dropped, and `project` keeps its
    struct type even when null in every record.
    """
    recs = page_records(pages.where(F.col("resource") == "tasks"), TASK_RECORD)
    return recs.select(
        "run_date",
        "shard",
        "page_no",
        "position",
        *[F.col("record").getField(f.name).alias(f.name) for f in TASK_RECORD.fields],
    ).withColumn("owner", F.col("owner").cast(OWNER)).withColumn("project", F.col("project").cast(PROJECT))


def fetch_audit(pages: DataFrame) -> DataFrame:
    """Per (run day, resource, shard): attempts, fetches, bad fetches, the
    completed attempt with its pages and records, and the last fetch time."""
    summary = attempt_summary(fetch_metadata(pages))
    per = summary.groupBy(*EXTRACT_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum("fetches").cast("long").alias("fetches"),
        F.sum("bad_fetches").cast("long").alias("bad_fetches"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )
    done = complete_attempts(summary).select(
        *EXTRACT_KEY,
        F.col("attempt").alias("complete_attempt"),
        F.col("pages").cast("long").alias("pages"),
        F.col("records").cast("long").alias("records"),
    )
    return per.join(done, EXTRACT_KEY, "left").select(
        *EXTRACT_KEY,
        "attempts",
        "fetches",
        "bad_fetches",
        "complete_attempt",
        "pages",
        "records",
        "last_fetched_at",
    )


def extract_completeness(pages: DataFrame) -> DataFrame:
    """Per (run day, resource): shards seen, shards complete, their records,
    and whether the day can be loaded."""
    audit = fetch_audit(pages)
    return audit.groupBy("run_date", "resource").agg(
        F.count(F.lit(1)).alias("shards"),
        F.count(F.col("complete_attempt")).alias("complete_shards"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records"),
    ).withColumn("loadable", F.col("complete_shards") == F.col("shards"))


def bad_fetches(pages: DataFrame) -> DataFrame:
    """Every bad fetch once, with the reason it is bad."""
    return fetch_metadata(pages).where(F.col("reason").isNotNull()).select(
        "fetch_id", "run_date", "resource", "shard", "attempt", "page_no", "http_status", "reason"
    )


# Check SQL (DuckDB) for the page log, used by the tests.  `PAGE_LOG_SQL`
# defines the CTEs f (one row per fetch), g (classified), a (attempts),
# c (chosen complete attempt per extract shard) and e (their records).
PAGE_LOG_SQL = """
WITH f AS (SELECT * FROM api_pages QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY fetch_id) = 1),
g AS (SELECT f.*,
        coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body, '$.results') = 'ARRAY' END, false) AS good,
        CASE WHEN json_valid(body) THEN json_extract_string(body, '$.next') END AS nxt FROM f),
a AS (SELECT run_date, resource, shard, attempt, count(*) AS fetches, count(*) FILTER (WHERE NOT good) AS bad,
             count(DISTINCT page_no) AS pages, min(page_no) AS lo, max(page_no) AS hi,
             arg_max(nxt IS NULL, page_no) AS ends,
             sum(CASE WHEN good THEN json_array_length(body, '$.results') END) AS records,
             max(fetched_at) AS last_fetched_at
      FROM g GROUP BY run_date, resource, shard, attempt),
c AS (SELECT run_date, resource, shard, arg_max(attempt, attempt) AS attempt, arg_max(pages, attempt) AS pages,
             arg_max(records, attempt) AS records FROM a
      WHERE bad = 0 AND lo = 1 AND pages = hi AND fetches = pages AND ends GROUP BY run_date, resource, shard),
e AS (SELECT run_date, resource, shard, page_no, unnest(json_extract(body, '$.results[*]')) AS rec,
             unnest(range(len(json_extract(body, '$.results[*]'))))::INT AS position
      FROM g JOIN c USING (run_date, resource, shard, attempt) WHERE good)
"""

TYPED_TASK_SQL = """
  json_extract(rec, '$.id')::BIGINT AS id, json_extract_string(rec, '$.title') AS title,
  json_extract_string(rec, '$.description') AS description, json_extract_string(rec, '$.status') AS status,
  json_extract_string(rec, '$.due_date') AS due_date,
  CASE WHEN json_type(rec, '$.owner') = 'OBJECT' THEN struct_pack(id := json_extract(rec, '$.owner.id')::BIGINT,
       email := json_extract_string(rec, '$.owner.email'), full_name := json_extract_string(rec, '$.owner.full_name')) END AS owner,
  CASE WHEN json_type(rec, '$.project') = 'OBJECT' THEN struct_pack(id := json_extract(rec, '$.project.id')::BIGINT,
       name := json_extract_string(rec, '$.project.name')) END AS project,
  json_extract_string(rec, '$.created_at') AS created_at, json_extract_string(rec, '$.updated_at') AS updated_at
"""

PAGE_FETCH_AUDIT_SQL = PAGE_LOG_SQL + """
SELECT a.run_date, a.resource, a.shard, count(*)::BIGINT AS attempts, sum(a.fetches)::BIGINT AS fetches,
       sum(a.bad)::BIGINT AS bad_fetches, any_value(c.attempt) AS complete_attempt,
       any_value(c.pages)::BIGINT AS pages, any_value(c.records)::BIGINT AS records, max(a.last_fetched_at) AS last_fetched_at
FROM a LEFT JOIN c USING (run_date, resource, shard) GROUP BY a.run_date, a.resource, a.shard
"""

EXTRACT_COMPLETENESS_SQL = PAGE_LOG_SQL + """
, s AS (SELECT DISTINCT run_date, resource, shard FROM a)
SELECT s.run_date, s.resource, count(*)::BIGINT AS shards, count(c.attempt)::BIGINT AS complete_shards,
       coalesce(sum(c.records), 0)::BIGINT AS records, count(*) = count(c.attempt) AS loadable
FROM s LEFT JOIN c USING (run_date, resource, shard) GROUP BY s.run_date, s.resource
"""

BAD_PAGE_QUARANTINE_SQL = PAGE_LOG_SQL + """
SELECT fetch_id, run_date, resource, shard, attempt, page_no, http_status,
  CASE WHEN http_status <> 200 THEN 'http_status' WHEN NOT json_valid(body) THEN 'unparseable' ELSE 'no_results' END AS reason
FROM g WHERE NOT good
"""

PAGE_UNNEST_KEYS_SQL = PAGE_LOG_SQL + """
SELECT run_date, resource, shard, page_no, position, json_extract(rec, '$.id')::BIGINT AS id FROM e
"""

INGEST_TASKS_SQL = PAGE_LOG_SQL + f"""
SELECT run_date, shard, page_no, position, {TYPED_TASK_SQL} FROM e WHERE resource = 'tasks'
"""

INGEST_PROJECTS_SQL = PAGE_LOG_SQL + """
SELECT run_date, shard, page_no, position, json_extract(rec, '$.id')::BIGINT AS id,
  json_extract_string(rec, '$.name') AS name, json_extract(rec, '$.owner_id')::BIGINT AS owner_id,
  json_extract_string(rec, '$.created_at') AS created_at, json_extract_string(rec, '$.archived_at') AS archived_at
FROM e WHERE resource = 'projects'
"""

DAY_TASK_RECORDS_SQL = PAGE_LOG_SQL + f"""
SELECT run_date, shard, page_no, position, {TYPED_TASK_SQL} FROM e
WHERE resource = 'tasks' AND run_date = DATE '{{day}}'
"""

PAGE_UNNEST_SQL = PAGE_LOG_SQL + """
SELECT run_date, resource, shard, page_no, position, json_extract(rec, '$.id')::BIGINT AS id, rec::VARCHAR AS record FROM e
"""
