"""Lists of pages that only their next links hold together.

A list is a run day and the URL where it starts.  Page numbers may skip and counts may be
wrong, so a page's place follows from the links alone.  Walking them one by one would take a
job for each page; here every page learns where 1, 2, 4, 8, ... links lead from it, and the
pages reached from the start double with each step.  A list of a thousand pages takes ten.

A list is broken where a link leads to a URL without a good page, or back to a page already
read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave import schemas
from taskweave.sources.pages import TYPED_TASK_SQL, classify, distinct_fetches
from taskweave.storage import written

LIST = ["run_date", "start_url"]


def newest_pages(responses: DataFrame) -> DataFrame:
    """Per list and URL the newest good response: `url`, `response_id` and `next` (null at the end of a list).

    Bodies are parsed where they are read; only links and ids go through the aggregation.
    """
    link = F.when(F.col("_env.next") != "", F.col("_env.next"))
    good = classify(responses).where("good").select(*LIST, F.col("request_url").alias("url"), F.struct("response_id", link.alias("next")).alias("page"))
    return good.groupBy(*LIST, "url").agg(F.max("page").alias("page")).select(*LIST, "url", "page.*")


def _reached(pages: DataFrame) -> DataFrame:
    """(list, url, place) of the pages that links reach from each start, with the first place if there are several."""
    there = pages.select(*LIST, F.col("url").alias("next"))
    hops = written(pages.join(there, [*LIST, "next"]).select(*LIST, "url", F.col("next").alias("to")), "hops")
    reached = pages.where("url = start_url").select(*LIST, "url", F.lit(1).alias("place"))
    longest = pages.groupBy(*LIST).count().agg(F.max("count")).first()[0] or 0
    step = 1
    while step < longest:
        onward = reached.join(hops, [*LIST, "url"]).select(*LIST, F.col("to").alias("url"), (F.col("place") + step).alias("place"))
        reached = written(reached.unionByName(onward).groupBy(*LIST, "url").agg(F.min("place").alias("place")), "reached")
        step *= 2
        if step < longest:
            further = hops.select(*LIST, F.col("url").alias("to"), F.col("to").alias("end"))
            hops = written(hops.join(further, [*LIST, "to"]).select(*LIST, "url", F.col("end").alias("to")), "hops")
    return reached


def list_pages(responses: DataFrame) -> DataFrame:
    """The pages of each list from its start on: `url`, `response_id`, `next` and `place`, from 1."""
    pages = written(newest_pages(responses), "linked_pages")
    return written(pages.join(_reached(pages), [*LIST, "url"]), "linked_pages")


def broken_lists(responses: DataFrame, on_list: DataFrame) -> DataFrame:
    """Lists that do not reach an end: the URL where each breaks, the pages read before it, and why."""
    heads = on_list.select(*LIST, F.col("url").alias("next"), F.col("place").alias("next_place"))
    ends = on_list.where("next is not null").join(heads, [*LIST, "next"], "left").where("next_place is null or next_place <= place")
    ends = ends.select(
        *LIST, F.col("next").alias("broken_at"), F.col("place").alias("pages_read"),
        F.when(F.col("next_place").isNull(), "no good page").otherwise("already read").alias("reason"),
    )
    started = on_list.where("place = 1").select(*LIST)
    unstarted = responses.select(*LIST).distinct().join(started, LIST, "left_anti")
    return ends.unionByName(unstarted.select(*LIST, F.col("start_url").alias("broken_at"), F.lit(0).alias("pages_read"), F.lit("no good page").alias("reason")))


def linked_task_records(responses: DataFrame, on_list: DataFrame, broken: DataFrame) -> DataFrame:
    """The task records of run days on which no list is broken, with their page's place and their position in it."""
    chosen = on_list.join(broken.select("run_date").distinct(), "run_date", "left_anti").select("response_id", "place")
    kept = distinct_fetches(responses.join(chosen, "response_id").withColumn("fetch_id", F.col("response_id")))
    records = classify(kept, schemas.TASK_RECORD).select(*LIST, F.col("place").alias("page_index"), F.posexplode("_env.results").alias("position", "record"))
    return records.select(*LIST, "page_index", "position", *[F.col("record").getField(f).alias(f) for f in schemas.TASK_RECORD.fieldNames()])


# Check SQL (DuckDB): walks each list page by page, no further than it has pages.
LINKED_PAGE_LANDING_SQL = f"""
WITH RECURSIVE g AS (
  SELECT DISTINCT ON (run_date, start_url, request_url) run_date, start_url, request_url AS url, body,
         nullif(json_extract_string(body, '$.next'), '') AS nxt
  FROM api_responses
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body, '$.results') = 'ARRAY' END
  ORDER BY run_date, start_url, request_url, response_id DESC),
l AS (SELECT run_date, start_url, (SELECT count(*) FROM g WHERE g.run_date = r.run_date AND g.start_url = r.start_url) AS pages
      FROM api_responses r GROUP BY run_date, start_url),
c AS (SELECT g.*, 1 AS page_index FROM g WHERE url = start_url
      UNION ALL
      SELECT g.*, c.page_index + 1 FROM c JOIN g ON g.run_date = c.run_date AND g.start_url = c.start_url AND g.url = c.nxt
      JOIN l ON l.run_date = c.run_date AND l.start_url = c.start_url WHERE c.page_index <= l.pages),
done AS (SELECT run_date FROM l GROUP BY run_date HAVING bool_and(EXISTS (
      SELECT 1 FROM c WHERE c.run_date = l.run_date AND c.start_url = l.start_url AND c.nxt IS NULL AND c.page_index <= l.pages))),
e AS (SELECT run_date, start_url, page_index, unnest(json_extract(body, '$.results[*]')) AS rec,
             unnest(range(len(json_extract(body, '$.results[*]'))))::INT AS position
      FROM c WHERE run_date IN (SELECT run_date FROM done))
SELECT run_date, start_url, page_index::INT AS page_index, position, {TYPED_TASK_SQL} FROM e
"""
