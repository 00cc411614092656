"""How long tasks take: to be done, to leave a status, and to work off a project's backlog.

Tasks still open say something too, so none of these looks at finished tasks alone: survival
counts them for as long as they were watched, and the forecast draws from every past day.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskweave.functions import instant_of, is_closed, utc_date_of
from taskweave.functions.temporal import instant_sql
from taskweave.operators.history import run_day_index

# Odds at which the backlog forecast names a day.
ODDS = (0.5, 0.85)
# Most cells of the array that holds the chances of all sums below the backlog.
FORECAST_CELLS = 1 << 20
# A sum of at least this many counts is as good as normally distributed.
MANY_COUNTS = 10_000


def completion_survival(tasks: DataFrame) -> DataFrame:
    """The share of tasks still unfinished at each age in days (Kaplan-Meier with late entry).

    A task is watched from the day after it was first landed until it is done or last seen.
    Tasks already done when first landed are left out, and reopening is ignored.  Tasks
    collapse to one row each, then to one row an age, so the running sums see few rows.
    """
    span = tasks.groupBy("id").agg(
        utc_date_of(F.min(instant_of("created_at"))).alias("created"),
        F.min("run_date").alias("entry"),
        F.min(F.when(is_closed("status"), F.col("run_date"))).alias("done"),
        F.max("run_date").alias("seen"),
    ).where("created is not null and (done is null or done > entry)")
    last = F.coalesce("done", "seen")
    change = lambda day, enters, leaves, done: F.struct(F.date_diff(day, "created").alias("age_days"), F.lit(enters).alias("enters"), F.lit(leaves).alias("leaves"), done.alias("done"))
    changes = F.array(change(F.col("entry"), 1, 0, F.lit(0)), change(last, 0, 1, F.col("done").isNotNull().cast("int")))
    ages = span.select(F.explode(changes).alias("c")).groupBy("c.age_days").agg(
        F.sum("c.enters").alias("enters"), F.sum("c.leaves").alias("leaves"), F.sum("c.done").alias("finished")
    )
    younger = Window.orderBy("age_days").rowsBetween(Window.unboundedPreceding, -1)
    watched = ages.withColumn("watched", F.sum(F.col("enters") - F.col("leaves")).over(younger)).where("finished > 0")
    share = F.product(1 - F.col("finished") / F.col("watched")).over(Window.orderBy("age_days").rowsBetween(Window.unboundedPreceding, 0))
    return watched.select("age_days", "watched", "finished", share.alias("share_open"))


def time_in_status(tasks: DataFrame) -> DataFrame:
    """Per project and status: how often tasks left the status, and after how many days.

    A stay runs over consecutive landed days.  It counts if its start and its end were seen:
    it begins after the first landed day, and the next landed day shows another status.
    Statuses that differ in case or surrounding spaces are one.
    """
    status = F.lower(F.trim("status"))
    newest = tasks.groupBy("run_date", "id").agg(F.max(F.struct(instant_of("updated_at").alias("at"), status.alias("status"), F.col("project.id").alias("project"))).alias("r"))
    days = newest.select("run_date", "id", "r.status", "r.project").join(F.broadcast(run_day_index(tasks).select("run_date", "day_idx")), "run_date")
    by_id = Window.partitionBy("id").orderBy("run_date")
    days = days.withColumn("follows", F.coalesce(F.lag("day_idx").over(by_id) == F.col("day_idx") - 1, F.lit(False)))
    starts = days.withColumn("before", F.lag("status").over(by_id)).where(~(F.col("follows") & F.col("before").eqNullSafe(F.col("status"))))
    left = starts.select(
        F.coalesce("project", F.lit(0)).alias("project_id"), "status", "day_idx",
        F.lead("follows").over(by_id).alias("left"), F.date_diff(F.lead("run_date").over(by_id), "run_date").alias("days"),
    ).where("left and day_idx > 1")
    quantile = lambda p: F.expr(f"cast(percentile_disc({p}) within group (order by days) as int)")
    return left.groupBy("project_id", "status").agg(
        F.count("*").alias("stays"), F.avg("days").alias("avg_days"), quantile(0.5).alias("days_50"), quantile(0.85).alias("days_85")
    )


def _convolved(a: np.ndarray, b: np.ndarray, cells: int) -> np.ndarray:
    size = 1 << (len(a) + len(b) - 1).bit_length()
    return np.maximum(np.fft.irfft(np.fft.rfft(a, size) * np.fft.rfft(b, size), size)[: min(cells, len(a) + len(b) - 1)], 0)


def days_until(backlog: int, counts: list[int], odds: tuple[float, ...] = ODDS) -> list[int | None]:
    """The first day by which the sum of daily draws from `counts` reaches `backlog`, at each of the odds.

    Keeps the chances of all sums below the backlog after 1, 2, 4, ... days, and puts the day
    together from these.  Exact while the backlog, in units of the counts' common divisor, is
    up to FORECAST_CELLS.  Beyond, the sum is taken as normal if it needs MANY_COUNTS or more;
    else counts are far larger than a cell and are spread over its neighbours, their mean kept.
    """
    unit = math.gcd(*counts)
    if not unit:
        return [None] * len(odds)
    goal = -(-backlog // unit)
    if goal > FORECAST_CELLS and backlog > MANY_COUNTS * max(counts):
        mean, spreads = np.mean(counts), [NormalDist().inv_cdf(p) * np.std(counts) for p in odds]
        return [math.ceil(((s + math.sqrt(s * s + 4 * mean * backlog)) / (2 * mean)) ** 2) for s in spreads]
    cells = min(goal, FORECAST_CELLS)
    place = np.minimum(np.array(counts) / unit * (cells / goal), cells)
    low = np.floor(place).astype(np.int64)
    day = np.bincount(low, 1 - (place - low), cells + 2) + np.bincount(low + 1, place - low, cells + 2)
    steps = [day[:cells] / len(counts)]
    while 1 - steps[-1].sum() < max(odds):
        steps.append(_convolved(steps[-1], steps[-1], cells))
    found = []
    for chance in odds:
        days, open_sums = 0, np.ones(1)
        for k in range(len(steps) - 1, -1, -1):
            further = _convolved(open_sums, steps[k], cells)
            if 1 - further.sum() < chance:
                days, open_sums = days + (1 << k), further
        found.append(days + 1)
    return found


def backlog_forecast(tasks: DataFrame) -> DataFrame:
    """Per project with open tasks on the last landed day: their number, and the days until all are closed at even and at 85 % odds.

    A future day closes as many tasks as a past landed day did, each equally likely; new tasks
    are not foreseen.  Both are null for a project that has never closed one.
    """
    first, last, n_days = tasks.agg(F.min("run_date"), F.max("run_date"), F.count_distinct("run_date")).first()
    at = instant_of("updated_at").alias("at")
    newest = tasks.groupBy("run_date", "id").agg(
        F.max(F.struct(at, is_closed("status").alias("done")))["done"].alias("done"),
        F.coalesce(-F.max(F.struct(at, (-F.col("project.id")).alias("less")))["less"], F.lit(0)).alias("project_id"),
    )
    ids = newest.groupBy("id").agg(
        F.max(F.when((F.col("run_date") == F.lit(last)) & ~F.col("done"), F.col("project_id"))).alias("open_in"),
        F.min(F.when(F.col("done"), F.struct("run_date", "project_id"))).alias("closed"),
    )
    closings = ids.where(F.col("closed.run_date") > F.lit(first)).groupBy("closed.project_id", "closed.run_date").agg(F.count("*").alias("n"))
    closings = closings.groupBy("project_id").agg(F.collect_list("n").alias("counts"))  # at most one for each landed day
    backlog = ids.where("open_in is not null").groupBy(F.col("open_in").alias("project_id")).agg(F.count("*").alias("open_tasks"))

    @F.pandas_udf("days_50 long, days_85 long")
    def forecast(open_tasks: pd.Series, counts: pd.Series) -> pd.DataFrame:
        past = ([] if c is None else [int(n) for n in c] for c in counts)
        rows = [days_until(int(n), [*c, *[0] * (n_days - 1 - len(c))]) for n, c in zip(open_tasks, past)]
        return pd.DataFrame(rows, columns=["days_50", "days_85"], dtype="Int64")

    return backlog.join(closings, "project_id", "left").select("project_id", "open_tasks", forecast("open_tasks", "counts").alias("f")).select("project_id", "open_tasks", "f.*")


# Check SQL (DuckDB).
COMPLETION_SURVIVAL_SQL = f"""
WITH s AS (SELECT id, (min({instant_sql('created_at')}) AT TIME ZONE 'UTC')::DATE AS created, min(run_date) AS entry,
                  min(run_date) FILTER (WHERE status = 'done') AS done, max(run_date) AS seen FROM landed_tasks GROUP BY id),
a AS (SELECT entry - created AS entry, coalesce(done, seen) - created AS last, done - created AS done FROM s WHERE done IS NULL OR done > entry),
f AS (SELECT done AS age, count(*) AS finished FROM a WHERE done IS NOT NULL GROUP BY done),
w AS (SELECT age, any_value(finished) AS finished, count(*) AS watched FROM f JOIN a ON a.entry < age AND a.last >= age GROUP BY age)
SELECT age::INT AS age_days, watched, finished, product(1 - finished / watched) OVER (ORDER BY age) AS share_open FROM w
"""

TIME_IN_STATUS_SQL = f"""
WITH n AS (SELECT run_date, id, lower(trim(status, ' ')) AS status, project.id AS project FROM landed_tasks
           QUALIFY row_number() OVER (PARTITION BY run_date, id ORDER BY {instant_sql('updated_at')} DESC NULLS LAST,
                                      lower(trim(status, ' ')) DESC NULLS LAST, project.id DESC NULLS LAST) = 1),
d AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS day FROM (SELECT DISTINCT run_date FROM landed_tasks)),
x AS (SELECT n.*, day FROM n JOIN d USING (run_date)),
g AS (SELECT *, day - row_number() OVER (PARTITION BY id, status ORDER BY day) AS run FROM x),
s AS (SELECT id, status, min(day) AS first_day, max(day) AS last_day, min(run_date) AS start, first(project ORDER BY day) AS project FROM g GROUP BY id, status, run),
t AS (SELECT coalesce(s.project, 0) AS project_id, s.status, x.run_date - s.start AS days
      FROM s JOIN x ON x.id = s.id AND x.day = s.last_day + 1 WHERE s.first_day > 1)
SELECT project_id, status, count(*) AS stays, avg(days) AS avg_days,
       quantile_disc(days, 0.5)::INT AS days_50, quantile_disc(days, 0.85)::INT AS days_85
FROM t GROUP BY project_id, status
"""
