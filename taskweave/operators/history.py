"""Task history across landed extracts.

Every extract is a full copy of the tracker, so the history of a task is
the sequence of its rows over run days.  All operators here share one plan
shape: the rows are hash-partitioned once by task id, each (id, run day)
keeps its latest row, and every later per-task window or aggregation reuses
that partitioning and sort.  Task ids are never skewed (one row per day per
task, plus rare repeats), so no partition holds more than one task's days.

The run-day index (which landed day follows which) is computed over the
distinct run days, one row per calendar day, and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskweave.functions.tasks import TIE_BREAK_SQL, newest_first, tie_break
from taskweave.functions.temporal import due_date_sql, instant_sql
from taskweave.functions import (
    due_date_of,
    instant_of,
    is_closed,
    is_open,
    not_closed,
    project_key,
    row_digest,
    utc_date_of,
    whole_seconds,
)

_TS = "_ts"


def run_day_index(tasks: DataFrame) -> DataFrame:
    """(run_date, day_idx, next_day, last_day) for every landed run day.

    One row per distinct run day, so the ordering window is bounded by the
    calendar span of the extracts, not by their size.
    """
    days = tasks.select("run_date").distinct()
    w = Window.orderBy("run_date")
    return days.select(
        "run_date",
        F.row_number().over(w).alias("day_idx"),
        F.lead("run_date").over(w).alias("next_day"),
        F.max("run_date").over(Window.partitionBy()).alias("last_day"),
    )


def id_days(tasks: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per (id, run_date): the id's row with the latest updated_at that
    day (ties: any one), with its `keep` columns (default: all) and the
    run-day index columns attached.

    The rows are shuffled by id first and picked by an aggregation (`max_by`) afterwards.
    Its sort then holds one shuffle partition, whose size Spark keeps to, instead of a
    whole input split, which well compressed files make very large.  Every per-task window
    downstream reuses the partitioning by id and the order by (id, run_date).
    """
    ts = instant_of("updated_at")
    others = keep or [c for c in tasks.columns if c not in ("run_date", "id")]
    latest = (
        tasks.repartition("id")
        .groupBy("id", "run_date")
        .agg(F.max_by(F.struct(*others), newest_first(ts, texts=not {"title", "description"}.isdisjoint(others))).alias("_r"))
        .select("run_date", "id", "_r.*")
        .sortWithinPartitions("id", "run_date")
    )
    return latest.join(F.broadcast(run_day_index(tasks)), "run_date")


def _by_id() -> Window:
    return Window.partitionBy("id").orderBy("run_date")


def flat_state(df: DataFrame) -> list[Column]:
    """The flat current-state columns of a nested task row."""
    return [
        F.col("id"),
        F.col("title"),
        F.col("description"),
        F.col("status"),
        due_date_of("due_date").alias("due_date"),
        F.col("owner.id").alias("owner_id"),
        F.col("owner.email").alias("owner_email"),
        F.col("project.id").alias("project_id"),
        F.col("project.name").alias("project_name"),
        whole_seconds(instant_of("created_at")).alias("created_at"),
        whole_seconds(instant_of("updated_at")).alias("updated_at"),
    ]


_RECORD_FIELDS = ["title", "description", "status", "due_date", "owner", "project", "created_at", "updated_at"]


def _winner(tasks: DataFrame, order: Column) -> DataFrame:
    """Per id, the row that maximises `order` (a struct), as one aggregation over rows shuffled by id."""
    row = F.struct("run_date", "id", *_RECORD_FIELDS)
    return tasks.repartition("id").groupBy("id").agg(F.max_by(row, order).alias("_r")).select("_r.*")


def task_current_state(tasks: DataFrame) -> DataFrame:
    """Each id's row from its latest run day (latest updated_at within it),
    flattened, with that day and whether it is the table's latest day."""
    ts = instant_of("updated_at")
    won = _winner(tasks, newest_first(ts, F.col("run_date")))
    index = run_day_index(tasks).select("run_date", "last_day")
    return won.join(F.broadcast(index), "run_date").select(
        *flat_state(won),
        F.col("run_date").alias("last_run_date"),
        (F.col("run_date") == F.col("last_day")).alias("in_last_extract"),
    )


def incremental_task_upsert(tasks: DataFrame) -> DataFrame:
    """Final state of folding the run days, in order, into a table keyed by id,
    where a stored row is replaced only by a strictly later updated_at.

    The fold keeps, per id, the row with the greatest updated_at and, among
    equal instants, the earliest run day; that is one aggregation, so days
    are merged in parallel rather than one after another.
    """
    ts = instant_of("updated_at")
    won = _winner(tasks, F.struct(ts, -F.unix_date("run_date"), *tie_break()))
    return won.select(*flat_state(won), F.col("run_date").alias("version_run_date"))


def newest_version(tasks: DataFrame) -> DataFrame:
    """Per id, the row with the latest updated_at, then the latest run day.

    Associative and commutative, so arrival order never changes the result.
    """
    ts = instant_of("updated_at")
    won = _winner(tasks, F.struct(ts, F.col("run_date"), *tie_break()))
    return won.select(*flat_state(won), F.col("run_date").alias("version_run_date"))


def task_version_history(tasks: DataFrame) -> DataFrame:
    """Spans of consecutive landed days over which a task kept the same version."""
    slim = tasks.select(
        "*",
        F.col("owner.id").alias("_owner_id"),
        F.col("project.id").alias("_project_id"),
        row_digest(*_RECORD_FIELDS).alias("_version"),
    )
    days = id_days(slim, keep=["status", "_owner_id", "_project_id", "updated_at", "_version"])
    version = F.col("_version")
    w = _by_id()
    marked = days.select(
        "id",
        "run_date",
        "day_idx",
        "status",
        "_owner_id",
        "_project_id",
        "updated_at",
        (
            F.lag("day_idx").over(w).isNull()
            | (F.lag("day_idx").over(w) != F.col("day_idx") - 1)
            | ~F.lag(version).over(w).eqNullSafe(version)
        ).cast("int").alias("_new"),
    )
    spans = marked.withColumn(
        "_span", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return spans.groupBy("id", "_span").agg(
        F.min("run_date").alias("valid_from"),
        F.max("run_date").alias("valid_to"),
        F.first("status").alias("status"),
        F.first("_owner_id").alias("owner_id"),
        F.first("_project_id").alias("project_id"),
        F.first(whole_seconds(instant_of("updated_at"))).alias("updated_at"),
    ).drop("_span")


def task_deletions(tasks: DataFrame) -> DataFrame:
    """Ids present on a run day and absent on the next landed day."""
    days = id_days(tasks, keep=["status"]).withColumn("_nxt", F.lead("day_idx").over(_by_id()))
    nxt = F.col("_nxt")
    return days.where(
        (F.col("run_date") < F.col("last_day")) & (nxt.isNull() | (nxt != F.col("day_idx") + 1))
    ).select(
        "id",
        F.col("run_date").alias("last_seen"),
        F.col("next_day").alias("gone_on"),
        F.col("status").alias("last_status"),
    )


def _with_previous(days: DataFrame, *cols: str) -> DataFrame:
    """Attach each column's value on the previous landed day, null when the id
    was absent that day."""
    w = _by_id()
    consecutive = F.lag("day_idx").over(w) == F.col("day_idx") - 1
    return days.select(
        "*",
        F.coalesce(consecutive, F.lit(False)).alias("_had_prev"),
        *[F.when(consecutive, F.lag(c).over(w)).alias(f"prev_{c.replace('.', '_')}") for c in cols],
    )


def status_transition_counts(tasks: DataFrame) -> DataFrame:
    d = _with_previous(id_days(tasks, keep=["status"]), "status")
    return (
        d.where(F.col("_had_prev") & ~F.col("prev_status").eqNullSafe(F.col("status")))
        .groupBy(
            F.col("run_date").alias("to_date"),
            F.col("prev_status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def owner_reassignments(tasks: DataFrame) -> DataFrame:
    d = id_days(tasks, keep=["owner"]).withColumn("owner_id", F.col("owner.id"))
    d = _with_previous(d, "owner_id")
    return d.where(F.col("_had_prev") & ~F.col("prev_owner_id").eqNullSafe(F.col("owner_id"))).select(
        "id",
        F.col("run_date").alias("changed_on"),
        F.col("prev_owner_id").alias("from_owner_id"),
        F.col("owner_id").alias("to_owner_id"),
    )


def owner_reassignment_load(tasks: DataFrame) -> DataFrame:
    """Per landed day and owner: open tasks gained and lost through reassignment.

    A task handed from one owner to another between consecutive landed days
    counts as gained by the new owner when it is open on the new day, and as
    lost by the previous owner when it was open on the previous day.  Each
    hand-off gives one row per side; the sides are summed in one aggregation
    with partial sums before the shuffle, so an owner receiving a large share
    of hand-offs (a triage account) collapses map-side.  Days and owners
    without an open task moving either way are left out.
    """
    d = id_days(tasks, keep=["status", "owner"]).withColumn("owner_id", F.col("owner.id"))
    d = _with_previous(d, "owner_id", "status")
    moved = d.where(F.col("_had_prev") & ~F.col("prev_owner_id").eqNullSafe(F.col("owner_id")))

    def side(owner: Column, gained: Column, lost: Column) -> Column:
        return F.struct(owner.alias("owner_id"), gained.alias("g"), lost.alias("l"))

    sides = moved.select(
        "run_date",
        F.explode(
            F.array(
                side(F.col("owner_id"), is_open("status").cast("int"), F.lit(0)),
                side(F.col("prev_owner_id"), F.lit(0), is_open("prev_status").cast("int")),
            )
        ).alias("x"),
    ).select("run_date", "x.*")
    per = sides.groupBy("run_date", "owner_id").agg(
        F.sum("g").cast("long").alias("open_gained"), F.sum("l").cast("long").alias("open_lost")
    )
    return per.where((F.col("open_gained") > 0) | (F.col("open_lost") > 0)).select(
        "run_date",
        "owner_id",
        "open_gained",
        "open_lost",
        (F.col("open_gained") - F.col("open_lost")).alias("net_open"),
    )


def due_date_changes(tasks: DataFrame) -> DataFrame:
    """Every change of a task's parsed due date between consecutive landed days:
    set, cleared, postponed or pulled in, with the shift in days when both
    dates exist (positive means postponed).  Unparseable text counts as no date.
    """
    d = id_days(tasks, keep=["due_date", "project"]).withColumn("due", due_date_of("due_date"))
    d = _with_previous(d, "due")
    return d.where(F.col("_had_prev") & ~F.col("prev_due").eqNullSafe(F.col("due"))).select(
        "id",
        F.col("run_date").alias("changed_on"),
        project_key("project").alias("project_id"),
        F.col("prev_due").alias("from_due"),
        F.col("due").alias("to_due"),
        F.date_diff("due", "prev_due").alias("shift_days"),
    )


def daily_flow(tasks: DataFrame) -> DataFrame:
    """Per landed day: ids, open ids, new ids, newly closed ids and vanished ids.

    Every (id, day) row contributes its own day's figures and, when the id is
    gone on the next landed day, one vanished count to that next day; both go
    through a single aggregation so the rows are shuffled by id only once.
    """
    d = _with_previous(id_days(tasks, keep=["status"]), "status").withColumn("_nxt", F.lead("day_idx").over(_by_id()))
    nxt = F.col("_nxt")
    gone = (F.col("run_date") < F.col("last_day")) & (nxt.isNull() | (nxt != F.col("day_idx") + 1))
    one, zero = F.lit(1), F.lit(0)

    def counts(day, total, open_, new, closed, vanished):
        return F.struct(
            day.alias("d"), total.alias("t"), open_.alias("o"), new.alias("n"), closed.alias("c"), vanished.alias("g")
        )

    own = counts(
        F.col("run_date"),
        one,
        not_closed("status").cast("int"),
        (~F.col("_had_prev")).cast("int"),
        (F.col("_had_prev") & is_closed("status") & not_closed("prev_status")).cast("int"),
        zero,
    )
    vanished = F.when(gone, counts(F.col("next_day"), zero, zero, zero, zero, one))
    parts = d.select(F.explode(F.array(own, vanished)).alias("x")).where(F.col("x").isNotNull()).select("x.*")
    per_day = parts.groupBy(F.col("d").alias("run_date")).agg(
        F.sum("t").alias("total_tasks"),
        F.sum("o").alias("open_tasks"),
        F.sum("n").alias("_n"),
        F.sum("c").alias("_c"),
        F.sum("g").alias("_g"),
    )
    first = F.col("run_date") == F.min("run_date").over(Window.partitionBy())
    return per_day.select(
        "run_date",
        F.col("total_tasks").cast("long"),
        F.col("open_tasks").cast("long"),
        F.when(~first, F.col("_n")).cast("long").alias("new_tasks"),
        F.when(~first, F.col("_c")).cast("long").alias("closed"),
        F.when(~first, F.col("_g")).cast("long").alias("gone"),
    )


def daily_flow_by_project(tasks: DataFrame) -> DataFrame:
    """Per landed day and project id (0 without project): tasks, open tasks, new
    tasks, newly closed tasks, tasks moved in from and out to other projects,
    and vanished tasks, each against the previous landed day.

    A task's figures go to its project on the day; a move out and a vanished
    task go to the project it had on the previous day.  Every (id, day) row
    emits its own figures plus at most one move-out and one vanish record,
    and all are summed in one aggregation keyed by (day, project) with
    partial sums, so a hot project collapses map-side.  The first landed day
    has null comparisons.
    """
    days = id_days(tasks, keep=["status", "project"]).withColumn("_pk", project_key("project"))
    d = _with_previous(days, "status", "_pk").withColumn("_nxt", F.lead("day_idx").over(_by_id()))
    nxt = F.col("_nxt")
    gone = (F.col("run_date") < F.col("last_day")) & (nxt.isNull() | (nxt != F.col("day_idx") + 1))
    moved = F.col("_had_prev") & (F.col("prev__pk") != F.col("_pk"))
    one, zero = F.lit(1), F.lit(0)
    first = F.col("day_idx") == 1

    def figures(day, project, total, open_, new, closed, moved_in, moved_out, vanished):
        return F.struct(
            day.alias("d"), project.alias("p"), total.alias("t"), open_.alias("o"), new.alias("n"),
            closed.alias("c"), moved_in.alias("mi"), moved_out.alias("mo"), vanished.alias("g"), (first & (total == 1)).alias("f"),
        )

    own = figures(
        F.col("run_date"),
        F.col("_pk"),
        one,
        not_closed("status").cast("int"),
        (~F.col("_had_prev")).cast("int"),
        (F.col("_had_prev") & is_closed("status") & not_closed("prev_status")).cast("int"),
        moved.cast("int"),
        zero,
        zero,
    )
    out = F.when(moved, figures(F.col("run_date"), F.col("prev__pk"), zero, zero, zero, zero, zero, one, zero))
    vanished = F.when(gone, figures(F.col("next_day"), F.col("_pk"), zero, zero, zero, zero, zero, zero, one))
    parts = d.select(F.explode(F.array(own, out, vanished)).alias("x")).where(F.col("x").isNotNull()).select("x.*")
    sums = {"t": "total_tasks", "o": "open_tasks", "n": "new_tasks", "c": "closed", "mi": "moved_in",
            "mo": "moved_out", "g": "gone"}
    per = parts.groupBy(F.col("d").alias("run_date"), F.col("p").alias("project_id")).agg(
        *[F.sum(k).cast("long").alias(v) for k, v in sums.items()], F.max("f").alias("first")
    )
    compared = ["new_tasks", "closed", "moved_in", "moved_out", "gone"]
    return per.select(
        "run_date",
        "project_id",
        "total_tasks",
        "open_tasks",
        *[F.when(~F.col("first"), F.col(c)).alias(c) for c in compared],
    )


def overdue_change_breakdown(tasks: DataFrame) -> DataFrame:
    """Per landed day but the first, why the overdue total differs from the landed day before.

    Newly overdue tasks were `added`, `reopened`, `fell_due` with the due date they had, or
    were `redated_in` by a new one; the others are `gone`, `closed` or `redated_out`.  Each
    task gives a day at most one reason, and a task that vanishes gives its next day one.
    """
    newest = tasks.groupBy("run_date", "id").agg(F.max(F.struct(instant_of("updated_at").alias("at"), "status", "due_date")).alias("r"))
    days = newest.select("run_date", "id", "r.status", due_date_of("r.due_date").alias("due")).join(F.broadcast(run_day_index(tasks)), "run_date")
    days = days.withColumn("open", is_open("status")).withColumn("overdue", F.coalesce(F.col("open") & (F.col("due") < F.col("run_date")), F.lit(False)))
    d = _with_previous(days, "open", "due", "overdue").withColumn("_nxt", F.lead("day_idx").over(_by_id()))
    was, now, nxt = F.coalesce("prev_overdue", F.lit(False)), F.col("overdue"), F.col("_nxt")
    reason = F.when(now & ~was, (
        F.when(~F.col("_had_prev"), "added").when(~F.col("prev_open"), "reopened").when(F.col("prev_due").eqNullSafe(F.col("due")), "fell_due").otherwise("redated_in")
    )).when(was & ~now, F.when(~F.col("open"), "closed").otherwise("redated_out"))
    vanished = now & (F.col("run_date") < F.col("last_day")) & (nxt.isNull() | (nxt != F.col("day_idx") + 1))
    own = F.struct(F.col("run_date").alias("day"), reason.alias("reason"), was.cast("int").alias("before"), now.cast("int").alias("after"))
    gone = F.when(vanished, F.struct(F.col("next_day").alias("day"), F.lit("gone").alias("reason"), F.lit(1).alias("before"), F.lit(0).alias("after")))
    parts = d.select(F.explode(F.array(own, gone)).alias("x")).where("x is not null").select("x.*")
    total = lambda name: F.sum(name).cast("long")
    per_day = parts.groupBy(F.col("day").alias("run_date")).agg(
        total("before").alias("overdue_before"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in ("added", "reopened", "fell_due", "redated_in", "gone", "closed", "redated_out")],
        total("after").alias("overdue_after"),
    )
    first = run_day_index(tasks).where("day_idx = 1").select("run_date")
    return per_day.join(F.broadcast(first), "run_date", "left_anti")


def reopened_tasks(tasks: DataFrame) -> DataFrame:
    """Ids seen done on one day and not done on a later one: the earliest such
    done day, the first not-done day after it and the status then."""
    days = id_days(tasks, keep=["status"])
    later = _by_id().rowsBetween(1, Window.unboundedFollowing)
    after = F.first(
        F.when(not_closed("status"), F.struct(F.col("run_date").alias("d"), F.col("status").alias("s"))),
        ignorenulls=True,
    ).over(later)
    cand = days.select("id", "run_date", is_closed("status").alias("_done"), after.alias("_after")).where(
        F.col("_done") & F.col("_after").isNotNull()
    )
    return cand.groupBy("id").agg(
        F.min_by(F.struct(F.col("run_date"), F.col("_after")), F.col("run_date")).alias("_r")
    ).select(
        "id",
        F.col("_r.run_date").alias("first_done"),
        F.col("_r._after.d").alias("reopened_on"),
        F.col("_r._after.s").alias("status_after"),
    )


def completion_lag_by_project(tasks: DataFrame) -> DataFrame:
    """Days from creation to the first landed day a task is seen done, per project.

    Tasks already done when first landed are left out, as their completion
    day is unknown.
    """
    firsts = tasks.groupBy("id").agg(
        F.min("run_date").alias("_first_seen"),
        F.min(F.when(is_closed("status"), F.col("run_date"))).alias("_first_done"),
    ).where(F.col("_first_done").isNotNull() & (F.col("_first_done") > F.col("_first_seen")))
    days = id_days(tasks, keep=["project", "created_at"])
    rows = days.join(
        firsts, (days["id"] == firsts["id"]) & (days["run_date"] == firsts["_first_done"]), "inner"
    ).select(
        project_key("project").alias("project_id"),
        F.date_diff(F.col("run_date"), utc_date_of(instant_of("created_at"))).alias("_lag"),
    )
    return rows.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("done_tasks"),
        F.avg("_lag").alias("avg_lag_days"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )


# Check SQL (DuckDB) for the history reports, used by the tests.
_DAYS_SQL = f"""
WITH t AS (SELECT *, {instant_sql("updated_at")} AS ts FROM landed_tasks),
d AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY id, run_date ORDER BY ts DESC, {TIE_BREAK_SQL}) = 1),
days AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS idx,
                lead(run_date) OVER (ORDER BY run_date) AS next_day, max(run_date) OVER () AS last_day
         FROM (SELECT DISTINCT run_date FROM landed_tasks)),
x AS (SELECT d.*, days.idx, days.next_day, days.last_day FROM d JOIN days USING (run_date)),
p AS (SELECT x.*,
        lag(idx) OVER w = idx - 1 AS had_prev,
        CASE WHEN lag(idx) OVER w = idx - 1 THEN lag(status) OVER w END AS prev_status,
        CASE WHEN lag(idx) OVER w = idx - 1 THEN lag(owner.id) OVER w END AS prev_owner,
        lead(idx) OVER w AS nxt
      FROM x WINDOW w AS (PARTITION BY id ORDER BY run_date))
"""

_FLAT_SQL = f"""id, title, description, status, {due_date_sql("due_date")} AS due_date,
  owner.id AS owner_id, owner.email AS owner_email, project.id AS project_id, project.name AS project_name,
  date_trunc('second', {instant_sql("created_at")}) AS created_at,
  date_trunc('second', {instant_sql("updated_at")}) AS updated_at"""

TASK_CURRENT_STATE_SQL = f"""
WITH t AS (SELECT *, {instant_sql("updated_at")} AS ts FROM landed_tasks)
SELECT {_FLAT_SQL}, run_date AS last_run_date,
       run_date = (SELECT max(run_date) FROM landed_tasks) AS in_last_extract
FROM t QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date DESC, ts DESC, {TIE_BREAK_SQL}) = 1
"""

INCREMENTAL_TASK_UPSERT_SQL = f"""
WITH t AS (SELECT *, {instant_sql("updated_at")} AS ts FROM landed_tasks)
SELECT {_FLAT_SQL}, run_date AS version_run_date
FROM t QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, run_date ASC, {TIE_BREAK_SQL}) = 1
"""

TASK_DELETIONS_SQL = _DAYS_SQL + """
SELECT id, run_date AS last_seen, next_day AS gone_on, status AS last_status
FROM p WHERE run_date < last_day AND (nxt IS NULL OR nxt <> idx + 1)
"""

STATUS_TRANSITION_COUNTS_SQL = _DAYS_SQL + """
SELECT run_date AS to_date, prev_status AS from_status, status AS to_status, count(*)::BIGINT AS transitions
FROM p WHERE had_prev AND prev_status IS DISTINCT FROM status GROUP BY 1, 2, 3
"""

OWNER_REASSIGNMENTS_SQL = _DAYS_SQL + """
SELECT id, run_date AS changed_on, prev_owner AS from_owner_id, owner.id AS to_owner_id
FROM p WHERE had_prev AND prev_owner IS DISTINCT FROM owner.id
"""

OWNER_REASSIGNMENT_LOAD_SQL = _DAYS_SQL + """
, r AS (SELECT run_date, owner.id AS to_owner, prev_owner AS from_owner, status, prev_status
        FROM p WHERE had_prev AND prev_owner IS DISTINCT FROM owner.id),
e AS (SELECT run_date, to_owner AS owner_id, (status IS NOT NULL AND status <> 'done')::INT AS g, 0 AS l FROM r
      UNION ALL
      SELECT run_date, from_owner, 0, (prev_status IS NOT NULL AND prev_status <> 'done')::INT FROM r)
SELECT run_date, owner_id, sum(g)::BIGINT AS open_gained, sum(l)::BIGINT AS open_lost,
       (sum(g) - sum(l))::BIGINT AS net_open
FROM e GROUP BY 1, 2 HAVING sum(g) + sum(l) > 0
"""

DUE_DATE_CHANGES_SQL = _DAYS_SQL + f"""
, q AS (SELECT x.*, {due_date_sql("due_date")} AS due,
          CASE WHEN lag(idx) OVER w = idx - 1 THEN lag({due_date_sql("due_date")}) OVER w END AS prev_due,
          coalesce(lag(idx) OVER w = idx - 1, false) AS consecutive
        FROM x WINDOW w AS (PARTITION BY id ORDER BY run_date))
SELECT id, run_date AS changed_on, CASE WHEN project IS NULL THEN 0 ELSE project.id END AS project_id,
       prev_due AS from_due, due AS to_due, (due - prev_due)::INT AS shift_days
FROM q WHERE consecutive AND prev_due IS DISTINCT FROM due
"""

DAILY_FLOW_SQL = _DAYS_SQL + """
, g AS (SELECT next_day AS run_date, count(*) AS n FROM p
        WHERE run_date < last_day AND (nxt IS NULL OR nxt <> idx + 1) GROUP BY 1)
SELECT p.run_date, count(*)::BIGINT AS total_tasks,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'done')::BIGINT AS open_tasks,
       CASE WHEN min(idx) > 1 THEN count(*) FILTER (WHERE NOT coalesce(had_prev, false)) END::BIGINT AS new_tasks,
       CASE WHEN min(idx) > 1 THEN count(*) FILTER (WHERE had_prev AND status = 'done'
                                   AND prev_status IS DISTINCT FROM 'done') END::BIGINT AS closed,
       CASE WHEN min(idx) > 1 THEN coalesce(any_value(g.n), 0) END::BIGINT AS gone
FROM p LEFT JOIN g USING (run_date) GROUP BY p.run_date
"""

DAILY_FLOW_BY_PROJECT_SQL = _DAYS_SQL + """
, q AS (SELECT x.*, CASE WHEN project IS NULL THEN 0 ELSE project.id END AS pk FROM x),
r AS (SELECT q.*, coalesce(lag(idx) OVER w = idx - 1, false) AS had_prev,
        CASE WHEN lag(idx) OVER w = idx - 1 THEN lag(status) OVER w END AS prev_status,
        CASE WHEN lag(idx) OVER w = idx - 1 THEN lag(pk) OVER w END AS prev_pk,
        lead(idx) OVER w AS nxt
      FROM q WINDOW w AS (PARTITION BY id ORDER BY run_date)),
e AS (SELECT run_date AS d, pk AS p, 1 AS t, (status IS DISTINCT FROM 'done')::INT AS o, (NOT had_prev)::INT AS n,
             (had_prev AND status = 'done' AND prev_status IS DISTINCT FROM 'done')::INT AS c,
             (had_prev AND prev_pk <> pk)::INT AS mi, 0 AS mo, 0 AS g FROM r
      UNION ALL SELECT run_date, prev_pk, 0, 0, 0, 0, 0, 1, 0 FROM r WHERE had_prev AND prev_pk <> pk
      UNION ALL SELECT next_day, pk, 0, 0, 0, 0, 0, 0, 1 FROM r
      WHERE run_date < last_day AND (nxt IS NULL OR nxt <> idx + 1)),
s AS (SELECT d AS run_date, p AS project_id, sum(t)::BIGINT AS total_tasks, sum(o)::BIGINT AS open_tasks,
             sum(n)::BIGINT AS new_tasks, sum(c)::BIGINT AS closed, sum(mi)::BIGINT AS moved_in,
             sum(mo)::BIGINT AS moved_out, sum(g)::BIGINT AS gone FROM e GROUP BY 1, 2)
SELECT run_date, project_id, total_tasks, open_tasks,
       CASE WHEN run_date > (SELECT min(run_date) FROM landed_tasks) THEN new_tasks END AS new_tasks,
       CASE WHEN run_date > (SELECT min(run_date) FROM landed_tasks) THEN closed END AS closed,
       CASE WHEN run_date > (SELECT min(run_date) FROM landed_tasks) THEN moved_in END AS moved_in,
       CASE WHEN run_date > (SELECT min(run_date) FROM landed_tasks) THEN moved_out END AS moved_out,
       CASE WHEN run_date > (SELECT min(run_date) FROM landed_tasks) THEN gone END AS gone
FROM s
"""

REOPENED_TASKS_SQL = _DAYS_SQL + """
, c AS (SELECT a.id, a.run_date AS first_done,
          (SELECT min(b.run_date) FROM x b WHERE b.id = a.id AND b.run_date > a.run_date
             AND b.status IS DISTINCT FROM 'done') AS reopened_on
        FROM x a WHERE a.status = 'done')
SELECT c.id, min(c.first_done) AS first_done, arg_min(c.reopened_on, c.first_done) AS reopened_on,
       first(x.status ORDER BY c.first_done) AS status_after
FROM c JOIN x ON x.id = c.id AND x.run_date = c.reopened_on
WHERE c.reopened_on IS NOT NULL GROUP BY c.id
"""

COMPLETION_LAG_BY_PROJECT_SQL = _DAYS_SQL + f"""
, f AS (SELECT id, min(run_date) AS first_seen, min(run_date) FILTER (WHERE status = 'done') AS first_done
        FROM landed_tasks GROUP BY id)
SELECT CASE WHEN x.project IS NULL THEN 0 ELSE x.project.id END AS project_id,
       count(*)::BIGINT AS done_tasks,
       avg(x.run_date - CAST(timezone('UTC', {instant_sql("x.created_at")}) AS DATE))::DOUBLE AS avg_lag_days,
       max(x.run_date - CAST(timezone('UTC', {instant_sql("x.created_at")}) AS DATE))::INT AS max_lag_days
FROM f JOIN x ON x.id = f.id AND x.run_date = f.first_done
WHERE f.first_done > f.first_seen GROUP BY 1
"""

TASK_VERSION_HISTORY_SQL = _DAYS_SQL + """
, v AS (SELECT x.*, (lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1
          OR lag(struct_pack(title, description, status, due_date, owner, project, created_at, updated_at)) OVER w
             IS DISTINCT FROM struct_pack(title, description, status, due_date, owner, project, created_at, updated_at))::INT AS new_span
        FROM x WINDOW w AS (PARTITION BY id ORDER BY run_date)),
s AS (SELECT v.*, sum(new_span) OVER (PARTITION BY id ORDER BY run_date ROWS UNBOUNDED PRECEDING) AS span FROM v)
SELECT id, min(run_date) AS valid_from, max(run_date) AS valid_to, any_value(status) AS status,
       any_value(owner.id) AS owner_id, any_value(project.id) AS project_id,
       any_value(date_trunc('second', ts)) AS updated_at
FROM s GROUP BY id, span
"""

OVERDUE_CHANGE_BREAKDOWN_SQL = f"""
WITH n AS (SELECT run_date, id, status, {due_date_sql('due_date')} AS due FROM landed_tasks
           QUALIFY row_number() OVER (PARTITION BY run_date, id ORDER BY {instant_sql('updated_at')} DESC NULLS LAST,
                                      status DESC NULLS LAST, due_date DESC NULLS LAST) = 1),
o AS (SELECT *, coalesce(status <> 'done', false) AS open, coalesce(status <> 'done' AND due < run_date, false) AS overdue FROM n),
d AS (SELECT run_date AS r, lag(run_date) OVER (ORDER BY run_date) AS p FROM (SELECT DISTINCT run_date FROM landed_tasks)),
k AS (SELECT r, p, id FROM d JOIN o ON o.run_date IN (r, p) WHERE p IS NOT NULL GROUP BY r, p, id),
x AS (SELECT k.r, a.id IS NOT NULL AS here, b.id IS NOT NULL AS there, coalesce(a.overdue, false) AS now, coalesce(b.overdue, false) AS was,
             a.open AS open_now, b.open AS open_then, a.due IS NOT DISTINCT FROM b.due AS same_due
      FROM k LEFT JOIN o a ON a.run_date = k.r AND a.id = k.id LEFT JOIN o b ON b.run_date = k.p AND b.id = k.id)
SELECT r AS run_date, count(*) FILTER (was) AS overdue_before,
       count(*) FILTER (now AND NOT was AND NOT there) AS added, count(*) FILTER (now AND NOT was AND there AND NOT open_then) AS reopened,
       count(*) FILTER (now AND NOT was AND there AND open_then AND same_due) AS fell_due,
       count(*) FILTER (now AND NOT was AND there AND open_then AND NOT same_due) AS redated_in,
       count(*) FILTER (was AND NOT now AND NOT here) AS gone, count(*) FILTER (was AND NOT now AND here AND NOT open_now) AS closed,
       count(*) FILTER (was AND NOT now AND here AND open_now) AS redated_out, count(*) FILTER (now) AS overdue_after
FROM x GROUP BY r
"""
