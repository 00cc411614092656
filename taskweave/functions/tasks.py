"""Task predicates and project labelling.

Open and overdue follow one rule everywhere: only the exact status `done`
closes a task, a null status is neither open nor closed, and a task is
overdue when it is open and its due date lies strictly before the day it is
judged on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from taskweave.conventions import CLOSED_STATUS, NO_PROJECT_ID, NO_PROJECT_LABEL
from taskweave.functions.temporal import due_date_of


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _day(day: Column | str | dt.date) -> Column:
    if isinstance(day, dt.date):
        return F.lit(day)
    if isinstance(day, str):
        return F.col(day)
    return day


def is_closed(status: Column | str = "status") -> Column:
    """Status is exactly `done`; never null."""
    return F.coalesce(_col(status) == F.lit(CLOSED_STATUS), F.lit(False))


def not_closed(status: Column | str = "status") -> Column:
    """Status is anything but exactly `done`, null included; never null."""
    return ~is_closed(status)


def is_open(status: Column | str = "status") -> Column:
    """Status is present and not exactly `done`; never null."""
    s = _col(status)
    return F.coalesce(s.isNotNull() & (s != F.lit(CLOSED_STATUS)), F.lit(False))


def is_overdue(
    day: Column | str | dt.date,
    status: Column | str = "status",
    due_text: Column | str = "due_date",
) -> Column:
    """Open with a due date strictly before `day`; never null.

    `due_text` is the landed due-date text; pass a parsed date column through
    `due_date` as a Column of DateType to skip parsing.
    """
    due = _col(due_text)
    due = due_date_of(due) if isinstance(due_text, str) else due
    return F.coalesce(is_open(status) & (due < _day(day)), F.lit(False))


def project_label(project: Column | str = "project") -> Column:
    """Report label: the project's name, or `(no project)` when it or its name is null."""
    return F.coalesce(_col(project).getField("name"), F.lit(NO_PROJECT_LABEL))


def project_key(project: Column | str = "project") -> Column:
    """Project id, 0 for a task without project."""
    p = _col(project)
    return F.when(p.isNull(), F.lit(NO_PROJECT_ID).cast("long")).otherwise(p.getField("id"))


def snapshot_project_id(project: Column | str = "project") -> Column:
    """Snapshot project id: the struct's id, or 0 when the struct is null."""
    return project_key(project)


def snapshot_project_name(project: Column | str = "project") -> Column:
    """Snapshot project name: the struct's name (null stays null), or
    `(no project)` when the struct itself is null."""
    p = _col(project)
    return F.when(p.isNull(), F.lit(NO_PROJECT_LABEL)).otherwise(p.getField("name"))


def row_digest(*cols: Column | str) -> Column:
    """64-bit digest of the given columns' values, nulls included.

    Used to compare the versions of one task (a handful of rows), where a
    collision has probability about 2^-64 per comparison; it lets shuffles
    carry eight bytes instead of long text fields.
    """
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.xxhash64(F.to_json(F.struct(*[_col(c) for c in cols]), options))


def tie_break(texts: bool = True) -> list[Column]:
    """What breaks ties between rows of one task with the same updated_at,
    greatest first (nulls lose), so the pick never depends on row order.

    Title and description come last, as MD5 digests (hex of the UTF-8 text,
    the same in Spark and DuckDB).  A report that shows neither leaves them
    out (`texts=False`): the other columns of the picked row are the same,
    and the scan need not read any text.
    """
    fields = [F.col(c) for c in ("status", "due_date", "owner", "project", "created_at")]
    return fields + ([F.md5(F.col("title")), F.md5(F.col("description"))] if texts else [])


def newest_first(updated: Column, *leading: Column, texts: bool = True) -> Column:
    """Ordering key for "the task's latest row": `leading` keys, the updated_at
    instant, then the tie-break; use with `max_by`."""
    return F.struct(*leading, updated, *tie_break(texts))


# DuckDB twin of the tie-break (without leading keys), for check SQL.
TIE_BREAK_SQL = (
    "status DESC NULLS LAST, due_date DESC NULLS LAST, owner DESC NULLS LAST, project DESC NULLS LAST, "
    "created_at DESC NULLS LAST, md5(title) DESC NULLS LAST, md5(description) DESC NULLS LAST"
)
